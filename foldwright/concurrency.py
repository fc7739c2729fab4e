"""Submit independent Spark jobs concurrently so that small jobs do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_JOBS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions and return their results in order. They inherit the caller's job group and scheduler pool."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), MAX_PARALLEL_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    return run_concurrently(spark, *(partial(action, item) for item in items))
