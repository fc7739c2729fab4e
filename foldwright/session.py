"""Spark session setup tuned for wide feature tables. The library also works with any other session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # The JVM does not JIT-compile larger methods, which whole-stage codegen easily produces for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_PARTITION_BY_ALL_JOIN_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("foldwright")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        # When contexts overlap, only the first one has the session's original value to restore.
        if previous_value != value:
            spark.conf.set(key, previous_value)


def allow_subset_key_copartitioning(
    spark: SparkSession,
) -> AbstractContextManager[None]:
    """Temporarily let Spark skip the shuffle for tables already partitioned by a subset of the join keys.

    To avoid skew, use this only when no value of those keys can have many rows.
    """
    return temporary_setting(spark, _PARTITION_BY_ALL_JOIN_KEYS, "false")
