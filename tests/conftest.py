import os
from collections.abc import Iterator
from dataclasses import replace

import pytest
from pyspark.sql import SparkSession

from foldwright.models.linear import Logistic
from foldwright.session import build_session
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    # The suite's thousands of short queries run faster without the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def hasty_solvers(monkeypatch: pytest.MonkeyPatch) -> None:
    """Cap solver iterations for tests of search logic, which fit dozens of models and do not need convergence."""
    monkeypatch.setattr(
        Logistic, "within", lambda learner, sizes: replace(learner, max_iterations=8)
    )
