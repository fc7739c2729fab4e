"""Helpers for building small test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.frames import create_local_table
from foldwright.schema import ROW

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with non-consecutive ``_row`` IDs that follow the input order."""
    return create_local_table(
        spark,
        [(3 * index, *row) for index, row in enumerate(rows)],
        f"{ROW} bigint, {schema}",
    )


def column(spark: SparkSession, data_type: str, values: Iterable) -> DataFrame:
    return table(spark, f"x {data_type}", zip(values))


def evaluate(spark: SparkSession, sql: str, data_type: str, values: Iterable) -> list:
    """Evaluate a SQL expression over column ``x`` for each input value."""
    return collect_ordered(column(spark, data_type, values), sql)


def collect_ordered(df: DataFrame, sql: str) -> list:
    return [
        row[1]
        for row in sorted(df.selectExpr(ROW, sql).collect(), key=lambda row: row[0])
    ]


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table without Spark and return its rows sorted by the first column."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order, with a tolerance for floats. Distinct rows must differ in a non-float column."""

    def sort_key(row: Sequence) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
