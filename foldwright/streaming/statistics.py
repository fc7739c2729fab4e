"""Feature statistics updated incrementally from a stream.

Spark's stateful aggregation stores only sums, counts, minima and maxima. These merge in any order,
so late rows need no watermark, and the result always matches a full recomputation over all rows
seen. Each micro-batch looks up and emits only the keys it updates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwright.features.target_encoding import smoothed_mean
from foldwright.functions.numbers import finite_or_null
from foldwright.functions.sql import quote
from foldwright.functions.text import category
from foldwright.operators.frames import aggregate, project, with_columns
from foldwright.schema import LABEL
from foldwright.sources.artifacts import has_artifact, load_artifact, save_artifact
from foldwright.streaming.updates import UpsertTable


class EncodingStatistics:
    """Target encoding statistics for one column, stored in ``base_dir``."""

    _SCHEMA = "category string, row_count bigint, label_sum bigint"

    def __init__(self, spark: SparkSession, base_dir: str, column: str) -> None:
        self._column = column
        self._checkpoint = f"{base_dir}/checkpoint"
        self._counts = UpsertTable(
            spark, f"{base_dir}/counts", "category", self._SCHEMA
        )

    def follow(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the statistics from rows with a non-null ``_label``."""
        key_expr = f"{category(quote(self._column))} AS category"
        agg_exprs = {"row_count": "count(*)", "label_sum": f"sum({LABEL})"}
        counts_df = aggregate(
            stream_df.where(f"{LABEL} IS NOT NULL"), [key_expr], agg_exprs
        )
        return self._counts.writer(counts_df, self._checkpoint)

    def read(self) -> DataFrame:
        """Return each category's counts and ``encoded`` value, smoothed toward the current global mean."""
        counts_df = self._counts.read()
        (prior,) = counts_df.selectExpr("sum(label_sum) / sum(row_count)").first()
        return with_columns(
            counts_df, {"encoded": smoothed_mean("label_sum", "row_count", prior)}
        )


class GroupStatistics:
    """Group sizes and per-group statistics of one column's finite values, stored in ``base_dir``.

    ``key`` is a SQL expression that evaluates to the string grouping key.
    """

    _SCHEMA = "groupkey string, group_size bigint, value_count bigint, total double, high double, low double"
    _COMBINE = {
        "group_size": "sum",
        "value_count": "sum",
        "total": "sum",
        "high": "max",
        "low": "min",
    }

    def __init__(
        self, spark: SparkSession, base_dir: str, key: str, column: str
    ) -> None:
        self._spark = spark
        self._key = key
        self._column = column
        self._checkpoint = f"{base_dir}/checkpoint"
        self._start = f"{base_dir}/start"
        self._groups = UpsertTable(
            spark, f"{base_dir}/groups", "groupkey", self._SCHEMA
        )

    def start_from(self, df: DataFrame) -> None:
        """Save baseline statistics of existing rows to merge with the stream's. Later calls are no-ops."""
        if not has_artifact(self._spark, self._start):
            save_artifact(self._spark, self._sums(df), self._start)

    def follow(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the per-group aggregates."""
        return self._groups.writer(self._sums(stream_df), self._checkpoint)

    def read(self) -> DataFrame:
        stat_exprs = {
            "mean": "try_divide(total, value_count)",
            "max": "high",
            "min": "low",
        }
        output_exprs = {
            f"{self._column}_{name}": expr for name, expr in stat_exprs.items()
        }
        agg_df = self._groups.read()
        if has_artifact(self._spark, self._start):
            union_df = agg_df.unionByName(load_artifact(self._spark, self._start))
            agg_df = aggregate(
                union_df,
                ["groupkey"],
                {name: f"{fn}({name})" for name, fn in self._COMBINE.items()},
            )
        return project(agg_df, ["groupkey", "group_size"], output_exprs)

    def _sums(self, df: DataFrame) -> DataFrame:
        value_expr = finite_or_null(quote(self._column))
        agg_functions = {
            "value_count": "count",
            "total": "sum",
            "high": "max",
            "low": "min",
        }
        return aggregate(
            df,
            [f"{self._key} AS groupkey"],
            {"group_size": "count(*)"}
            | {name: f"{fn}({value_expr})" for name, fn in agg_functions.items()},
        )
