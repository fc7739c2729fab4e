"""Readers and column metadata for the jobs' input tables."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.flags import parse_true_false
from foldwright.models.preprocessing import Inputs
from foldwright.operators.frames import with_columns
from foldwright.schema import FOLD, LABEL, POSITION, ROW, SPLIT
from foldwright.sources.datasets import Dataset, with_row_order
from foldwright.sources.files import HadoopFileSystem, to_json
from foldwright.streaming.files import stream_parquet

ORDER_COLUMN = "row_no"
FIXED_FOLDS = 3
# Cancellation probabilities from three external bureaus, used as ensemble members for blending.
RISK_SCORES = ("risk_a", "risk_b", "risk_c")

_PUBLIC_NAMES = {
    ROW: ORDER_COLUMN,
    SPLIT: "split",
    LABEL: "label",
    FOLD: "fold",
    POSITION: "row_pos",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", schema)


def publish(df: DataFrame) -> DataFrame:
    """Rename internal columns to their public output names."""
    return df.withColumnsRenamed(
        {name: _PUBLIC_NAMES[name] for name in df.columns if name in _PUBLIC_NAMES}
    )


def write_report(spark: SparkSession, output_dir: str, report: Any) -> None:
    HadoopFileSystem(spark).write_text(f"{output_dir}/report.json", to_json(report))


@dataclass(frozen=True)
class Domain:
    """A dataset's name, target column and manually selected features for its baseline models."""

    name: str
    target: str
    inputs: Inputs

    def _part(self, spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
        return with_row_order(
            read_table(spark, data_dir, f"{self.name}_{suffix}"), ORDER_COLUMN
        )

    def train(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self._part(spark, data_dir, "train")

    def test(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self._part(spark, data_dir, "test")

    def template(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self._part(spark, data_dir, "template")

    def features(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the training table without the target column."""
        return self.train(spark, data_dir).drop(self.target)

    def dataset(self, spark: SparkSession, data_dir: str) -> Dataset:
        return Dataset(
            self.train(spark, data_dir),
            self.test(spark, data_dir),
            self.template(spark, data_dir),
        )


BOOKING = Domain(
    "booking",
    "cancelled",
    Inputs(
        ("age", "nights", "fare", "meal_spend", "balance"),
        ("port", "fare_class", "prepaid"),
    ),
)
TICKET = Domain(
    "ticket",
    "queue_no",
    Inputs(
        ("wait_minutes", "reopen_count", "mood", "reply_ratio"),
        ("channel", "tier", "product"),
    ),
)
LISTING = Domain(
    "listing",
    "rent",
    Inputs(
        ("area", "rooms", "built_year", "center_km", "yield_ratio"),
        ("district", "home_type", "heating"),
    ),
)
DOMAINS = (BOOKING, TICKET, LISTING)
# Adds three categorical features whose cardinality grows with the table size.
WIDE_BOOKING = Domain(
    BOOKING.name,
    BOOKING.target,
    Inputs(
        BOOKING.inputs.numbers,
        (*BOOKING.inputs.categories, "seller_code", "berth", "guest_name"),
    ),
)


def add_cancellation_label(bookings_df: DataFrame) -> DataFrame:
    """Replace ``cancelled`` with ``_label``, which is null unless the value parses as true or false."""
    return with_columns(bookings_df, {LABEL: parse_true_false(BOOKING.target)}).drop(
        BOOKING.target
    )


def load_labelled_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_cancellation_label(BOOKING.train(spark, data_dir)).where(
        f"{LABEL} IS NOT NULL"
    )


def assign_deterministic_folds(
    df: DataFrame, fold_count: int = FIXED_FOLDS
) -> DataFrame:
    """Assign folds by row number modulo ``fold_count``, so that other systems can reproduce them."""
    return with_columns(df, {FOLD: f"int(pmod({ROW}, {fold_count}))"})
