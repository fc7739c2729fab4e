"""Streaming jobs. Each processes all available files and returns the current result.

Rerunning a job with the same ``state`` directory resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwright.bundles.requests import REQUEST_SCHEMA
from foldwright.features.groups import group_key
from foldwright.functions.flags import format_boolean
from foldwright.jobs.problems import load_cancellation_problem
from foldwright.jobs.tables import (
    BOOKING,
    ORDER_COLUMN,
    publish,
    stream_table,
    add_cancellation_label,
)
from foldwright.models.catalog import LOGISTIC_BINARY
from foldwright.models.experiment import Predictor
from foldwright.operators.frames import with_columns
from foldwright.sources.datasets import with_row_order
from foldwright.streaming.answering import RequestProcessor
from foldwright.streaming.files import run_available_now
from foldwright.streaming.scoring import StreamScorer
from foldwright.streaming.statistics import EncodingStatistics, GroupStatistics
from foldwright.workspace import new_checkpoint_path

SCORED_BOOKING_SCHEMA = """row_no bigint, booking_id string, port string, fare_class string, prepaid string,
                           age double, nights bigint, fare double, meal_spend double, balance double"""


def score_stream(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Score each incoming test booking once, using a logistic regression model that is fitted once and saved."""

    def fit_predictor() -> Predictor:
        return (
            load_cancellation_problem(spark, data_dir)
            .training_only()
            .experiment(for_new_rows=True)
            .predictor(LOGISTIC_BINARY)
        )

    scorer = StreamScorer(
        spark, state or new_checkpoint_path(spark, "scoring"), fit_predictor
    )
    stream_df = with_row_order(
        stream_table(spark, data_dir, "booking_test", SCORED_BOOKING_SCHEMA),
        ORDER_COLUMN,
    )
    run_available_now(scorer.follow(stream_df, "probability", "booking_id"))
    return publish(
        with_columns(
            scorer.read(), {BOOKING.target: format_boolean("probability >= 0.5")}
        )
    )


def encoding_stats_stream(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Incrementally update each seller's target encoding (smoothed cancellation rate) from labelled bookings."""
    statistics = EncodingStatistics(
        spark, state or new_checkpoint_path(spark, "seller-encoding"), "seller_code"
    )
    stream_df = stream_table(
        spark, data_dir, "booking_train", "seller_code string, cancelled string"
    )
    run_available_now(statistics.follow(add_cancellation_label(stream_df)))
    return statistics.read()


def group_stats_stream(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Initialise each group's size and fare statistics from training bookings, then update them from the test stream."""
    statistics = GroupStatistics(
        spark,
        state or new_checkpoint_path(spark, "parties"),
        group_key("booking_id", "_"),
        "fare",
    )
    statistics.start_from(BOOKING.train(spark, data_dir))
    run_available_now(
        statistics.follow(
            stream_table(
                spark, data_dir, "booking_test", "booking_id string, fare double"
            )
        )
    )
    return statistics.read()


def answer_requests_stream(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Generate a submission for each conversation's first valid request and return the conversations."""
    processor = RequestProcessor(spark, state or new_checkpoint_path(spark, "requests"))
    run_available_now(
        processor.follow(
            stream_table(spark, data_dir, "bundle_requests", REQUEST_SCHEMA)
        )
    )
    return processor.contexts()
