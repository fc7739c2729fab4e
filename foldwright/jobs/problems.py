"""The three prediction problems, each set up as an experiment on manually selected features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldwright.jobs.tables import (
    BOOKING,
    LISTING,
    TICKET,
    Domain,
    load_labelled_bookings,
)
from foldwright.models.experiment import Experiment
from foldwright.operators.cleaning import union_train_test
from foldwright.operators.frames import with_columns
from foldwright.operators.labels import ClassTarget, NumericTarget
from foldwright.schema import HOLDOUT, LABEL, ROW, SPLIT, TRAIN

# Optional deterministic holdout: one in seven training rows, used to evaluate a model on unseen labels.
IS_HELD_OUT = f"{ROW} % 7 = 0"


@dataclass(frozen=True)
class Problem:
    """A prediction problem's raw rows, tagged with ``_split``. Only the ``train`` split has a ``_label``."""

    domain: Domain
    rows: DataFrame
    class_count: int
    classes: ClassTarget | None = None

    def count_fitted_rows(self) -> int:
        return self.rows.where(f"{SPLIT} = '{TRAIN}'").count()

    def experiment(
        self, fold_counts: Sequence[int] = (), *, for_new_rows: bool = False
    ) -> Experiment:
        features = self.domain.inputs.gather(self.rows)
        return Experiment(
            features, self.class_count, fold_counts, for_new_rows=for_new_rows
        )

    def training_only(self) -> "Problem":
        return Problem(
            self.domain,
            self.rows.where(f"{SPLIT} = '{TRAIN}'"),
            self.class_count,
            self.classes,
        )


def _union_splits(train_df: DataFrame, test_df: DataFrame, hold_out: bool) -> DataFrame:
    combined_df = union_train_test(train_df, test_df)
    if not hold_out:
        return combined_df
    is_holdout = f"{SPLIT} = '{TRAIN}' AND {IS_HELD_OUT}"
    return with_columns(
        combined_df,
        {
            SPLIT: f"if({is_holdout}, '{HOLDOUT}', {SPLIT})",
            LABEL: f"if({is_holdout}, NULL, {LABEL})",
        },
    )


def _exclude_holdout(train_df: DataFrame, hold_out: bool) -> DataFrame:
    return train_df.where(f"NOT ({IS_HELD_OUT})") if hold_out else train_df


def load_cancellation_problem(
    spark: SparkSession, data_dir: str, *, hold_out: bool = False
) -> Problem:
    """Load the binary classification problem of predicting booking cancellations."""
    return Problem(
        BOOKING,
        _union_splits(
            load_labelled_bookings(spark, data_dir),
            BOOKING.test(spark, data_dir),
            hold_out,
        ),
        2,
    )


def load_routing_problem(
    spark: SparkSession, data_dir: str, *, hold_out: bool = False
) -> Problem:
    """Load the multiclass classification problem of routing tickets to queues."""
    train_df = TICKET.train(spark, data_dir).where(f"{TICKET.target} IS NOT NULL")
    target = ClassTarget.fit(_exclude_holdout(train_df, hold_out), TICKET.target)
    labelled_df = target.with_labels(train_df).drop(TICKET.target)
    return Problem(
        TICKET,
        _union_splits(labelled_df, TICKET.test(spark, data_dir), hold_out),
        target.class_count,
        target,
    )


def load_rent_problem(
    spark: SparkSession, data_dir: str, *, hold_out: bool = False
) -> Problem:
    """Load the regression problem of predicting listing rents."""
    train_df = LISTING.train(spark, data_dir)
    target = NumericTarget.fit(_exclude_holdout(train_df, hold_out), LISTING.target)
    labelled_df = target.with_labels(train_df).drop(LISTING.target)
    return Problem(
        LISTING, _union_splits(labelled_df, LISTING.test(spark, data_dir), hold_out), 0
    )
