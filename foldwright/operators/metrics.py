"""Evaluation metrics as SQL aggregates over rows with ``_label``. Higher is always better.

Rows with a null label or prediction are excluded from all metrics.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwright.functions.numbers import finite_or_null, square
from foldwright.functions.sql import literal, quote
from foldwright.operators.frames import melt
from foldwright.schema import LABEL


def predict_class(probability: str, threshold: float = 0.5) -> str:
    """Return a SQL expression that thresholds a positive-class probability into a 0/1 prediction."""
    return f"int({probability} >= {literal(threshold)})"


def accuracy(prediction: str) -> str:
    return f"avg(int({prediction} = {LABEL}))"


def neg_rmse(prediction: str) -> str:
    return f"-sqrt(avg({square(f'({LABEL} - {prediction})')}))"


def member_accuracy(scores: DataFrame, members: Sequence[str]) -> DataFrame:
    """Compute the valid row count, correct prediction count and accuracy for each probability column."""
    measures = {}
    for member in members:
        prediction = predict_class(finite_or_null(quote(member)))
        measures[member] = {
            "row_count": f"count({prediction} = {LABEL})",
            "correct_count": f"count_if({prediction} = {LABEL})",
            "accuracy": accuracy(prediction),
        }
    return melt(
        scores,
        [],
        "member",
        measures,
        "row_count bigint, correct_count bigint, accuracy double",
    )
