"""Logistic and ridge regression, and their fitted models.

Penalties are defined relative to the *summed* loss, so they have the same meaning at any row count. A
learner's ``max_broadcast`` controls where coefficients are stored during training, not their fitted values.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from foldwright.functions.sql import array, quote, total
from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.linear_solver import Objective, Solution
from foldwright.models.losses import margins_to_predictions
from foldwright.models.sharded_solver import ShardedSolution
from foldwright.models.training import LabelSummary, ModelSizes, TrainingSet
from foldwright.models.vectors import (
    NUMBERS,
    SLOTS,
    Design,
    Packer,
    as_lists,
    as_matrix,
    output_type,
    to_output,
)
from foldwright.operators.frames import project, with_columns
from foldwright.operators.lookup import FOUND, LookupTable

# Models with more coefficients than this store their categorical coefficients in a lookup table.
MAX_INLINE_COEFFICIENTS = 2**18
# By default, models with more coefficients than this are also sharded during training instead of broadcast.
MAX_BROADCAST_COEFFICIENTS = 2**22


@dataclass(frozen=True)
class Logistic:
    """Minimises ``c`` times the summed log loss plus half the squared L2 norm of the coefficients.

    If ``balanced``, rows are weighted so that every class has the same total weight.
    """

    name: str
    c: float
    max_iterations: int
    balanced: bool = False
    tolerance: float = 1e-6
    max_broadcast: int = MAX_BROADCAST_COEFFICIENTS

    def within(self, sizes: ModelSizes) -> "Logistic":
        return self

    def objective(self, reader: SubsetReader, labels: LabelSummary) -> Objective:
        balanced_weights = [
            labels.row_count / (labels.class_count * max(size, 1))
            for size in labels.class_sizes
        ]
        class_weights = [
            self.c * (weight if self.balanced else 1) for weight in balanced_weights
        ]
        return Objective(
            reader, labels, class_weights, self.tolerance, self.max_iterations
        )


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus ``alpha`` times the squared L2 norm of the coefficients.

    ``tolerance`` is relative to the target's standard deviation.
    """

    name: str
    alpha: float
    max_iterations: int = 2000
    tolerance: float = 1e-7
    max_broadcast: int = MAX_BROADCAST_COEFFICIENTS

    def within(self, sizes: ModelSizes) -> "Ridge":
        return self

    def objective(self, reader: SubsetReader, labels: LabelSummary) -> Objective:
        # Bound the scale from below: errors cannot be resolved beyond the target's floating-point precision.
        scale = max(labels.deviation, 1e-4 * abs(labels.mean))
        return Objective(
            reader,
            labels,
            [1 / self.alpha],
            self.tolerance * scale,
            self.max_iterations,
        )


@dataclass(frozen=True)
class LinearModel:
    """Coefficients by one-hot slot and an intercept: one set for regression or binary targets, else one per class."""

    coefficients: list[list[float]]
    intercepts: list[float]
    class_count: int

    def inputs(self, packer: Packer, output: str) -> dict[str, Column]:
        weights = np.array(self.coefficients).T
        intercepts = np.array(self.intercepts)
        class_count = self.class_count

        def predict(numbers: pa.Array, slots: pa.Array) -> pa.Array:
            margins = packer.design(numbers, slots).times(weights) + intercepts
            return to_output(
                margins_to_predictions(margins.T, class_count).T, class_count
            )

        return {output: arrow_udf(predict, output_type(class_count))(NUMBERS, SLOTS)}

    def score(self, df: DataFrame, output: str) -> DataFrame:
        return df


@dataclass(frozen=True)
class WideLinearModel:
    """A linear model for vocabularies that grow with the table. No task ever loads the full model.

    ``numbers`` holds the intercepts and the numeric feature coefficients. Categorical coefficients are
    stored in a lookup table keyed by column and slot, which is joined to each row's active slots.
    """

    numbers: LinearModel
    indicators: LookupTable
    columns: list[int]

    @classmethod
    def of(
        cls, weights_df: DataFrame, packer: Packer, class_count: int
    ) -> "WideLinearModel":
        """Build a model from a solution's table, collecting only the intercept and one row per numeric column."""
        is_indicator = f"slot >= {packer.number_count} AND slot < {packer.width}"
        dense_weights = np.array(
            [
                row.weights
                for row in sorted(weights_df.where(f"NOT ({is_indicator})").collect())
            ]
        ).T
        numeric_model = LinearModel(
            dense_weights[:, :-1].tolist(), dense_weights[:, -1].tolist(), class_count
        )

        categorical_cols = np.flatnonzero(packer.slot_counts)
        first_slots = packer.first_slots[categorical_cols]
        key_no_expr = total(
            ["0", *(f"int(slot >= {first_slot})" for first_slot in first_slots[1:])]
        )
        entry_exprs = {
            "key": f"string(slot - get({array(map(str, first_slots), 'bigint')}, key_no))",
            "size": "row_count",
        }
        entry_exprs |= {
            f"weight_{index}": f"weights[{index}]"
            for index in range(len(dense_weights))
        }
        entries_df = project(
            with_columns(weights_df.where(is_indicator), {"key_no": key_no_expr}),
            ["key_no"],
            entry_exprs,
        )
        return cls(
            numeric_model,
            LookupTable.of(entries_df).with_hot_entries("size"),
            categorical_cols.tolist(),
        )

    def inputs(self, packer: Packer, output: str) -> dict[str, Column]:
        weights = np.array(self.numbers.coefficients).T
        intercepts = np.array(self.numbers.intercepts)

        def compute_margins(numbers: pa.Array) -> pa.Array:
            design = Design.dense(
                packer.standardised(as_matrix(numbers, len(packer.fill)))
            )
            return as_lists(design.times(weights) + intercepts)

        return {output: arrow_udf(compute_margins, "array<double>")(NUMBERS)}

    def score(self, df: DataFrame, output: str) -> DataFrame:
        joined_df = self.indicators.attach(
            df, [f"string({SLOTS}[{column}])" for column in self.columns]
        )
        margin_exprs = [
            f"aggregate({FOUND}.weight_{index}, {quote(output)}[{index}], (sum, weight) -> sum + coalesce(weight, 0D))"
            for index in range(len(self.numbers.intercepts))
        ]
        margins_df = with_columns(joined_df, {output: array(margin_exprs)})
        return project(
            with_columns(
                margins_df, {output: _estimate(quote(output), self.numbers.class_count)}
            ),
            df.columns,
        )


def build_linear_model(
    training: TrainingSet, solution: Solution | ShardedSolution
) -> LinearModel | WideLinearModel:
    weights = solution.weights
    class_count = training.labels.class_count
    if isinstance(solution, ShardedSolution) or weights.size > MAX_INLINE_COEFFICIENTS:
        return WideLinearModel.of(
            solution.table(training.spark), training.packer, class_count
        )
    return LinearModel(weights[:, :-1].tolist(), weights[:, -1].tolist(), class_count)


def _estimate(margins: str, class_count: int) -> str:
    if class_count <= 2:
        return f"1 / (1 + exp(-{margins}[0]))" if class_count else f"{margins}[0]"
    exp_margins = f"transform({margins}, margin -> exp(margin - array_max({margins})))"
    return f"aggregate({exp_margins}, 0D, (sum, power) -> sum + power, sum -> transform({exp_margins}, power -> power / sum))"
