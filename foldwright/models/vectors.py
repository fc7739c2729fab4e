"""Assemble imputed numeric features and category codes into model inputs, one Arrow batch at a time.

Spark SQL cannot build sparse vectors, and MLlib's encoder stages add a name for every slot to the
query plan, which does not scale to vocabularies with many thousands of categories.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from foldwright.models.scaling import NumericScale
from foldwright.models.vocabulary import UNSEEN, CategoryEncoding

NUMBERS = "_numbers"
ORDINALS = "_ordinals"
SLOTS = "_slots"

# Standardised numeric features and one-hot encoded categories, for linear models and forests.
ONE_HOT = "one_hot"
# Unscaled numeric features and ordinal-encoded categories, for boosting.
ORDINAL = "ordinal"


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows, mapping null to NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def output_type(class_count: int) -> str:
    return "array<double>" if class_count > 2 else "double"


def to_output(predictions: np.ndarray, class_count: int) -> pa.Array:
    """Build a model's output column: all class probabilities if multiclass, otherwise the last matrix column."""
    return as_lists(predictions) if class_count > 2 else pa.array(predictions[:, -1])


class Design(NamedTuple):
    """A sparse design matrix with ``width`` columns.

    ``numbers`` holds the leading numeric features, and ``slots`` each category's one-hot index (-1 if none).
    """

    numbers: np.ndarray
    slots: np.ndarray
    width: int

    @classmethod
    def dense(cls, numeric: np.ndarray) -> "Design":
        return cls(numeric, np.zeros((len(numeric), 0), int), numeric.shape[1])

    def cells(self, rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the value at each (row, slot) pair."""
        is_numeric = slots < self.numbers.shape[1]
        values = np.zeros(len(rows))
        numeric_idx = np.flatnonzero(is_numeric)
        one_hot_idx = np.flatnonzero(~is_numeric)
        values[numeric_idx] = self.numbers[rows[numeric_idx], slots[numeric_idx]]
        matches = np.flatnonzero(
            self.slots.take(rows[one_hot_idx], axis=0) == slots[one_hot_idx, None]
        )
        values[one_hot_idx[matches // max(self.slots.shape[1], 1)]] = 1
        return values

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a weight matrix with one row per slot. Identical input rows give bitwise-identical results."""
        padded_weights = np.vstack([weights, np.zeros(weights.shape[1])])
        numeric_weights = np.ascontiguousarray(weights[: self.numbers.shape[1]].T)
        numeric_product = np.einsum(
            "rs,os->ro", np.ascontiguousarray(self.numbers), numeric_weights
        )
        return sum(padded_weights.take(self.slots.T, axis=0), numeric_product)

    def to_vectors(self) -> pa.Array:
        indices = np.hstack(
            [
                np.broadcast_to(np.arange(self.numbers.shape[1]), self.numbers.shape),
                self.slots,
            ]
        )
        values = np.hstack([self.numbers, np.ones(self.slots.shape)])
        is_active = indices >= 0
        offsets = np.concatenate([[0], np.cumsum(is_active.sum(axis=1))]).astype(
            np.int32
        )
        children = [
            np.zeros(len(values), dtype=np.int8),
            pa.repeat(pa.scalar(self.width, pa.int32()), len(values)),
            pa.ListArray.from_arrays(offsets, indices[is_active].astype(np.int32)),
            pa.ListArray.from_arrays(offsets, values[is_active]),
        ]
        vector_type = to_arrow_type(VectorUDT())
        return pa.StructArray.from_arrays(children, names=vector_type.names).cast(
            vector_type
        )


@dataclass(frozen=True)
class Packer:
    """A feature assembler holding one training subset's statistics as arrays. All-null columns are dropped."""

    fill: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    slot_counts: np.ndarray

    @classmethod
    def of(
        cls,
        scales: Sequence[NumericScale | None],
        encodings: Sequence[CategoryEncoding],
    ) -> "Packer":
        stats = [
            (scale.fill, scale.mean, scale.deviation) if scale else (np.nan,) * 3
            for scale in scales
        ]
        fill, mean, stddev = np.array(stats).reshape(-1, 3).T
        return cls(
            fill,
            mean,
            stddev,
            np.array([encoding.slot_count for encoding in encodings], dtype=np.int64),
        )

    @property
    def number_count(self) -> int:
        return int(np.count_nonzero(~np.isnan(self.fill)))

    @property
    def width(self) -> int:
        """The number of slots in the one-hot layout."""
        return self.number_count + int(self.slot_counts.sum())

    @property
    def first_slots(self) -> np.ndarray:
        """The start offset of each categorical column in the one-hot layout."""
        return self.number_count + np.cumsum(self.slot_counts) - self.slot_counts

    def ordinal_matrix(self, numeric: pa.Array, ordinals: pa.Array) -> np.ndarray:
        return self.ordinal_matrix_of(
            as_matrix(numeric, len(self.fill)),
            as_matrix(ordinals, len(self.slot_counts)),
        )

    def ordinal_matrix_of(
        self, numeric: np.ndarray, ordinals: np.ndarray
    ) -> np.ndarray:
        imputed = np.where(np.isnan(numeric), self.fill, numeric)
        return np.hstack(
            [
                _kept(imputed, ~np.isnan(self.fill)),
                _kept(ordinals, self.slot_counts > 0),
            ]
        )

    def standardised(self, numeric: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            scaled = numeric - self.mean
            scaled /= self.deviation
            # A column whose variance overflows cannot be scaled, so treat it as constant.
            scaled_fills = np.nan_to_num(
                (self.fill - self.mean) / self.deviation, posinf=0, neginf=0
            )
        np.copyto(scaled, scaled_fills, where=~np.isfinite(scaled))
        return _kept(scaled, ~np.isnan(self.fill))

    def design(self, numeric: pa.Array, slots: pa.Array) -> Design:
        return self.design_of(
            as_matrix(numeric, len(self.fill)), as_matrix(slots, len(self.slot_counts))
        )

    def design_of(self, numeric: np.ndarray, slots: np.ndarray) -> Design:
        return Design(self.standardised(numeric), self.placed(slots), self.width)

    def placed(self, slots: np.ndarray) -> np.ndarray:
        """Convert per-column slot indices to global indices in the one-hot layout."""
        return _kept(
            np.where(slots == UNSEEN, -1, self.first_slots + slots),
            self.slot_counts > 0,
        )

    def vectors(self, layout: str) -> Column:
        """Build a sparse vector column of numeric features followed by encoded categorical features."""

        def pack(numeric: pa.Array, codes: pa.Array) -> pa.Array:
            if layout == ONE_HOT:
                return self.design(numeric, codes).to_vectors()
            return Design.dense(self.ordinal_matrix(numeric, codes)).to_vectors()

        return arrow_udf(pack, VectorUDT())(
            NUMBERS, SLOTS if layout == ONE_HOT else ORDINALS
        )


def _kept(matrix: np.ndarray, column_mask: np.ndarray) -> np.ndarray:
    return matrix if column_mask.all() else matrix.compress(column_mask, axis=1)
