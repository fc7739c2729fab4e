"""Shared storage for the training rows of all folds, with per-fold views for use inside tasks.

Blocks hold the raw numeric features and vocabulary entries shared by every subset. Imputation,
scaling and rare-category grouping differ between folds, so they are applied at read time.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwright.functions.sql import total
from foldwright.models.vectors import NUMBERS, Design, Packer, as_matrix
from foldwright.models.vocabulary import CODES, CategoryEncoding
from foldwright.operators.blocks import Block, Blocks
from foldwright.operators.frames import project
from foldwright.schema import LABEL, ROW

_NULL_ORDINAL = -1
_CODE_EXPRS = {
    "ordinals": f"if(cell.is_null, {_NULL_ORDINAL}, cell.ordinal)",
    "slots": "cell.slot",
    "common_in": "cell.common_in",
}


def pack_fitted_rows(indexed_df: DataFrame, subsets: Sequence[str]) -> Blocks:
    """Pack the rows of the first subset, which must be a superset of the others, into blocks.

    Without a ``_codes`` column, the blocks have numeric features only.
    """
    columns = {
        "keys": f"bigint({ROW})",
        "labels": f"double({LABEL})",
        "fitted_in": total(
            [
                f"if({subset}, {1 << subset_index}L, 0L)"
                for subset_index, subset in enumerate(subsets)
            ]
        ),
        "numbers": NUMBERS,
    }
    for name, expr in _CODE_EXPRS.items():
        columns[name] = (
            f"transform({CODES}, cell -> {expr})"
            if CODES in indexed_df.columns
            else "array_repeat(0, 0)"
        )
    return Blocks.pack(project(indexed_df.where(subsets[0]), [], columns), _to_block)


def drop_features(block: Block) -> Block:
    return {name: values for name, values in block.items() if values.ndim == 1}


def _to_block(rows: pa.RecordBatch) -> Block:
    block = {name: rows[name].to_numpy() for name in ("keys", "labels", "fitted_in")}
    for name in "numbers", "ordinals", "slots", "common_in":
        matrix = as_matrix(rows[name], len(rows[name][0]))
        block[name] = (
            matrix
            if name == "numbers"
            else matrix.astype(np.min_scalar_type(-1 - matrix.max(initial=0)))
        )
    return block


@dataclass(frozen=True)
class SubsetReader:
    """Reads one subset's rows, producing the same features as ``Preprocessor.encode`` and its packer."""

    number: int
    packer: Packer
    mode_ordinals: np.ndarray
    mode_slots: np.ndarray
    rare_slots: np.ndarray

    @classmethod
    def of(
        cls, subset_index: int, packer: Packer, encodings: Sequence[CategoryEncoding]
    ) -> "SubsetReader":
        rows = [
            (encoding.mode_ordinal, encoding.mode_slot, encoding.rare_slot)
            for encoding in encodings
        ]
        return cls(subset_index, packer, *np.array(rows, np.int64).reshape(-1, 3).T)

    def own(self, blocks: Iterable[Block]) -> Iterator[Block]:
        """Filter each block to this subset's rows, skipping blocks with no matching rows."""
        for block in blocks:
            rows = np.flatnonzero(block["fitted_in"] >> self.number & 1)
            if len(rows) == len(block["keys"]):
                yield block
            elif len(rows):
                yield {
                    name: values.take(rows, axis=0) for name, values in block.items()
                }

    def design(self, subset_block: Block) -> Design:
        return Design(
            self.packer.standardised(subset_block["numbers"]),
            self.slots(subset_block),
            self.packer.width,
        )

    def slots(self, subset_block: Block) -> np.ndarray:
        is_mode = (subset_block["ordinals"] == _NULL_ORDINAL) | (
            subset_block["ordinals"] == self.mode_ordinals
        )
        fallback_slots = np.where(is_mode, self.mode_slots, self.rare_slots)
        is_common = subset_block["common_in"] >> self.number & 1
        return self.packer.placed(
            np.where(is_common, subset_block["slots"], fallback_slots)
        )

    def ordinal_matrix(self, subset_block: Block) -> np.ndarray:
        ordinals = np.where(
            subset_block["ordinals"] == _NULL_ORDINAL,
            self.mode_ordinals,
            subset_block["ordinals"],
        )
        return self.packer.ordinal_matrix_of(subset_block["numbers"], ordinals)
