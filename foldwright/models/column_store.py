"""Columnar storage for one-hot encoded rows, optimised for scans that read only a few slots."""

import pickle
from functools import cached_property

import numpy as np

from foldwright.operators.blocks import compressed_pickle


class PackedColumns:
    """A matrix whose columns are compressed individually and decompressed on first access."""

    def __init__(self, packed: np.ndarray, row_count: int) -> None:
        self.shape = row_count, len(packed)
        self._packed, self._unpacked = packed, {}

    @staticmethod
    def pack(matrix: np.ndarray) -> np.ndarray:
        return np.array(
            [compressed_pickle(np.ascontiguousarray(column)) for column in matrix.T],
            object,
        )

    def __len__(self) -> int:
        return self.shape[0]

    def __getitem__(self, cells: tuple[slice | np.ndarray, int]) -> np.ndarray:
        rows, column = cells
        if column not in self._unpacked:
            self._unpacked[column] = pickle.loads(self._packed[column])
        return self._unpacked[column][rows]

    def pick(self, rows: np.ndarray, columns: np.ndarray | None = None) -> np.ndarray:
        """Return the selected values with shape ``(columns, rows)``. Defaults to all columns."""
        columns = range(self.shape[1]) if columns is None else columns
        return np.array([self[rows, column] for column in columns]).reshape(
            len(columns), len(rows)
        )


class SlotIndex:
    """An inverted index from the active ``slots``, in ascending order, to the rows that set them."""

    def __init__(self, packed: np.ndarray) -> None:
        self._packed = packed

    @staticmethod
    def pack(slots: np.ndarray) -> np.ndarray:
        """Build the compressed index. Slot ranges increase across columns, so per-column sorts give a global order."""
        columns = np.ascontiguousarray(slots.T)
        row_indices = columns.argsort(axis=1)
        sorted_slots = np.take_along_axis(columns, row_indices, axis=1).ravel()
        offsets = np.flatnonzero(np.diff(sorted_slots, prepend=-1, append=-1))
        index_arrays = (
            sorted_slots[offsets[:-1]],
            offsets,
            row_indices.ravel().astype(np.min_scalar_type(len(slots))),
        )
        return np.array([compressed_pickle(index_arrays)], object)

    @property
    def slots(self) -> np.ndarray:
        return self._parts[0]

    def cells(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``positions`` and the row index for every occurrence of ``slots[positions]``."""
        _, offsets, row_indices = self._parts
        starts = offsets.take(positions)
        counts = offsets.take(positions + 1) - starts
        query_indices = np.arange(len(positions)).repeat(counts)
        return query_indices, row_indices.take(
            np.arange(len(query_indices))
            + (starts + counts - counts.cumsum()).repeat(counts)
        )

    @cached_property
    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return pickle.loads(self._packed[0])
