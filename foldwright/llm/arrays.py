"""NumPy helpers for the ragged arrays that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldwright.hashing import GOLDEN_RATIO, mix

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """The bytes of Arrow strings or binaries without nulls, uncopied."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @property
    def row_count(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.row_count), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def ended_with(self, value: int) -> "Ragged":
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def where(self, wanted: np.ndarray) -> "Ragged":
        places = np.flatnonzero(wanted)
        return Ragged(self.values[places], np.searchsorted(places, self.offsets))

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Each row's distinct values in ascending order, and how often the row holds each."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in ordered.rows():
            row.sort()
        first = np.ones(len(ordered.values) + 1, bool)
        first[1:-1] = ordered.values[1:] != ordered.values[:-1]
        first[self.offsets] = True
        return ordered.where(first[:-1]), np.diff(np.flatnonzero(first))

    def sums(self) -> np.ndarray:
        """Each row's sum of unsigned integers, modulo 2**64."""
        running = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values, dtype=np.uint64, out=running[1:])
        return np.diff(running[self.offsets])

    def to_binary(self) -> pa.Array:
        """Each row's memory as one binary value."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.row_count, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    places = np.repeat(starts - offsets[:-1], lengths)
    places += np.arange(offsets[-1])
    return places


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts in non-empty arrays, followed by their length."""
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(keys[0])]])


def portions(weights: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges, each weighing less than the budget plus its last item."""
    return pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // budget).tolist()
        if len(weights)
        else []
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def binary_to_matrix(rows: pa.Array, dtype: type | str) -> np.ndarray:
    return Ragged.of_bytes(rows).values.view(dtype).reshape(len(rows), -1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_from = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix(eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO

    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    spans = np.repeat(long, counts)
    skipped = 8 * concat_ranges(np.ones_like(counts), counts)
    blocks = (
        eight_from[starts[spans] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - skipped, 8)]
    )
    hashes[long] = mix(
        hashes[long]
        + Ragged(mix(blocks ^ mix(skipped)), lengths_to_offsets(counts)).sums()
    )
    return hashes


def isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def label_components(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For nodes ``0 .. count - 1`` and undirected edges, the smallest node of each one's component."""
    roots = np.arange(count)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(roots, higher := roots[roots]):
            roots = higher
        first, second = roots[first], roots[second]
        apart = first != second
        first, second = first[apart], second[apart]
    return roots
