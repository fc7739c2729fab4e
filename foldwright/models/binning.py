"""Discretise features into at most 256 bins using mergeable, bounded-size quantile sketches."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

SKETCH_POINTS = 8192

# Sorted values, their weights (row counts), and whether the sketch is exact (retains every distinct value).
Sketch = tuple[np.ndarray, np.ndarray, bool]


def build_sketches(columns: np.ndarray) -> list[Sketch]:
    return [
        _compress_sketch(*np.unique(values, return_counts=True), True)
        for values in columns
    ]


def merge_sketches(first: list[Sketch], second: list[Sketch]) -> list[Sketch]:
    merged = []
    for values, weights, exact_flags in map(zip, first, second):
        distinct, inverse = np.unique(np.concatenate(values), return_inverse=True)
        merged.append(
            _compress_sketch(
                distinct,
                np.bincount(inverse, np.concatenate(weights)),
                all(exact_flags),
            )
        )
    return merged


@dataclass(frozen=True)
class Binning:
    """Indices of the non-constant features, each with inclusive upper edges for all but its last bin."""

    inputs: list[int]
    edges: list[np.ndarray]

    @classmethod
    def of(cls, sketches: list[Sketch], max_bins: int) -> "Binning":
        """Build one bin per value for features with at most ``max_bins`` distinct values, else equal-frequency bins."""
        edges = [_compute_bin_edges(*sketch, max_bins) for sketch in sketches]
        feature_indices = [
            index for index, feature_edges in enumerate(edges) if len(feature_edges)
        ] or [0]
        return cls(feature_indices, [edges[index] for index in feature_indices])

    @cached_property
    def bin_counts(self) -> np.ndarray:
        return np.array([len(feature_edges) + 1 for feature_edges in self.edges])

    def apply(self, columns: np.ndarray) -> np.ndarray:
        binned = [
            np.searchsorted(feature_edges, columns[index])
            for index, feature_edges in zip(self.inputs, self.edges)
        ]
        return np.array(binned, dtype=np.uint8)

    def twins(self, binned: np.ndarray) -> np.ndarray:
        """Map each feature to the first one binned identically in these rows, such as a value and its logarithm."""
        first_indices = {}
        signatures = zip(self.bin_counts.tolist(), map(np.ndarray.tobytes, binned))
        return np.array(
            [
                first_indices.setdefault(signature, index)
                for index, signature in enumerate(signatures)
            ]
        )


def _compress_sketch(values: np.ndarray, weights: np.ndarray, is_exact: bool) -> Sketch:
    if len(values) <= SKETCH_POINTS:
        return values, weights, is_exact
    quantiles = _weighted_quantiles(
        values, weights, (np.arange(SKETCH_POINTS) + 0.5) / SKETCH_POINTS
    )
    distinct, counts = np.unique(quantiles, return_counts=True)
    return distinct, counts * weights.sum() / SKETCH_POINTS, False


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, is_exact: bool, max_bins: int
) -> np.ndarray:
    if is_exact and len(values) <= max_bins:
        return midpoints(values[:-1], values[1:])
    edges = _weighted_quantiles(values, weights, np.arange(1, max_bins) / max_bins)
    return np.unique(np.minimum(edges, values[-2]) if is_exact else edges)


def _weighted_quantiles(
    values: np.ndarray, weights: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    return values[np.searchsorted(np.cumsum(weights), probabilities * weights.sum())]


def midpoints(
    lower: np.ndarray, upper: np.ndarray, tolerance: float = 0.0
) -> np.ndarray:
    """Return thresholds that separate ``lower`` from ``upper``, even for adjacent doubles.

    ``tolerance`` raises the threshold so that a value halfway between the two stays on the left.
    """
    thresholds = lower / 2 + upper / 2 + np.minimum(tolerance, upper / 4 - lower / 4)
    return np.where(thresholds < upper, thresholds, lower)
