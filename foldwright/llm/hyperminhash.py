"""HyperMinHash sketches (Yu and Weber, 2017): MinHash with 16 bits per bucket.

The top bits of a hash select a bucket. The bucket's register stores the minimum of the remaining bits
in floating-point form: the number of leading zeros and the ten bits after the first set bit.
"""

import numpy as np

from foldwright.hashing import mix
from foldwright.llm.arrays import Ragged

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2

_VALUE_BITS = 52
_MISS_PROBABILITY = 1e-5


def compute_sketches(hash_sets: Ragged) -> np.ndarray:
    """Return one row of registers per sorted set of hashes. The register of an empty bucket is 0."""
    register_idx = hash_sets.owners() * BUCKETS + (
        hash_sets.values >> np.uint64(64 - BUCKET_BITS)
    ).astype(np.int64)
    min_positions = np.flatnonzero(np.diff(register_idx, prepend=-1))
    values = (hash_sets.values[min_positions] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _VALUE_BITS
    )
    fractions, bit_lengths = np.frexp(values.astype(np.float64))
    mantissas = (fractions * 2 ** (MANTISSA_BITS + 1)).astype(np.int32) & (
        2**MANTISSA_BITS - 1
    )
    registers = np.zeros(hash_sets.row_count * BUCKETS, "<u2")
    registers[register_idx[min_positions]] = (
        _VALUE_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(-1, BUCKETS)


def densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own fixed random probe sequence.

    Otherwise, bands of short texts would match just because they are empty (Shrivastava, 2017).
    """
    probe_order = (
        mix(np.arange(BUCKETS * BUCKETS)).reshape(BUCKETS, BUCKETS).argsort(axis=1)
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe in probe_order.T:
        if not len(rows):
            break
        fill_values = dense[rows, buckets] = registers[rows, probe[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


def band_width(similarity: float) -> int:
    """Return the largest LSH band width at which a pair with this similarity shares a band with high probability."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            w
            for w in widths
            if (1 - similarity**w) ** (BUCKETS // w) <= _MISS_PROBABILITY
        ),
        default=1,
    )


def band_hashes(dense: np.ndarray, width: int) -> np.ndarray:
    bands = dense[:, : BUCKETS // width * width].reshape(len(dense), -1, width)
    return bands.astype(np.uint64) @ mix(np.arange(width))


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets.

    Bucket minima are approximately exponential, and a register near ``t`` covers ``t / (2 ln 2)`` times the
    mantissa's precision on average. The result integrates the product of both densities and that width.
    """
    left_rate = left_size / BUCKETS
    right_rate = right_size / BUCKETS
    total_rate = left_rate + right_rate
    overlap = (
        left_rate
        * right_rate
        / total_rate**2
        * (1 - np.exp(-total_rate) * (1 + total_rate))
    )
    return BUCKETS * overlap / (2 * np.log(2) * 2**MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity of non-empty sets as the collision-corrected fraction of used buckets that match."""
    empty_count = np.count_nonzero((left | right) == 0, axis=1)
    match_count = np.count_nonzero(left == right, axis=1) - empty_count
    return np.maximum(match_count - expected_collisions(left_size, right_size), 0) / (
        BUCKETS - empty_count
    )


def min_plausible_estimate(similarity: float) -> float:
    """Return the similarity minus five standard errors and an allowance for the collision correction."""
    return (
        similarity - 5 * (similarity * (1 - similarity) / BUCKETS) ** 0.5 - 1 / BUCKETS
    )
