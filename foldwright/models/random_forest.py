"""Random forests (Breiman, 2001) for binary classification on sparse one-hot rows of any width.

Only active indicators are read, so the cost of a tree level is proportional to its non-zero entries.
Bootstrap counts come from a hash of the row and tree, and candidate features from a hash of the node's path.

Splits are exact but do not require sorting a large node's values. Instead, values are counted in
histogram buckets keyed by their leading bits. Gini impurity is concave, so the corners of a bucket's
class count ranges bound the score of every split inside it. Only buckets that could still contain
the best split are refined using more bits.
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwright.errors import ModellingError
from foldwright.hashing import mix
from foldwright.models.binning import midpoints
from foldwright.models.levels import (
    LEAF,
    KeyedArrays,
    Level,
    SampleSource,
    Sample,
    draw_hashes,
    grow_subtrees,
    run_length_encode,
    sum_by_key,
)
from foldwright.models.training import ModelSizes
from foldwright.models.vectors import Packer
from foldwright.operators.folds import DEFAULT_SEED

# Indices into a node's statistics: row count, in-bag row count, and the bootstrap count of each class.
ROWS, DRAWN_ROWS, NEGATIVE_DRAWS, POSITIVE_DRAWS = range(4)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_FACTOR_SEED, _OFFSET_SEED = 1, 2
# The first histogram pass ignores this many low bits of each value, giving 16 buckets per power of two.
_COARSEST_BITS = 48
_BITS_PER_SCAN = 8
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RandomForest:
    """An averaged ensemble of trees, each trained on a Poisson(1) bootstrap sample.

    Each node evaluates sqrt(feature count) features, and more if needed to find a non-constant one.
    It splits at the midpoint with the lowest Gini impurity that leaves at least ``min_leaf_rows``
    in-bag rows on each side. Ties go to the feature evaluated first, then to the lowest threshold.
    """

    name: str
    trees: int
    max_depth: int = 30
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED

    def within(self, sizes: ModelSizes) -> "RandomForest":
        return replace(
            self,
            trees=min(self.trees, sizes.trees),
            max_depth=min(self.max_depth, sizes.forest_depth),
        )

    def draws(self, row_keys: np.ndarray, tree: int) -> np.ndarray:
        """Return how many times each row appears in the tree's bootstrap sample."""
        uniform = (
            draw_hashes(mix(row_keys, self.seed), np.array([tree]), self.seed)
            >> np.uint64(11)
        ) / 2**53
        return np.searchsorted(_POISSON_CDF, uniform, side="right")

    def addends(
        self, labels: np.ndarray, row_keys: np.ndarray, tree: int, class_count: int
    ) -> list[np.ndarray]:
        if class_count != 2:
            raise ModellingError("a random forest needs two classes")
        counts = self.draws(row_keys, tree).astype(np.int8)
        return [
            np.ones_like(counts),
            np.sign(counts),
            counts * (labels == 0),
            counts * (labels == 1),
        ]

    def is_open(self, level: Level) -> np.ndarray:
        is_impure = level.sums[:, NEGATIVE_DRAWS:].all(axis=1)
        return (
            is_impure
            & (level.sums[:, DRAWN_ROWS] >= 2 * self.min_leaf_rows)
            & (level.depths < self.max_depth)
        )

    def measured_per_node(self, packer: Packer, class_count: int) -> int:
        """Estimate the buckets per node: about one scan's worth per numeric candidate and one per indicator."""
        candidate_count = max(math.isqrt(packer.width), 1)
        return candidate_count + (
            min(candidate_count, packer.number_count) << _BITS_PER_SCAN
        )

    def reads_few_slots(self, packer: Packer, class_count: int) -> bool:
        return False

    def means(self, sums: np.ndarray) -> np.ndarray:
        counts = sums[:, NEGATIVE_DRAWS:] + (sums[:, [DRAWN_ROWS]] == 0)
        return counts / counts.sum(axis=1, keepdims=True)

    def grow(self, roots: Level, sample: Sample, class_count: int) -> Level:
        return grow_subtrees(self, class_count, roots, sample)

    def split(
        self,
        level: Level,
        nodes: np.ndarray,
        source: SampleSource,
        width: int,
        class_count: int,
    ) -> None:
        order = SlotOrder.of(level.keys[nodes], max(width, 1))
        totals = level.sums[nodes, DRAWN_ROWS:].astype(np.int64)
        ignored_bits = 0 if isinstance(source, Sample) else _COARSEST_BITS
        buckets = _collect_candidate_buckets(source, order, totals, ignored_bits)
        while len(buckets.trials):
            scores, upper_bounds = _score_splits(
                buckets, totals[buckets.trials // order.width], self.min_leaf_rows
            )
            node_indices, starts, sizes = run_length_encode(
                buckets.trials // order.width
            )
            best_scores = np.repeat(np.maximum.reduceat(scores, starts), sizes)
            if not (
                to_refine := upper_bounds > best_scores * (1 - _ROUNDING_TOLERANCE)
            ).any():
                best_indices = np.flatnonzero(
                    (scores == best_scores) & np.isfinite(scores)
                )
                node_indices, first_indices, _ = run_length_encode(
                    np.repeat(node_indices, sizes)[best_indices]
                )
                split_indices = best_indices[first_indices]
                level.slots[nodes[node_indices]] = buckets.slots[split_indices]
                # Out-of-bag rows often fall exactly on the midpoint; rounding from scaling must not decide their branch.
                thresholds = midpoints(
                    buckets.highs[split_indices],
                    buckets.lows[split_indices + 1],
                    _ROUNDING_TOLERANCE,
                )
                level.thresholds[nodes[node_indices]] = thresholds
                break
            parent_hashes = _hash_bucket_keys(
                buckets.trials[to_refine], buckets.prefixes[to_refine]
            )
            limits = np.zeros(len(nodes), int)
            np.maximum.at(
                limits,
                buckets.trials[to_refine] // order.width,
                buckets.trials[to_refine] % order.width + 1,
            )
            ignored_bits -= _BITS_PER_SCAN
            refined = source.gather(
                partial(_build_buckets, order, limits, ignored_bits, parent_hashes),
                _merge_buckets,
            )
            buckets = _Buckets(*_merge_buckets(buckets.take(~to_refine), refined))

        node_indices, sums = source.gather(
            partial(_right_child_sums, level.slots[nodes], level.thresholds[nodes]),
            sum_by_key,
        )
        level.right_sums[nodes[node_indices]] = sums


class SlotOrder(NamedTuple):
    """A pseudorandom permutation of slots for each node, which gives a slot's rank without being materialised.

    It is an affine map modulo a prime, reapplied until the result is in range (cycle walking).
    """

    factors: np.ndarray
    offsets: np.ndarray
    prime: int
    width: int

    @classmethod
    def of(cls, node_keys: np.ndarray, width: int) -> "SlotOrder":
        prime = next(
            n
            for n in count(max(width, 2))
            if all(n % d for d in range(2, math.isqrt(n) + 1))
        )
        factors = 1 + mix(node_keys, _FACTOR_SEED) % np.uint64(prime - 1)
        offsets = mix(node_keys, _OFFSET_SEED) % np.uint64(prime)
        return cls(factors.astype(np.int64), offsets.astype(np.int64), prime, width)

    def turns(self, node_indices: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return each slot's 0-based rank in the permutation, with one row per entry of ``node_indices``."""
        ranks = (
            self.factors[node_indices, None] * slots + self.offsets[node_indices, None]
        )
        ranks -= ranks // self.prime * self.prime
        out_of_range = np.flatnonzero(ranks >= self.width)
        while len(out_of_range):
            nodes = node_indices[out_of_range // ranks.shape[1]]
            ranks.flat[out_of_range] = (
                self.factors[nodes] * ranks.flat[out_of_range] + self.offsets[nodes]
            ) % self.prime
            out_of_range = out_of_range[ranks.flat[out_of_range] >= self.width]
        return ranks


class _Buckets(NamedTuple):
    """Histogram buckets of in-bag rows, sorted by trial and then by the leading bits of the feature value.

    A trial identifies a node and candidate feature as ``node_index * width + rank``.
    """

    trials: np.ndarray
    prefixes: np.ndarray
    slots: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    def take(self, selection: np.ndarray) -> "_Buckets":
        return _Buckets(*(values[selection] for values in self))


def _collect_candidate_buckets(
    source: SampleSource, order: SlotOrder, totals: np.ndarray, ignored_bits: int
) -> _Buckets:
    def collect_non_constant(limits: np.ndarray) -> _Buckets:
        histogram = add_zero_buckets(
            _Buckets(
                *source.gather(
                    partial(_build_buckets, order, limits, ignored_bits, None),
                    _merge_buckets,
                )
            )
        )
        _, starts, sizes = run_length_encode(histogram.trials)
        return histogram.take(
            np.repeat(
                histogram.lows[starts] < histogram.highs[starts + sizes - 1], sizes
            )
        )

    def add_zero_buckets(histogram: _Buckets) -> _Buckets:
        """Add each indicator's implicit zero bucket by subtracting its active rows from the node totals."""
        trials, starts, _ = run_length_encode(histogram.trials)
        zero_sums = totals[trials // order.width] - np.add.reduceat(
            histogram.sums, starts
        )
        starts, zero_sums = starts[zero_sums[:, 0] > 0], zero_sums[zero_sums[:, 0] > 0]
        zeros = (
            histogram.trials[starts],
            0,
            histogram.slots[starts],
            0.0,
            0.0,
            zero_sums,
        )
        return _Buckets(
            *(
                np.insert(values, starts, added, axis=0)
                for values, added in zip(histogram, zeros)
            )
        )

    buckets = collect_non_constant(np.full(len(totals), math.isqrt(order.width)))
    limits = np.full(len(totals), order.width)
    limits[buckets.trials // order.width] = 0
    if not limits.any():
        return buckets
    fallback = collect_non_constant(limits)
    _, starts, sizes = run_length_encode(fallback.trials // order.width)
    return _Buckets(
        *_merge_buckets(
            buckets,
            fallback.take(fallback.trials == np.repeat(fallback.trials[starts], sizes)),
        )
    )


def _build_buckets(
    order: SlotOrder,
    limits: np.ndarray,
    ignored_bits: int,
    within: np.ndarray | None,
    sample: Sample,
) -> tuple:
    """Build histogram buckets for the slots whose rank is below their node's limit.

    If ``within`` is given, only count values in the coarser buckets whose hashes it contains.
    """
    eligible = np.flatnonzero(
        (sample.addends[DRAWN_ROWS][sample.rows] > 0) & (limits[sample.places] > 0)
    )
    design, rows, node_indices = (
        sample.design,
        sample.rows[eligible],
        sample.places[eligible],
    )
    active_slots = design.slots.take(rows, axis=0)
    ranks = order.turns(node_indices, active_slots)
    selected = np.flatnonzero(ranks < limits[node_indices, None])
    indicator_entries = (
        selected // max(ranks.shape[1], 1),
        ranks.take(selected),
        active_slots.take(selected),
        np.ones(len(selected)),
    )

    unique_nodes, starts, sizes = run_length_encode(node_indices)
    ranks = order.turns(unique_nodes, np.arange(design.numbers.shape[1]))
    run_indices, numeric_slots = np.nonzero(ranks < limits[unique_nodes, None])
    ranks, starts, sizes = (
        ranks[run_indices, numeric_slots],
        starts[run_indices],
        sizes[run_indices],
    )
    positions = np.arange(sizes.sum()) + np.repeat(
        starts + sizes - sizes.cumsum(), sizes
    )
    numeric_slots = numeric_slots.repeat(sizes)
    numeric_entries = (
        positions,
        ranks.repeat(sizes),
        numeric_slots,
        design.numbers[rows[positions], numeric_slots] + 0.0,
    )

    positions, ranks, slots, values = map(
        np.concatenate, zip(indicator_entries, numeric_entries)
    )
    bits = values.view(np.int64)
    sort_keys = bits ^ (bits >> 63 & np.iinfo(np.int64).max)
    trials, rows = node_indices[positions] * order.width + ranks, rows[positions]
    if within is not None:
        parent_hashes = _hash_bucket_keys(
            trials, _clear_low_bits(sort_keys, ignored_bits + _BITS_PER_SCAN)
        )
        matches = np.flatnonzero(pc.is_in(parent_hashes, pa.array(within)))
        trials, rows, slots, values, sort_keys = (
            field[matches] for field in (trials, rows, slots, values, sort_keys)
        )
    prefixes = _clear_low_bits(sort_keys, ignored_bits)
    sort_indices, starts = _sort_into_buckets(trials, prefixes)
    first_indices, rows, values = (
        sort_indices[starts],
        rows[sort_indices],
        values[sort_indices],
    )
    sums = [
        np.add.reduceat(stat[rows], starts, dtype=np.int64)
        for stat in sample.addends[DRAWN_ROWS:]
    ]
    min_max = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
    return (
        trials[first_indices],
        prefixes[first_indices],
        slots[first_indices],
        *min_max,
        np.column_stack(sums),
    )


def _merge_buckets(*parts: tuple) -> tuple:
    combined = _Buckets(*map(np.concatenate, zip(*parts)))
    sort_indices, starts = _sort_into_buckets(combined.trials, combined.prefixes)
    trials, prefixes, slots, lows, highs, sums = combined.take(sort_indices)
    min_max = np.minimum.reduceat(lows, starts), np.maximum.reduceat(highs, starts)
    return (
        trials[starts],
        prefixes[starts],
        slots[starts],
        *min_max,
        np.add.reduceat(sums, starts),
    )


def _sort_into_buckets(
    trials: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by trial and prefix, and each bucket's start offset in that order.

    Both are converted to dense ranks so that they fit in a single sort key.
    """
    (trial_ranks, _), (prefix_ranks, prefix_count) = _ranks(trials), _ranks(prefixes)
    keys = trial_ranks * prefix_count + prefix_ranks
    keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    # NumPy's stable sort uses radix sort for integers of up to 16 bits, but is slower than the default otherwise.
    sort_indices = np.argsort(keys, stable=keys.itemsize <= 2)
    return sort_indices, run_length_encode(keys[sort_indices])[1]


def _ranks(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each value's dense rank and the distinct count. Only the distinct values are sorted."""
    encoded = pa.array(values).dictionary_encode()
    ranks = np.empty(len(encoded.dictionary), np.int64)
    ranks[np.argsort(encoded.dictionary.to_numpy())] = np.arange(len(ranks))
    return ranks.take(encoded.indices.to_numpy()), len(ranks)


def _score_splits(
    buckets: _Buckets, totals: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score of the split after each bucket and an upper bound for splits inside it.

    The score is ``-inf`` for an invalid split, and the bound is ``-inf`` for a bucket with one distinct value.
    """
    _, starts, sizes = run_length_encode(buckets.trials)
    cumulative_sums = buckets.sums.cumsum(axis=0)
    left_sums = cumulative_sums - np.repeat(
        cumulative_sums[starts] - buckets.sums[starts], sizes, axis=0
    )
    is_valid = (
        np.minimum(left_sums[:, 0], totals[:, 0] - left_sums[:, 0]) >= min_leaf_rows
    )
    scores = np.where(
        is_valid, _merit(left_sums[:, 1], left_sums[:, 2], totals), -np.inf
    )

    upper_bounds = np.full(len(scores), -np.inf)
    splittable = np.flatnonzero(buckets.lows < buckets.highs)
    edge_sums = left_sums[splittable], left_sums[splittable] - buckets.sums[splittable]
    upper_bounds[splittable] = np.max(
        [
            _merit(a[:, 1], b[:, 2], totals[splittable])
            for a in edge_sums
            for b in edge_sums
        ],
        axis=0,
    )
    return scores, upper_bounds


def _merit(
    left_negatives: np.ndarray, left_positives: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Score a split as the node's bootstrap count minus the count-weighted Gini impurity of its children."""
    children = (left_negatives, left_positives), (
        totals[:, 1] - left_negatives,
        totals[:, 2] - left_positives,
    )
    return sum(
        (np.square(a, dtype=float) + np.square(b, dtype=float)) / np.maximum(a + b, 1)
        for a, b in children
    )


def _right_child_sums(
    slots: np.ndarray, thresholds: np.ndarray, sample: Sample
) -> KeyedArrays:
    rows, node_indices = (
        values[slots[sample.places] != LEAF] for values in (sample.rows, sample.places)
    )
    right_indices = np.flatnonzero(
        sample.design.cells(rows, slots[node_indices]) > thresholds[node_indices]
    )
    (unique_nodes, starts, _), rows = (
        run_length_encode(node_indices[right_indices]),
        rows[right_indices],
    )
    sums = [
        np.add.reduceat(stat[rows], starts, dtype=np.int64) for stat in sample.addends
    ]
    return unique_nodes, np.column_stack(sums)


def _clear_low_bits(bits: np.ndarray, bit_count: int) -> np.ndarray:
    return bits >> bit_count << bit_count


def _hash_bucket_keys(trials: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    return mix(trials) + prefixes.astype(np.uint64)
