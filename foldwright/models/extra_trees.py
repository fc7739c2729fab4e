"""Extremely randomised trees (Geurts, Ernst and Wehenkel, 2006) on sparse one-hot rows of any width.

MLlib's forests are not a substitute: they search for the best threshold and store every row densely.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldwright.hashing import mix
from foldwright.models.levels import (
    LEAF,
    KeyedArrays,
    Level,
    SampleSource,
    ChunkedSample,
    Sample,
    draw_hashes,
    grow_subtrees,
    min_by_key,
    run_length_encode,
    sum_by_key,
)
from foldwright.models.training import ModelSizes
from foldwright.models.vectors import Packer
from foldwright.operators.folds import DEFAULT_SEED

_THRESHOLD_SEED, _ORDER_SEED = 1, 2
_PRIORITY_BITS = 32
# The first two primes of the 32-bit xxHash.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77], np.uint32)
_SAMPLE_STRIDE = 8
_ROWS_PER_BLOCK = 512
_CELLS_PER_BLOCK = 2**16
_ROWS_PER_PORTION = 2**17
# Approximate fixed overhead of reading a row, expressed in cell reads.
_ROW_OVERHEAD_CELLS = 40
# Minimum cell counts at which it pays to split a node individually, or to compute its min/max individually.
_LARGE_NODE_CELLS = 2**14
_CHUNK_CELLS = 2**11
# At this width and above, a node samples so few of the slots that an index is the fastest way to find their rows.
_INDEXED_WIDTH = 2**13
# Aggregating one cell of a node costs about as much as computing priorities for this many indexed slots.
_PRIORITIES_PER_CELL = 2


@dataclass(frozen=True)
class ExtraTrees:
    """An averaging ensemble of trees, each grown on all rows until its leaves are pure or ``max_depth`` is reached.

    Each node samples from its non-constant feature slots and draws a random threshold between each
    one's min and max. It splits on the candidate that minimises Gini impurity or squared error.
    Classification samples the square root of the slot count; regression uses all slots.
    """

    name: str
    trees: int
    max_depth: int | None = None
    seed: int = DEFAULT_SEED

    def within(self, sizes: ModelSizes) -> "ExtraTrees":
        depths = [
            depth for depth in (self.max_depth, sizes.extra_depth) if depth is not None
        ]
        return replace(
            self,
            trees=min(self.trees, sizes.trees),
            max_depth=min(depths, default=None),
        )

    def addends(
        self, labels: np.ndarray, row_keys: np.ndarray, tree: int, class_count: int
    ) -> list[np.ndarray]:
        """Return per-row terms that sum to the row count, followed by the class counts or the target sum."""
        return [
            np.ones(len(labels), bool),
            *([labels == code for code in range(class_count)] or [labels]),
        ]

    def is_open(self, level: Level) -> np.ndarray:
        return (level.row_counts > 1) & (
            level.depths < (np.inf if self.max_depth is None else self.max_depth)
        )

    def measured_per_node(self, packer: Packer, class_count: int) -> int:
        """Estimate the slots aggregated per node. Classification only needs the indicators that pass the prefilter."""
        indicator_count = (
            _SAMPLE_STRIDE * math.isqrt(packer.width) if class_count else packer.width
        )
        return max(min(packer.number_count + indicator_count, packer.width), 1)

    def reads_few_slots(self, packer: Packer, class_count: int) -> bool:
        return class_count > 0 and packer.width - packer.number_count >= _INDEXED_WIDTH

    def means(self, sums: np.ndarray) -> np.ndarray:
        return sums[:, 1:] / sums[:, :1]

    def split(
        self,
        level: Level,
        nodes: np.ndarray,
        rows: SampleSource,
        width: int,
        class_count: int,
    ) -> None:
        rows = (
            ChunkedSample(rows, _ROWS_PER_PORTION) if isinstance(rows, Sample) else rows
        )
        _split_nodes(level, nodes, rows, width, class_count)

    def grow(self, frontier: Level, sample: Sample, class_count: int) -> Level:
        """Grow subtrees, splitting large nodes individually with reuse of parent sums and batching the small ones."""
        splitter = _LargeNodeSplitter(sample, class_count)
        roots, starts, _ = run_length_encode(sample.places)
        level, contents = frontier.take(roots), list(
            map(splitter.root, np.split(np.arange(len(sample.rows)), starts[1:]))
        )
        levels, small_nodes, small_rows = [], [], []
        while contents:
            is_open = self.is_open(level)
            is_small = is_open & (level.row_counts < splitter.least_rows)
            small_nodes.append(level.take(is_small))
            small_rows += [contents[node].rows for node in np.flatnonzero(is_small)]
            if len(nodes := np.flatnonzero(is_open & ~is_small)):
                splitter.split(level, nodes, [contents[node] for node in nodes])
            levels.append(level.take(~is_small))
            children = level.children()
            will_split = self.is_open(children) & (
                children.row_counts >= splitter.least_rows
            )
            level, contents = children, list(
                splitter.children(level, contents, will_split)
            )
        if small_rows:
            node_ids = np.arange(len(small_rows)).repeat(list(map(len, small_rows)))
            small_sample = sample._replace(
                rows=splitter.rows[np.concatenate(small_rows)], places=node_ids
            )
            levels.append(
                grow_subtrees(
                    self, class_count, Level.joined(small_nodes), small_sample
                )
            )
        return Level.joined(levels)


class _Content(NamedTuple):
    """A node's rows and, if it will be split, its non-constant indicator codes with one column of sums per code."""

    rows: np.ndarray
    codes: np.ndarray | None = None
    sums: np.ndarray | None = None

    @classmethod
    def of(cls, rows: np.ndarray, codes: np.ndarray, sums: np.ndarray) -> "_Content":
        (non_constant,) = ((0 < sums[0]) & (sums[0] < len(rows))).nonzero()
        return cls(rows, codes.take(non_constant), sums.take(non_constant, axis=1))


class _LargeNodeSplitter:
    """Splits a sample's nodes as ``_split_nodes`` does, without scanning all their cells at every level.

    Uses histogram subtraction: indicators are aggregated only for the smaller sibling, and the
    result is subtracted from the parent's sums to get those of the larger one.
    """

    def __init__(self, sample: Sample, class_count: int) -> None:
        design = sample.design
        self._class_count = class_count
        self._draws = _get_max_features(design.width, class_count)
        self._number_count = design.numbers.shape[1]
        self.least_rows = _LARGE_NODE_CELLS / (
            _ROW_OVERHEAD_CELLS + self._number_count + design.slots.shape[1]
        )
        # _Content.rows indexes into this array, which is sorted by root and then by class.
        self.rows = sample.rows
        if class_count:
            self.rows = sample.moved_to(
                sample.places * class_count + sample.labels[sample.rows].astype(int)
            ).rows
        self._labels = sample.labels.take(self.rows).astype(
            np.min_scalar_type(class_count) if class_count else float
        )
        # Column-major for classification, which reads a few columns per node; regression reads whole rows.
        self._numbers = (
            _columns(design.numbers, self.rows).T
            if class_count
            else design.numbers.take(self.rows, axis=0)
        )
        self._slots, self._codes = _factorize_slots(
            design.slots.take(self.rows, axis=0), design.width
        )
        self._code_columns = np.ascontiguousarray(self._codes.T)
        self._last_codes = self._code_columns.max(axis=1).astype(np.intp)
        self._bins = np.zeros(len(self._slots), np.intp)

    def root(self, rows: np.ndarray) -> _Content:
        if len(rows) < self.least_rows:
            return _Content(rows)
        codes = np.arange(len(self._slots))
        return _Content.of(rows, codes, self._indicator_sums(rows, codes))

    def split(self, level: Level, nodes: np.ndarray, contents: list[_Content]) -> None:
        keys = level.keys[nodes]
        numeric_slots = np.arange(self._number_count)
        sizes = [len(content.codes) for content in contents]
        slots = self._slots.take(
            np.concatenate([content.codes for content in contents])
        )
        priorities = _turns_from(_priority_offsets(keys).repeat(sizes), slots)
        numeric_priorities = _turns(keys[:, None], numeric_slots)
        fractions = _draw_uniform(keys[:, None], numeric_slots)
        thresholds = np.zeros_like(fractions)
        candidates = []
        for node_id, (content, sums, end) in enumerate(
            zip(contents, level.sums[nodes], np.cumsum(sizes))
        ):
            labels = None if self._class_count else self._labels.take(content.rows)
            if not (
                np.count_nonzero(sums) > 2
                if self._class_count
                else labels.min() < labels.max()
            ):
                continue
            span = slice(end - sizes[node_id], end)
            node_slots = slots[span]
            right_sums = content.sums
            features = numeric_slots
            if sizes[node_id] >= self._draws > 0:
                top_k = priorities[span].argpartition(self._draws - 1)[: self._draws]
                (features,) = (
                    numeric_priorities[node_id] < priorities[span][top_k[-1]]
                ).nonzero()
                node_slots = node_slots.take(top_k)
                right_sums = right_sums.take(top_k, axis=1)
            candidates.append((node_id, node_slots, right_sums.T))
            if len(features):
                cut_points, right_sums = self._cut(
                    content.rows,
                    labels,
                    sums,
                    features,
                    fractions[node_id].take(features),
                )
                thresholds[node_id, features] = cut_points
                candidates.append((node_id, features, right_sums))
        if candidates:
            node_ids, slots, right_sums = zip(*candidates)
            flattened = (
                np.repeat(node_ids, list(map(len, slots))),
                np.concatenate(slots),
                np.concatenate(right_sums),
            )
            _apply_best_splits(level, nodes, self._draws, thresholds, *flattened)
        for node, content in zip(nodes, contents):
            if not self._class_count and level.slots[node] != LEAF:
                level.right_sums[node, 1] = self._right_total(level, node, content.rows)

    def children(
        self, level: Level, contents: list[_Content], will_split: np.ndarray
    ) -> Iterator[_Content]:
        for node, needs_sums in zip(
            np.flatnonzero(level.slots != LEAF), will_split.reshape(-1, 2).tolist()
        ):
            rows, codes, sums = contents[node]
            goes_right = self._goes_right(level, node, rows)
            siblings = rows.compress(~goes_right), rows.compress(goes_right)
            smaller = min(siblings, key=len)
            smaller_sums = (
                self._indicator_sums(smaller, codes) if any(needs_sums) else None
            )
            for child_rows, child_needs_sums in zip(siblings, needs_sums):
                if child_needs_sums:
                    yield _Content.of(
                        child_rows,
                        codes,
                        smaller_sums if child_rows is smaller else sums - smaller_sums,
                    )
                else:
                    yield _Content(child_rows)

    def _goes_right(self, level: Level, node: int, rows: np.ndarray) -> np.ndarray:
        if (slot := level.slots[node]) < self._number_count:
            return self._numbers[:, slot][rows] > level.thresholds[node]
        code = int(self._slots.searchsorted(slot))
        return (
            self._code_columns[self._last_codes.searchsorted(code)].take(rows) == code
        )

    def _right_total(self, level: Level, node: int, rows: np.ndarray) -> float:
        """Sum the right child's targets as the level-wise path does; subtraction would propagate rounding error."""
        goes_right = self._goes_right(level, node, rows)
        labels = self._labels.take(rows)
        if level.slots[node] < self._number_count:
            return np.add.reduceat(goes_right * labels, [0])[0]
        return np.bincount(goes_right, labels)[1]

    def _indicator_sums(self, rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return one column of sums per given code. All other codes fall into bin 0, which is dropped."""
        self._bins[codes] = np.arange(1, len(codes) + 1)
        bins = self._bins.take(self._codes.take(rows, axis=0).T)
        self._bins[codes] = 0
        return _sums_by_bin(
            bins, len(codes) + 1, self._labels.take(rows), self._class_count
        )[:, 1:]

    def _cut(
        self,
        rows: np.ndarray,
        labels: np.ndarray | None,
        sums: np.ndarray,
        numbers: np.ndarray,
        shares: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a threshold for each given numeric feature, and the sums of the rows above it."""
        if not self._class_count:
            thresholds = _interpolate_thresholds(
                *_min_max_all_features(self._numbers, rows), shares
            )
            return thresholds, _right_sums_all_features(
                self._numbers, rows, thresholds, np.stack([np.ones(len(rows)), labels])
            )
        values = self._numbers.T.take(numbers[:, None] * len(self.rows) + rows)
        thresholds = _interpolate_thresholds(
            values.min(axis=1), values.max(axis=1), shares
        )
        classes = sums.nonzero()[0][1:]
        right_sums = np.zeros((len(numbers), len(sums)))
        class_sizes = sums.take(classes).astype(np.intp)
        is_above = (values > thresholds[:, None]).view(np.uint8)
        right_sums[:, classes] = np.add.reduceat(
            is_above, class_sizes.cumsum() - class_sizes, 1, np.int32
        )
        right_sums[:, 0] = right_sums.sum(axis=1)
        return thresholds, right_sums


def _columns(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Transpose the selected rows, in chunks that fit in the CPU cache."""
    columns = np.empty((matrix.shape[1], len(rows)))
    step = _CELLS_PER_BLOCK // (matrix.shape[1] + 1) + 1
    for start in range(0, len(rows), step):
        columns[:, start : start + step] = matrix.take(
            rows[start : start + step], axis=0
        ).T
    return columns


def _factorize_slots(slots: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct slots and each cell's index into them."""
    if width > slots.size:
        distinct, codes = np.unique(slots, return_inverse=True)
        return distinct.astype(np.intp), codes.reshape(slots.shape).astype(
            np.min_scalar_type(len(distinct))
        )
    distinct = np.flatnonzero(np.bincount(slots.ravel()))
    codes = np.zeros(width, np.min_scalar_type(len(distinct)))
    codes[distinct] = np.arange(len(distinct))
    return distinct, codes.take(slots)


def _min_max_all_features(
    numbers: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max of every numeric feature, reading whole rows in chunks that fit in the CPU cache."""
    mins = np.inf
    maxs = -np.inf
    step = _CELLS_PER_BLOCK // numbers.shape[1] + 1
    for start in range(0, len(rows), step):
        block = numbers.take(rows[start : start + step], axis=0)
        mins = np.minimum(mins, block.min(axis=0))
        maxs = np.maximum(maxs, block.max(axis=0))
    return mins, maxs


def _right_sums_all_features(
    numbers: np.ndarray, rows: np.ndarray, thresholds: np.ndarray, row_stats: np.ndarray
) -> np.ndarray:
    """Sum ``row_stats``, which has one column per row, over the rows above each numeric feature's threshold."""
    step = _CELLS_PER_BLOCK // numbers.shape[1] + 1
    spans = (slice(start, start + step) for start in range(0, len(rows), step))
    return sum(
        row_stats[:, span]
        @ (numbers.take(rows[span], axis=0) > thresholds).astype(float)
        for span in spans
    ).T


def _get_max_features(width: int, class_count: int) -> int:
    return max(1, math.isqrt(width)) if class_count else width


def _interpolate_thresholds(
    mins: np.ndarray, maxs: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    thresholds = mins + shares * (maxs - mins)
    return np.where(thresholds < maxs, thresholds, mins)


def _split_nodes(
    level: Level, nodes: np.ndarray, rows: SampleSource, width: int, class_count: int
) -> None:
    """Assign each node its best candidate split, unless it is pure or all its slots are constant."""
    keys = level.keys[nodes]
    row_counts = level.row_counts[nodes]
    max_features = _get_max_features(width, class_count)
    # Aggregate indicators first: if enough are non-constant, the priority cutoff prunes most numeric features.
    cells, right_sums = rows.gather(
        partial(_indicator_sums, keys, max_features, class_count), sum_by_key
    )
    *indicators, cutoffs = _select_candidate_slots(
        keys, row_counts, max_features, *np.divmod(cells, max(width, 1)), right_sums
    )

    mins, negated_maxs = np.hsplit(
        rows.gather(partial(_min_max_by_node, keys, cutoffs), min_by_key)[1], 2
    )
    is_impure = mins[:, -1] < -negated_maxs[:, -1]
    mins = mins[:, :-1]
    maxs = -negated_maxs[:, :-1]
    thresholds = _interpolate_thresholds(
        mins, maxs, _draw_uniform(keys[:, None], np.arange(mins.shape[1]))
    )
    can_split = (mins < maxs) & is_impure[:, None]
    numeric = (
        *np.nonzero(can_split),
        rows.gather(partial(_right_sums_by_node, thresholds, can_split), sum_by_key)[1][
            can_split
        ],
    )
    indicators = [values[is_impure[indicators[0]]] for values in indicators]
    _apply_best_splits(
        level,
        nodes,
        max_features,
        thresholds,
        *map(np.concatenate, zip(indicators, numeric)),
    )


def _apply_best_splits(
    level: Level,
    nodes: np.ndarray,
    draws: int,
    thresholds: np.ndarray,
    *candidates: np.ndarray,
) -> None:
    """Split each node on its best sampled slot. ``candidates`` holds node indices, slots and right-child sums."""
    keys = level.keys[nodes]
    node_ids, slots, right_sums, _ = _select_candidate_slots(
        keys, level.row_counts[nodes], draws, *candidates
    )

    # Round the gain so that equivalent splits tie regardless of summation order.
    left_sums = level.sums[nodes[node_ids]] - right_sums
    mean_diffs = (
        left_sums[:, 1:] / left_sums[:, :1] - right_sums[:, 1:] / right_sums[:, :1]
    )
    gains = np.float32(
        np.sqrt(left_sums[:, 0] * right_sums[:, 0] * (mean_diffs**2).sum(axis=1))
    )
    _, starts, counts = run_length_encode(node_ids)
    best = np.flatnonzero(
        gains == np.repeat(np.maximum.reduceat(gains, starts), counts)
    )
    best = best[run_length_encode(node_ids[best])[1]]

    node_ids, slots = node_ids[best], slots[best]
    best_thresholds = _draw_uniform(keys[node_ids], slots)
    is_numeric = slots < thresholds.shape[1]
    best_thresholds[is_numeric] = thresholds[node_ids[is_numeric], slots[is_numeric]]
    level.slots[nodes[node_ids]], level.thresholds[nodes[node_ids]] = (
        slots,
        best_thresholds,
    )
    level.right_sums[nodes[node_ids]] = right_sums[best]


def _select_candidate_slots(
    keys: np.ndarray,
    row_counts: np.ndarray,
    draws: int,
    places: np.ndarray,
    slots: np.ndarray,
    right_sums: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Select each node's first ``draws`` non-constant slots in priority order.

    Also returns each node's cutoff: the priority of its last selected slot, or the maximum value if it has too few.
    """
    selected = np.flatnonzero(
        (0 < right_sums[:, 0]) & (right_sums[:, 0] < row_counts[places])
    )
    priorities = _turns_from(_priority_offsets(keys)[places[selected]], slots[selected])
    selected = selected[np.argsort(places[selected] << _PRIORITY_BITS | priorities)]
    _, starts, counts = run_length_encode(places[selected])
    last = selected[starts[counts >= draws] + draws - 1]
    cutoffs = np.full(len(keys), 2**_PRIORITY_BITS - 1, np.uint32)
    cutoffs[places[last]] = _turns(keys[places[last]], slots[last])
    selected = selected[np.arange(len(selected)) - np.repeat(starts, counts) < draws]
    return places[selected], slots[selected], right_sums[selected], cutoffs


def _indicator_sums(
    keys: np.ndarray, draws: int, class_count: int, sample: Sample
) -> KeyedArrays:
    """Aggregate the rows in which each candidate indicator is set, keyed by ``node_id * width + slot``."""
    if sample.slot_index is None:
        return _indicator_sums_from_cells(
            keys,
            draws,
            class_count,
            sample,
            sample.design.slots.take(sample.rows, axis=0),
        )
    (node_ids, starts, counts), (_, slots, width) = (
        run_length_encode(sample.places),
        sample.design,
    )
    is_large = _PRIORITIES_PER_CELL * counts * slots.shape[1] >= len(
        sample.slot_index.slots
    )
    results = []
    for node_id, start, count in zip(
        node_ids[is_large], starts[is_large], counts[is_large]
    ):
        node_slots, sums = _indicator_sums_from_index(
            keys[node_id, None], draws, class_count, sample, sample.rows[start:][:count]
        )
        results.append((node_slots + node_id * width, sums))
    if not is_large.all():
        in_small_node = ~is_large.repeat(counts)
        remaining = sample._replace(
            rows=sample.rows[in_small_node], places=sample.places[in_small_node]
        )
        results.append(
            _indicator_sums_from_cells(
                keys,
                draws,
                class_count,
                remaining,
                np.ascontiguousarray(slots.pick(remaining.rows).T),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _indicator_sums_from_index(
    key: np.ndarray, draws: int, class_count: int, sample: Sample, rows: np.ndarray
) -> KeyedArrays:
    """Return a node's slots and their sums up to its priority cutoff, using the slot index to skip other cells."""
    index = sample.slot_index
    classes = np.zeros(len(sample.labels), np.min_scalar_type(class_count))
    # Rows of other nodes are counted in class 0, whose column is then overwritten with the row count.
    classes[rows] = 1 + sample.labels.take(rows)
    priorities = _turns(key, index.slots)
    fraction = 1.5 * draws * math.sqrt(len(classes) / len(rows)) / len(index.slots)
    while True:
        sampled = np.flatnonzero(
            priorities <= int(min(fraction, 1) * (2**_PRIORITY_BITS - 1))
        )
        slot_positions, row_ids = index.cells(sampled)
        sums = np.bincount(
            slot_positions * (1 + class_count) + classes.take(row_ids),
            minlength=len(sampled) * (1 + class_count),
        )
        sums = sums.reshape(-1, 1 + class_count).astype(float)
        sums[:, 0] = sums[:, 1:].sum(axis=1)
        is_selected = sums[:, 0] > 0
        candidate_priorities = priorities[
            sampled[is_selected & (sums[:, 0] < len(rows))]
        ]
        if len(candidate_priorities) >= draws:
            is_selected &= (
                priorities[sampled]
                <= np.partition(candidate_priorities, draws - 1)[draws - 1]
            )
        if len(candidate_priorities) >= draws or fraction >= 1:
            return index.slots[sampled[is_selected]].astype(np.int64), sums[is_selected]
        fraction *= 1.5 * draws / (len(candidate_priorities) + 1)


def _indicator_sums_from_cells(
    keys: np.ndarray, draws: int, class_count: int, sample: Sample, slots: np.ndarray
) -> KeyedArrays:
    """Compute ``_indicator_sums`` by scanning the slots of each row in the sample."""
    width = max(sample.design.width, 1)
    if (sample.places[-1] + 1 - sample.places[0]) * width <= (
        len(slots) if class_count else slots.size
    ):
        return _indicator_sums_dense(keys, draws, class_count, sample, slots, width)
    selected = (
        _prefilter_cells(keys, draws, sample.places, slots, width)
        if draws < width
        else np.arange(slots.size)
    )
    row_positions = selected // max(slots.shape[1], 1)
    encoded = pa.array(
        slots.take(selected) + sample.places[row_positions] * width
    ).dictionary_encode()
    group_ids = encoded.indices.to_numpy().astype(np.intp)
    rows = sample.rows[row_positions]
    sums = [np.bincount(group_ids, stat.take(rows)) for stat in sample.addends]
    return encoded.dictionary.to_numpy(), np.column_stack(sums)


def _prefilter_cells(
    keys: np.ndarray, draws: int, places: np.ndarray, slots: np.ndarray, width: int
) -> np.ndarray:
    """Return the flat indices of the cells within a priority cutoff computed from a row subsample.

    A slot that varies in the subsample also varies in the node, so slots past the cutoff are safe to prune.
    """
    sampled_slots = slots[::_SAMPLE_STRIDE]
    sampled_node_ids = places[::_SAMPLE_STRIDE]
    cells, counts = np.unique(
        sampled_slots + sampled_node_ids[:, None] * width, return_counts=True
    )
    *_, cutoffs = _select_candidate_slots(
        keys,
        np.bincount(sampled_node_ids),
        draws,
        *np.divmod(cells, width),
        counts[:, None],
    )
    return np.flatnonzero(
        _turns_from(_priority_offsets(keys)[places, None], slots)
        <= cutoffs[places, None]
    )


def _indicator_sums_dense(
    keys: np.ndarray,
    draws: int,
    class_count: int,
    sample: Sample,
    slots: np.ndarray,
    width: int,
) -> KeyedArrays:
    """Compute ``_indicator_sums`` with a dense histogram, avoiding hashing when rows outnumber (node, slot) pairs."""
    (node_ids, _, counts), row_counts = run_length_encode(sample.places), np.zeros(
        len(keys)
    )
    row_counts[node_ids], first_node = counts, node_ids[0]
    bins = np.add(slots.T, ((node_ids - first_node) * width).repeat(counts), order="C")
    sums = _sums_by_bin(
        bins,
        (node_ids[-1] + 1 - first_node) * width,
        sample.labels.take(sample.rows),
        class_count,
    )
    cells = np.flatnonzero(sums[0])
    if draws < width:
        candidates = *np.divmod(cells + first_node * width, width), sums.T[cells]
        *_, cutoffs = _select_candidate_slots(keys, row_counts, draws, *candidates)
        cells = cells[
            _turns(keys[candidates[0]], candidates[1]) <= cutoffs[candidates[0]]
        ]
    return cells + first_node * width, sums.T[cells]


def _sums_by_bin(
    bins: np.ndarray, size: int, labels: np.ndarray, class_count: int
) -> np.ndarray:
    """Return one column of sums per bin. ``bins`` has one column per label and may be modified in place."""
    sums = np.empty((1 + max(class_count, 1), size))
    if class_count:
        bins += labels.astype(np.intp) * size
        sums[1:] = np.bincount(bins.ravel(), minlength=class_count * size).reshape(
            -1, size
        )
        sums[1:].sum(axis=0, out=sums[0])
    else:
        sums[:] = [
            np.bincount(bins.ravel(), weights, size)
            for weights in (None, np.tile(labels, len(bins)))
        ]
    return sums


def _min_max_by_node(
    keys: np.ndarray, last_turns: np.ndarray, sample: Sample
) -> KeyedArrays:
    """Return each node's numeric feature and label minima, then their negated maxima. Features past the cutoff get 0."""
    (node_ids, starts, counts), numeric_count = (
        run_length_encode(sample.places),
        sample.design.numbers.shape[1],
    )
    feature_mask = (
        _turns(keys[node_ids, None], np.arange(numeric_count))
        <= last_turns[node_ids, None]
    )
    bounds = np.full((2, len(node_ids), numeric_count + 1), np.inf)
    labels = sample.labels.take(sample.rows)
    bounds[:, :, -1] = np.minimum.reduceat(labels, starts), -np.maximum.reduceat(
        labels, starts
    )
    is_large = counts * feature_mask.sum(axis=1) >= _CHUNK_CELLS
    for node, _, features, block in _iter_node_chunks(
        sample, starts, counts, feature_mask & is_large[:, None]
    ):
        bounds[:, node, features] = np.minimum(
            bounds[:, node, features], [block.min(axis=1), -block.max(axis=1)]
        )
    for nodes, span, features, block in _blocks(
        sample, starts, counts, feature_mask & ~is_large[:, None]
    ):
        bounds[0][nodes, features] = np.minimum.reduceat(
            block, starts[nodes] - span.start, 1
        ).T
        bounds[1][nodes, features] = -np.maximum.reduceat(
            block, starts[nodes] - span.start, 1
        ).T
    bounds[:, :, :-1][:, ~feature_mask] = 0
    return node_ids, np.hstack(bounds)


def _right_sums_by_node(
    thresholds: np.ndarray, wanted: np.ndarray, sample: Sample
) -> KeyedArrays:
    """Aggregate the rows above the threshold for each node and selected numeric feature."""
    node_ids, starts, counts = run_length_encode(sample.places)
    thresholds = thresholds[node_ids]
    wanted = wanted[node_ids]
    sums = np.zeros((*wanted.shape, len(sample.addends)))
    is_large = counts * wanted.sum(axis=1) >= _LARGE_NODE_CELLS
    for node, rows, features, block in _iter_node_chunks(
        sample, starts, counts, wanted & is_large[:, None]
    ):
        row_stats = np.array([stat.take(rows) for stat in sample.addends], float)
        sums[node, features] += (block > thresholds[node, features, None]).astype(
            float
        ) @ row_stats.T
    for nodes, span, features, block in _blocks(
        sample, starts, counts, wanted & ~is_large[:, None]
    ):
        is_above = block > thresholds[nodes, features].T.repeat(counts[nodes], axis=1)
        row_stats = np.array([stat.take(sample.rows[span]) for stat in sample.addends])
        sums[nodes, features] = np.add.reduceat(
            is_above * row_stats[:, None], starts[nodes] - span.start, 2
        ).T
    return node_ids, sums


def _iter_node_chunks(
    sample: Sample, starts: np.ndarray, counts: np.ndarray, wanted: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (node, rows, numeric features, values) for each node's selected features, in CPU cache-sized chunks."""
    matrix = sample.design.numbers
    for node in np.flatnonzero(wanted.any(axis=1)):
        features, node_rows = (
            np.flatnonzero(wanted[node]),
            sample.rows[starts[node] :][: counts[node]],
        )
        step = _CELLS_PER_BLOCK // len(features) + 1
        for rows in (
            node_rows[start : start + step] for start in range(0, len(node_rows), step)
        ):
            if (
                sample.slot_index is None
                and 3 * len(features) > _ROW_OVERHEAD_CELLS + matrix.shape[1]
            ):
                yield node, rows, np.arange(matrix.shape[1]), matrix.take(
                    rows, axis=0
                ).T
            else:
                yield node, rows, features, _gather_values(sample, features, rows)


def _blocks(
    sample: Sample, starts: np.ndarray, counts: np.ndarray, wanted: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
    """Yield (nodes, row span, numeric features, values) for adjacent nodes, batching the features any of them selects."""
    ends = starts + counts
    for _, first, size in zip(
        *run_length_encode(starts // _ROWS_PER_BLOCK + ends // _ROWS_PER_BLOCK)
    ):
        nodes = slice(first, first + size)
        span = slice(starts[first], ends[first + size - 1])
        features, step = (
            np.flatnonzero(wanted[nodes].any(axis=0)),
            _CELLS_PER_BLOCK // (span.stop - span.start) + 1,
        )
        for feature_batch in (
            features[start : start + step] for start in range(0, len(features), step)
        ):
            yield nodes, span, feature_batch, _gather_values(
                sample, feature_batch, sample.rows[span]
            )


def _gather_values(sample: Sample, numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
    matrix = sample.design.numbers
    return (
        matrix.pick(rows, numbers)
        if sample.slot_index
        else matrix.take(numbers[:, None] + rows * matrix.shape[1])
    )


def _turns(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Hash each slot to its sampling priority within a node. Lower values are sampled first.

    The hash is kept cheap because every nonzero cell needs one. It is a bijection per node, so priorities never tie.
    """
    return _turns_from(_priority_offsets(keys), slots)


def _priority_offsets(keys: np.ndarray) -> np.ndarray:
    return mix(keys, _ORDER_SEED).astype(np.uint32)


def _turns_from(offsets: np.ndarray, slots: np.ndarray) -> np.ndarray:
    priorities = slots.astype(np.uint32) + offsets
    priorities *= _HASH_MULTIPLIERS[0]
    priorities ^= priorities >> 15
    priorities *= _HASH_MULTIPLIERS[1]
    return priorities


def _draw_uniform(keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (draw_hashes(keys, slots, _THRESHOLD_SEED) >> np.uint64(11)) / 2**53
