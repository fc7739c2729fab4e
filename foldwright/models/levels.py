"""Level-wise tree growth for forests, independent of the split rule."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, NamedTuple, Protocol

import numpy as np

from foldwright.hashing import mix
from foldwright.models.column_store import SlotIndex
from foldwright.models.vectors import Design, Packer

LEAF = -1

_CHILD_SEED = 0
# Comparing a whole column costs about as much as selecting this fraction of its rows by index.
_MASKED_FRACTION = 1 / 8
# Number of traversal steps between filtering out the rows that have reached a leaf.
_STEPS_PER_SWEEP = 5

# Distinct integer keys, and a row of values for each.
KeyedArrays = tuple[np.ndarray, np.ndarray]


class Routes(NamedTuple):
    """Tree nodes in breadth-first order, roots first. Each right child directly follows its left sibling."""

    slots: np.ndarray
    thresholds: np.ndarray
    left_children: np.ndarray

    @classmethod
    def of(
        cls, slots: np.ndarray, thresholds: np.ndarray, first_child: int
    ) -> "Routes":
        return cls(slots, thresholds, first_child + 2 * (np.cumsum(slots != LEAF) - 1))

    def step(self, nodes: np.ndarray, design: Design, rows: np.ndarray) -> np.ndarray:
        return self.left_children[nodes] + (
            design.cells(rows, self.slots[nodes]) > self.thresholds[nodes]
        )

    def descend(self, root: int, design: Design) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        return next(self.descend_all([root], design))

    def descend_all(self, roots: Iterable[int], design: Design) -> Iterator[np.ndarray]:
        """For each root, yield the leaf index of every row. Each step reads only the value that its split tests."""
        numeric_count = design.numbers.shape[1]
        features = np.hstack([design.numbers, design.slots], dtype=float)
        # Slots increase across columns, so the per-column maxima identify which column can contain a slot.
        max_slots = np.maximum.accumulate(
            np.append(np.arange(numeric_count), design.slots.max(axis=0, initial=-1))
        )
        columns = max_slots[:-1].searchsorted(self.slots)
        is_leaf = self.slots == LEAF
        # A row goes right if lower bound < value <= upper bound. A leaf is its own left child.
        lower_bounds = np.where(
            self.slots < numeric_count, self.thresholds, self.slots - 1
        )
        upper_bounds = np.where(
            is_leaf, -np.inf, np.where(self.slots < numeric_count, np.inf, self.slots)
        )
        left_children = np.where(is_leaf, np.arange(len(is_leaf)), self.left_children)
        for root in roots:
            leaves = np.full(len(features), root)
            rows = np.arange(len(features))
            while len(rows := rows.compress(~is_leaf.take(leaves.take(rows)))):
                nodes = leaves.take(rows)
                row_offsets = rows * features.shape[1]
                for _ in range(_STEPS_PER_SWEEP):
                    values = features.take(row_offsets + columns.take(nodes))
                    nodes = left_children.take(nodes) + (
                        (values > lower_bounds.take(nodes))
                        & (values <= upper_bounds.take(nodes))
                    )
                leaves[rows] = nodes
            yield leaves

    def leading_to(self, is_target: np.ndarray) -> np.ndarray:
        """Return a mask of the target nodes and their ancestors."""
        on_path = is_target.copy()
        split_nodes = np.flatnonzero(self.slots != LEAF)
        left = self.left_children[split_nodes]
        while (
            is_new_ancestor := (on_path[left] | on_path[left + 1])
            & ~on_path[split_nodes]
        ).any():
            on_path[split_nodes[is_new_ancestor]] = True
        return on_path

    def part(
        self, root: int, design: Design, first_slots: np.ndarray, visited: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Partition rows by leaf, yielding each non-empty leaf in ``visited`` with its rows, in ascending order.

        Each split reads a single column, which is much cheaper than ``descend`` when nodes have many rows.
        The largest nodes store their rows as a boolean mask, so their splits read that column sequentially.
        ``first_slots`` holds the lowest slot of each categorical column in the design matrix.
        """
        level = [(root, np.ones(len(design.numbers), bool))]
        while level := [
            (node, rows) for node, rows in level if visited[node] and len(rows)
        ]:
            parents, level = level, []
            for node, rows in parents:
                slot = self.slots[node]
                left = self.left_children[node]
                is_mask = rows.dtype == bool
                if is_mask and (
                    slot == LEAF
                    or np.count_nonzero(rows) < _MASKED_FRACTION * len(rows)
                ):
                    is_mask, rows = False, np.flatnonzero(rows)
                if slot == LEAF:
                    if len(rows):
                        yield node, rows
                    continue
                indexer = slice(None) if is_mask else rows
                if slot < design.numbers.shape[1]:
                    goes_right = (
                        design.numbers[:, slot][indexer] > self.thresholds[node]
                    )
                else:
                    goes_right = design.slots[
                        :, first_slots.searchsorted(slot, "right") - 1
                    ][indexer] == int(slot)
                for child, child_mask in (left, ~goes_right), (left + 1, goes_right):
                    if visited[child]:
                        level.append(
                            (
                                child,
                                (
                                    rows & child_mask
                                    if is_mask
                                    else rows.compress(child_mask)
                                ),
                            )
                        )


@dataclass
class Level:
    """Tree nodes with ``sums`` over their rows (row count first) and ``right_sums`` over the rows that go right."""

    trees: np.ndarray
    paths: np.ndarray
    depths: np.ndarray
    keys: np.ndarray
    sums: np.ndarray
    slots: np.ndarray
    thresholds: np.ndarray
    right_sums: np.ndarray

    @classmethod
    def of_leaves(
        cls,
        trees: np.ndarray,
        paths: np.ndarray,
        depths: np.ndarray,
        keys: np.ndarray,
        sums: np.ndarray,
    ):
        return cls(
            trees,
            paths,
            depths,
            keys,
            sums,
            np.full(len(keys), LEAF),
            np.zeros(len(keys)),
            np.zeros_like(sums),
        )

    @classmethod
    def of_roots(cls, trees: np.ndarray, seed: int, sums: np.ndarray) -> "Level":
        return cls.of_leaves(
            trees,
            np.full(len(trees), "", object),
            np.zeros_like(trees),
            mix(trees, seed),
            sums,
        )

    @classmethod
    def joined(cls, levels: list["Level"]) -> "Level":
        return cls(
            *map(np.concatenate, zip(*(vars(level).values() for level in levels)))
        )

    @property
    def row_counts(self) -> np.ndarray:
        return self.sums[:, 0]

    def take(self, nodes: np.ndarray) -> "Level":
        return Level(*(values[nodes] for values in vars(self).values()))

    def routes(self) -> Routes:
        return Routes.of(
            self.slots, self.thresholds, np.count_nonzero(self.depths == 0)
        )

    def children(self) -> "Level":
        parents = self.take(np.repeat(np.flatnonzero(self.slots != LEAF), 2))
        sides = np.arange(len(parents.keys)) % 2
        paths = parents.paths + np.array(["L", "R"], object)[sides]
        sums = np.where(
            sides[:, None], parents.right_sums, parents.sums - parents.right_sums
        )
        return Level.of_leaves(
            parents.trees,
            paths,
            parents.depths + 1,
            draw_hashes(parents.keys, sides, _CHILD_SEED),
            sums,
        )


class Sample(NamedTuple):
    """Selected ``rows`` of an in-memory design matrix, sorted by node index (``places``).

    The design matrix should be row-major, or stored as ``PackedColumns`` if ``slot_index`` is set.
    ``addends`` holds one array for each statistic to sum.
    """

    design: Design
    labels: np.ndarray
    addends: list[np.ndarray]
    rows: np.ndarray
    places: np.ndarray
    slot_index: SlotIndex | None = None

    def moved_to(self, node_indices: np.ndarray) -> "Sample":
        """Return the sample with its rows reassigned to new nodes, dropping those assigned -1."""
        # Downcast because small integer types use a linear-time radix sort.
        sort_keys = node_indices.astype(
            np.min_scalar_type(-1 - node_indices.max(initial=0))
        )
        order = np.argsort(sort_keys, kind="stable")[
            np.count_nonzero(node_indices < 0) :
        ]
        return self._replace(rows=self.rows[order], places=node_indices[order])

    def gather(self, compute_stats: Callable[["Sample"], Any], merge: Callable) -> Any:
        return compute_stats(self)


class ChunkedSample(NamedTuple):
    """A sample that is aggregated ``size`` rows at a time to limit the size of intermediate arrays."""

    sample: Sample
    size: int

    def gather(self, compute_stats: Callable[[Sample], Any], merge: Callable) -> Any:
        starts = range(self.size, len(self.sample.rows), self.size)
        chunks = zip(
            np.split(self.sample.rows, starts), np.split(self.sample.places, starts)
        )
        return reduce(
            merge,
            (
                compute_stats(self.sample._replace(rows=rows, places=nodes))
                for rows, nodes in chunks
            ),
        )


class SampleSource(Protocol):
    """The rows of a set of nodes, either in an in-memory ``Sample`` or distributed across a table."""

    def gather(self, compute_stats: Callable[[Sample], Any], merge: Callable) -> Any:
        """Apply ``compute_stats`` to each underlying sample and combine the results with ``merge``."""


class SplitRule(Protocol):
    trees: int
    max_depth: int | None
    seed: int

    def addends(
        self, labels: np.ndarray, row_keys: np.ndarray, tree: int, class_count: int
    ) -> list[np.ndarray]:
        """Return the per-row statistics that a tree's nodes sum. The first is 1 for every row."""

    def is_open(self, level: Level) -> np.ndarray:
        """Return a mask of the nodes that may still be split, based on their sums and depth."""

    def split(
        self,
        level: Level,
        nodes: np.ndarray,
        rows: SampleSource,
        width: int,
        class_count: int,
    ) -> None:
        """Set the slot, threshold and right sums in place for each of ``nodes`` that has a valid split."""

    def grow(self, crown: Level, sample: Sample, class_count: int) -> Level:
        """Grow subtrees from the ``crown`` nodes containing the sample's rows. Return all their nodes in any order."""

    def measured_per_node(self, packer: Packer, class_count: int) -> int:
        """Estimate the maximum number of sets of sums that a scan produces per node."""

    def reads_few_slots(self, packer: Packer, class_count: int) -> bool:
        """Return whether ``split`` benefits from samples that have a slot index."""

    def means(self, sums: np.ndarray) -> np.ndarray:
        """Return each node's prediction: the class probabilities or the target mean."""


def _merge_by_key(
    combine: np.ufunc, first: KeyedArrays, second: KeyedArrays
) -> KeyedArrays:
    keys, values = map(np.concatenate, zip(first, second))
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return unique_keys, combine.reduceat(values[order], starts)


sum_by_key = partial(_merge_by_key, np.add)
min_by_key = partial(_merge_by_key, np.minimum)


def grow_subtrees(
    rule: SplitRule, class_count: int, crown: Level, sample: Sample
) -> Level:
    """Grow subtrees from the ``crown`` nodes containing the sample's rows. Return those nodes and their descendants."""
    roots, node_indices = np.unique(sample.places, return_inverse=True)
    levels = [crown.take(roots)]
    while (can_split := rule.is_open(levels[-1])).any():
        level = levels[-1]
        nodes = np.flatnonzero(can_split)
        sample = sample.moved_to(
            np.where(
                (node_indices >= 0) & can_split[node_indices],
                np.cumsum(can_split)[node_indices] - 1,
                -1,
            )
        )
        rule.split(level, nodes, sample, sample.design.width, class_count)
        node_indices = np.full(len(sample.places), -1)
        is_active = level.slots[nodes[sample.places]] != LEAF
        routes = Routes.of(level.slots, level.thresholds, first_child=0)
        node_indices[is_active] = routes.step(
            nodes[sample.places[is_active]], sample.design, sample.rows[is_active]
        )
        levels.append(level.children())
    return Level.joined(levels)


def draw_hashes(keys: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    return mix(keys + offsets.astype(np.uint64), seed)


def run_length_encode(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the value, start index and length of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    (bounds,) = is_boundary.nonzero()
    return sorted_values[bounds[:-1]], bounds[:-1], bounds[1:] - bounds[:-1]
