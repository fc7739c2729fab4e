"""NumPy routines for a single boosted tree: leaf assignment, histograms and best-first growth.

Implements the second-order histogram algorithm of Chen and Guestrin (2016) and Ke et al. (2017).
Matrices have shape (features, rows).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np

from foldwright.models.binning import Binning

_GRADIENT, _HESSIAN, _ROWS = range(3)
_MIN_HESSIAN = 1e-3
_ROUNDING_TOLERANCE = 1e-10
_CELLS_PER_CHUNK = 2**15


@dataclass
class Tree:
    """A binary decision tree. Split ``i`` routes rows to node ``2i + 1``, or ``2i + 2`` if above the threshold."""

    values: list[float] = field(default_factory=lambda: [0.0])
    row_counts: list[int] = field(default_factory=lambda: [0])
    splits: list[tuple[int, int, float]] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(columns.shape[1], np.min_scalar_type(2 * len(self.splits)))
        for index, (parent, feature, threshold) in enumerate(self.splits):
            offset = node_ids.dtype.type(2 * index + 1 - parent) + (
                columns[feature] > threshold
            ).view(np.uint8)
            offset *= (node_ids == parent).view(np.uint8)
            node_ids += offset
        return node_ids

    def predict(self, columns: np.ndarray) -> np.ndarray:
        return np.take(self.values, self.leaves(columns))

    def unbinned(self, binning: Binning) -> "Tree":
        """Return an equivalent tree that splits on raw feature values instead of bin indices."""
        splits = [
            (node, binning.inputs[i], float(binning.edges[i][bin_idx]))
            for node, i, bin_idx in self.splits
        ]
        return replace(self, splits=splits)

    def nodes(self) -> Iterator[tuple]:
        """Yield (path, 1-based split number, feature, threshold, gain, row count, value) for each node."""
        paths, splits = [""], {}
        for split_number, ((node, feature, threshold), gain) in enumerate(
            zip(self.splits, self.gains), 1
        ):
            paths += [paths[node] + "L", paths[node] + "R"]
            splits[node] = split_number, feature, threshold, gain
        for node, path in enumerate(paths):
            yield path, *splits.get(node, [None] * 4), self.row_counts[
                node
            ], self.values[node]


@dataclass(frozen=True)
class TreeParams:
    max_depth: int
    max_leaves: int = 31
    min_leaf_rows: int = 20
    leaf_penalty: float = 0.0


@dataclass
class _Bud:
    """A candidate tree node. Its ``histogram`` is retained until its children's histograms are computed."""

    sums: np.ndarray
    depth: int
    value: float
    gain: float = 0.0
    split: tuple[int, int] = (0, 0)
    children: tuple["_Bud", ...] = ()
    histogram: np.ndarray | None = None

    @property
    def smaller_side(self) -> int:
        return int(self.children[1].sums[_ROWS] < self.children[0].sums[_ROWS])


class Sapling:
    """A best-first tree builder that splits the highest-gain leaf, using about one scan per level.

    Computing histograms for one split at a time would take a scan per leaf. Instead, the tree is rebuilt
    after every scan from the gains known so far, and the next scan computes all missing child
    histograms. Once none are missing, the result is exactly the best-first tree.

    ``nodes`` lists the leaves of ``tree`` that need histograms, and is empty once the tree is complete.
    Only the smaller sibling is scanned; the other's histogram is derived by subtraction from the parent's.
    """

    def __init__(self, shape: TreeParams, rate: float, bin_counts: np.ndarray) -> None:
        self.tree = Tree()
        self.nodes = [0]
        self._shape = shape
        self._rate = rate
        self._bin_counts = bin_counts
        self._first_bins = np.cumsum(bin_counts) - bin_counts
        self._root: _Bud | None = None
        self._parents: list[_Bud] = []

    @property
    def histogram_bytes(self) -> int:
        return 3 * 8 * len(self.nodes) * self._bin_counts.sum()

    def without_histograms(self) -> "Sapling":
        """Return a lightweight copy on which tasks can call ``measure``."""
        builder = Sapling(self._shape, self._rate, self._bin_counts)
        builder.tree, builder.nodes = self.tree, self.nodes
        return builder

    def state(self) -> tuple[list[dict], list[int]]:
        """Export the state a lightweight copy needs to call ``grow``, as built-in types and arrays."""
        candidates = [self._root]
        for node in candidates:
            candidates.extend(node.children)
        indices = {id(node): index for index, node in enumerate(candidates)}
        records = [
            vars(node) | {"children": [indices[id(child)] for child in node.children]}
            for node in candidates
        ]
        return records, [indices[id(parent)] for parent in self._parents]

    def restore(self, records: list[dict], parents: list[int]) -> None:
        candidates = [_Bud(**record) for record in records]
        for node in candidates:
            node.children = tuple(candidates[index] for index in node.children)
        self._root, self._parents = candidates[0], [
            candidates[index] for index in parents
        ]

    def asked_rows(self, binned: np.ndarray) -> np.ndarray:
        """Return the indices of rows in the nodes that still need histograms."""
        is_pending = np.zeros(len(self.tree.values), bool)
        is_pending[self.nodes] = True
        return np.flatnonzero(is_pending.take(self.tree.leaves(binned)))

    def measure(
        self,
        binned: np.ndarray,
        skip_mask: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        twins: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute gradient, hessian and row count histograms, shaped (3, nodes, concatenated feature bins).

        ``twins`` comes from ``Binning.twins``. Duplicate features reuse the histogram of their first occurrence.
        """
        twins = np.arange(len(binned)) if twins is None else twins
        unique_features = np.flatnonzero(twins == np.arange(len(twins)))
        node_positions = np.full(len(self.tree.values), -1)
        node_positions[self.nodes] = np.arange(len(self.nodes))
        node_positions = node_positions.take(self.tree.leaves(binned))
        rows = np.flatnonzero((node_positions >= 0) & ~skip_mask)
        n_bins = self._bin_counts.sum()
        # Process features in chunks so the working set fits in the CPU cache.
        step = int(np.clip(_CELLS_PER_CHUNK // max(len(rows), 1), 1, len(binned)))
        # Pack gradients and hessians into complex numbers to accumulate both in one addition.
        grad_hess = np.tile(gradient[rows] + 1j * hessian[rows], step)
        node_offsets = node_positions[rows] * n_bins
        sums = np.zeros(len(self.nodes) * n_bins, complex)
        counts = np.zeros(len(self.nodes) * n_bins, np.int64)
        # With squared error loss every hessian is 1, so the hessian sums equal the row counts.
        needs_counts = (grad_hess.imag != 1).any()
        for features in (
            unique_features[start : start + step]
            for start in range(0, len(unique_features), step)
        ):
            chunk = binned[features]
            bin_indices = self._first_bins[features, None] + node_offsets
            bin_indices += (
                chunk.take(rows, axis=1) if len(rows) < len(node_positions) else chunk
            )
            np.add.at(sums, bin_indices.ravel(), grad_hess[: bin_indices.size])
            if needs_counts:
                np.add.at(counts, bin_indices.ravel(), 1)
        hist = np.stack(
            [sums.real, sums.imag, counts if needs_counts else sums.imag]
        ).reshape(3, len(self.nodes), -1)
        if len(unique_features) == len(twins):
            return hist
        return hist.take(
            np.arange(n_bins)
            + (self._first_bins[twins] - self._first_bins).repeat(self._bin_counts),
            2,
        )

    def grow(self, histograms: np.ndarray) -> None:
        if self._root is None:
            self._root = self._bud(
                histograms[:, 0, : self._bin_counts[0]].sum(axis=1), 0
            )
            self._find_split(self._root, histograms[:, 0])
        for parent, smaller_child_hist in zip(self._parents, histograms.swapaxes(0, 1)):
            self._find_split(
                parent.children[parent.smaller_side], smaller_child_hist.copy()
            )
            self._find_split(
                parent.children[1 - parent.smaller_side],
                parent.histogram - smaller_child_hist,
            )
            parent.histogram = None
        self._grow_afresh()

    def _grow_afresh(self) -> None:
        self.tree, self.nodes, self._parents = Tree([], []), [], []
        queue: list[tuple[float, int, _Bud]] = []

        def add_leaves(*candidates: _Bud) -> None:
            for candidate in candidates:
                if candidate.children:
                    heapq.heappush(
                        queue, (-candidate.gain, len(self.tree.values), candidate)
                    )
                self.tree.values.append(candidate.value)
                self.tree.row_counts.append(int(candidate.sums[_ROWS]))

        add_leaves(self._root)
        while queue and len(self.tree.splits) + 1 < self._shape.max_leaves:
            _, node_id, best = heapq.heappop(queue)
            self.tree.splits.append((node_id, *best.split))
            self.tree.gains.append(best.gain)
            if (
                best.histogram is not None
                and len(self.tree.splits) + 1 < self._shape.max_leaves
            ):
                self._parents.append(best)
                self.nodes.append(len(self.tree.values) + best.smaller_side)
            add_leaves(*best.children)
        # Gains found later can only lower these leaves' priority, so they will never be split.
        for _, _, candidate in queue:
            candidate.histogram = None

    def _find_split(self, node: _Bud, histogram: np.ndarray) -> None:
        if not self._may_split(node):
            return
        # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum between features.
        left = histogram.copy()
        left[:, self._first_bins[1:]] -= node.sums[:, None]
        left.cumsum(axis=1, out=left)
        right = node.sums[:, None] - left
        scores = self._merit(left) + self._merit(right)
        scores[histogram[_ROWS] == 0] = -np.inf
        best_bin = scores.argmax()
        gain = float(scores[best_bin] - max(self._merit(node.sums), 0))
        if gain > _ROUNDING_TOLERANCE * abs(scores[best_bin]):
            feature = int(np.searchsorted(self._first_bins, best_bin, side="right")) - 1
            node.gain, node.split = gain, (
                feature,
                int(best_bin - self._first_bins[feature]),
            )
            node.children = tuple(
                self._bud(side[:, best_bin].copy(), node.depth + 1)
                for side in (left, right)
            )
            node.histogram = (
                histogram if any(map(self._may_split, node.children)) else None
            )

    def _may_split(self, node: _Bud) -> bool:
        return (
            node.depth < self._shape.max_depth
            and node.sums[_ROWS] >= 2 * self._shape.min_leaf_rows
        )

    def _bud(self, sums: np.ndarray, depth: int) -> _Bud:
        return _Bud(
            sums, depth, float(-self._rate * sums[_GRADIENT] / self._curvature(sums))
        )

    def _curvature(self, sums: np.ndarray) -> np.ndarray:
        return np.maximum(sums[_HESSIAN], _MIN_HESSIAN) + self._shape.leaf_penalty

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction of a leaf with these sums, or -inf if the leaf is too small."""
        is_valid = (sums[_ROWS] >= self._shape.min_leaf_rows) & (
            sums[_HESSIAN] >= _MIN_HESSIAN
        )
        return np.where(is_valid, sums[_GRADIENT] ** 2 / self._curvature(sums), -np.inf)
