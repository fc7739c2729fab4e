"""Distributed forest training on tables of any size, and prediction from the resulting node table.

Large nodes are split level by level using statistics aggregated over all rows, in scans shared by all
trees. Once a node's rows fit in a single task, they are shuffled to a task that builds its subtree;
shallow trees are built entirely by scans, without shuffling rows. Every random choice is a hash of the
node path or row key, so the trees do not depend on where they are built. Subtrees are built in waves of
a few trees, and each wave's shuffle files are released before the next begins, so disk usage does not
grow with the number of trees. When nodes read only a few of many feature slots, the scans use a
columnar copy of the rows that is indexed by slot.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from foldwright.functions.sql import quote
from foldwright.models.column_store import PackedColumns, SlotIndex
from foldwright.models.fitted_rows import SubsetReader, drop_features
from foldwright.models.leaf_values import by_broadcast, predict_by_subtree, pack_design
from foldwright.models.levels import LEAF, Level, Routes, Sample, SplitRule
from foldwright.models.training import TrainingSet
from foldwright.models.vectors import NUMBERS, SLOTS, Design, Packer, as_lists
from foldwright.operators.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    Summaries,
    compressed_pickle,
    joined,
)
from foldwright.workspace import materialize

# Maximum total number of input values sent to a task that builds subtrees.
TASK_CELLS = 2**23
# Approximate maximum number of sums computed in one scan.
AGGREGATE_CELLS = 2**24
# Trees count as shallow up to this depth, provided a full last level can be aggregated in this many batches.
SHALLOW_DEPTH = 10
SHALLOW_BATCHES = 4
# Shallow trees are built entirely by scans if more than this many input values would otherwise be shuffled.
MOVED_CELLS = 2**24
# A wave shuffles at most this many copies of the table, or one full task per core if that is larger.
WAVE_COPIES = 4
# Maximum number of node values held in memory for prediction, whether for all trees or for one subtree.
NODE_CELLS = 2**23

_CHUNK_BYTES = 2**24
_INDEXED_BYTES = 2**26
_TRANSPOSED_CELLS = 2**16
_NODES_SCHEMA = "tree_no int, node_path string, slot int, threshold double, sums array<double>, means array<double>"


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest, stored as a DataFrame of nodes.

    ``nodes`` has the columns ``tree_no``, ``node_path``, ``slot``, ``threshold``, ``sums`` and ``means``.
    A path lists the branches from the root: ``L`` for values up to the threshold, ``R`` otherwise. Leaves
    have a null slot. ``sums`` starts with the row count, and ``means`` is the node's prediction.

    Small models are broadcast. For large models, the nodes stay distributed and rows are shuffled to
    their subtrees. Both strategies give the same results.
    """

    nodes: DataFrame
    node_count: int
    tree_count: int
    class_count: int

    @property
    def _nodes_at_once(self) -> int:
        return NODE_CELLS // (len(self.nodes.columns) + max(self.class_count, 1))

    @property
    def is_large(self) -> bool:
        return self.node_count > self._nodes_at_once

    def inputs(self, packer: Packer, output: str) -> dict[str, Column]:
        if self.is_large:
            return {f"_design_{output}": pack_design(packer)}
        predict = by_broadcast(
            self.nodes, self.tree_count, self.class_count, packer.design
        )
        return {output: predict(NUMBERS, SLOTS)}

    def score(self, rows: DataFrame, output: str) -> DataFrame:
        if (design_col_name := f"_design_{output}") not in rows.columns:
            return rows
        design = col(quote(design_col_name))
        scored_df = predict_by_subtree(
            self.nodes,
            self.tree_count,
            self.class_count,
            self._nodes_at_once,
            rows,
            design,
            output,
        )
        return scored_df.drop(design_col_name)


def grow_forest(rule: SplitRule, training: TrainingSet) -> ForestModel:
    packer, labels = training.packer, training.labels
    cells_per_row = 1 + len(packer.fill) + len(packer.slot_counts)
    if labels.row_count * cells_per_row <= TASK_CELLS or not rule.reads_few_slots(
        packer, labels.class_count
    ):
        return _grow_trees(
            _Grower(rule, training.reader, labels.class_count), training, cells_per_row
        )
    grower = _IndexedGrower(rule, training.reader, labels.class_count)
    indexed_blocks = Blocks.derive([(training.blocks, grower.indexed)])
    with indexed_blocks.cached():
        return _grow_trees(
            grower, replace(training, blocks=indexed_blocks), cells_per_row
        )


def _grow_trees(
    grower: "_Grower", training: TrainingSet, cells_per_row: int
) -> ForestModel:
    rule, labels = grower.rule, training.labels
    task_rows = max(1, TASK_CELLS // cells_per_row)
    # Trees in the same task share its rows, so a table that fits in a task is copied once per task, not per tree.
    trees_per_wave = rule.trees
    if labels.row_count > task_rows:
        trees_per_wave = max(
            WAVE_COPIES, training.cores * task_rows // labels.row_count
        )
    roots = Level.of_roots(
        np.arange(rule.trees), rule.seed, training.blocks.summarise(grower.root_sums)[0]
    )
    nodes_per_scan = max(
        1, AGGREGATE_CELLS // (grower.measured_per_node * roots.sums.shape[1])
    )
    if _is_shallow(rule, nodes_per_scan) and labels.row_count > max(
        task_rows, MOVED_CELLS // (rule.trees * cells_per_row)
    ):
        task_rows = 1
    crown = _grow_top_levels(grower, training.blocks, roots, task_rows, nodes_per_scan)
    if not _unfinished_node_mask(rule, crown, task_rows).any():
        trees_per_wave = rule.trees
    wave_dfs = [
        _grow_wave(
            grower,
            training,
            crown.take(crown.trees // trees_per_wave == wave),
            task_rows,
        )
        for wave in np.unique(crown.trees // trees_per_wave)
    ]
    nodes_df = (
        wave_dfs[0]
        if len(wave_dfs) == 1
        else materialize(reduce(DataFrame.union, wave_dfs))
    )
    return ForestModel(nodes_df, nodes_df.count(), rule.trees, labels.class_count)


def _is_shallow(rule: SplitRule, nodes_per_scan: int) -> bool:
    if rule.max_depth is None or rule.max_depth > SHALLOW_DEPTH:
        return False
    return rule.trees * 2 ** (rule.max_depth - 1) <= SHALLOW_BATCHES * nodes_per_scan


def _grow_top_levels(
    grower: "_Grower", blocks: Blocks, roots: Level, task_rows: int, nodes_per_scan: int
) -> Level:
    """Grow the top levels of every tree (the crown), down to nodes with at most ``task_rows`` rows."""
    rule = grower.rule
    width = grower.reader.packer.width
    levels = [roots]
    while len(
        large_nodes := np.flatnonzero(
            rule.is_open(levels[-1]) & (levels[-1].row_counts > task_rows)
        )
    ):
        for nodes in np.split(
            large_nodes, range(nodes_per_scan, len(large_nodes), nodes_per_scan)
        ):
            rule.split(
                levels[-1],
                nodes,
                _DistributedSample(blocks, grower, levels, nodes),
                width,
                grower.class_count,
            )
        levels.append(levels[-1].children())
    return Level.joined(levels)


def _unfinished_node_mask(rule: SplitRule, crown: Level, task_rows: int) -> np.ndarray:
    return rule.is_open(crown) & (crown.row_counts <= task_rows)


def _grow_wave(
    grower: "_Grower", training: TrainingSet, crown: Level, task_rows: int
) -> DataFrame:
    """Finish the trees whose top levels are in ``crown`` and return all their nodes."""
    is_unfinished = _unfinished_node_mask(grower.rule, crown, task_rows)
    if not is_unfinished.any():
        return materialize(
            training.spark.createDataFrame(grower.to_table(crown), _NODES_SCHEMA)
        )
    task_ids = np.full(len(is_unfinished), -1, np.int32)
    if training.labels.row_count <= task_rows:
        task_ids[is_unfinished] = np.arange(is_unfinished.sum()) % training.cores
    else:
        task_ids[is_unfinished] = list(
            _deal_to_tasks(crown.row_counts[is_unfinished], task_rows)
        )
    route_to_tasks = partial(
        grower.to_tasks, crown.routes(), np.count_nonzero(crown.depths == 0), task_ids
    )
    routed_df = training.blocks.to_rows(route_to_tasks, "task int, records binary")
    partitioned_df = routed_df.repartitionById(max(int(task_ids.max()), 0) + 1, "task")
    nodes_df = partitioned_df.mapInArrow(
        partial(grower.finish, crown, task_ids), _NODES_SCHEMA
    )
    if not is_unfinished.all():
        nodes_df = nodes_df.union(
            training.spark.createDataFrame(
                grower.to_table(crown.take(~is_unfinished)), _NODES_SCHEMA
            )
        )
    materialized_df = materialize(nodes_df)
    nodes_df.rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df


def _deal_to_tasks(row_counts: np.ndarray, task_rows: int) -> Iterator[int]:
    """Yield a task ID for each node, packing consecutive nodes into one task while their rows fit."""
    task_id, assigned_rows = 0, 0
    for row_count in row_counts:
        if assigned_rows + row_count > task_rows:
            task_id, assigned_rows = task_id + 1, 0
        assigned_rows += row_count
        yield task_id


@dataclass(frozen=True)
class _Grower:
    """Executor-side operations for training a forest."""

    rule: SplitRule
    reader: SubsetReader
    class_count: int

    @property
    def measured_per_node(self) -> int:
        return self.rule.measured_per_node(self.reader.packer, self.class_count)

    def root_sums(self, blocks: Iterator[Block]) -> Summaries:
        for block in self._keys_and_labels(blocks):
            get_addends = partial(
                self.rule.addends,
                block["labels"],
                block["keys"],
                class_count=self.class_count,
            )
            yield 0, np.array(
                [
                    list(map(np.sum, get_addends(tree)))
                    for tree in range(self.rule.trees)
                ],
                float,
            )

    def one_hot(self, own: Block) -> Block:
        """Return the keys, labels, numeric features and one-hot slots, downcasting the slots to a compact integer type."""
        numbers, slots, width = self.reader.design(own)
        downcast_slots = slots.astype(np.min_scalar_type(-1 - width))
        return {
            "keys": own["keys"],
            "labels": own["labels"],
            "numbers": numbers,
            "slots": downcast_slots,
        }

    def portions(self, blocks: Iterator[Block]) -> Iterator[Block]:
        return joined(map(self.one_hot, self.reader.own(blocks)), _CHUNK_BYTES)

    def samples(
        self, encoded: Block, routes: Routes, places: np.ndarray, roots: dict
    ) -> Iterator[tuple[int, Sample]]:
        """Yield each tree with a sample of the rows that reach its selected nodes.

        ``roots`` maps root indices to tree numbers. ``places`` must number the selected nodes in
        ascending order and be -1 for all others.
        """
        design = self._design(encoded)
        labels = encoded["labels"]
        keys = encoded["keys"]
        visited = routes.leading_to(places >= 0)
        routing_design = self._for_routing(design, routes.slots[visited])
        slot_index = self._slot_index(encoded)
        for root, tree in roots.items():
            if rows_by_node := dict(
                routes.part(root, routing_design, self._first_slots, visited)
            ):
                rows = np.concatenate(list(rows_by_node.values()))
                node_indices = places[list(rows_by_node)].repeat(
                    list(map(len, rows_by_node.values()))
                )
                addends = self.rule.addends(labels, keys, tree, self.class_count)
                yield tree, Sample(
                    design, labels, addends, rows, node_indices, slot_index
                )

    def to_tasks(
        self, routes: Routes, tree_count: int, task_ids: np.ndarray, block: Block
    ) -> Iterator[pa.RecordBatch]:
        """Emit each row once per task that owns one of its nodes, serializing a block's rows into one value per task."""
        for encoded in map(self.one_hot, self.reader.own([block])):
            records = np.empty(len(encoded["keys"]), self._record_type)
            for name, values in encoded.items():
                records[name] = values
            if task_masks := self._rows_by_task(routes, tree_count, task_ids, encoded):
                payloads = [
                    compressed_pickle(records.compress(mask).tobytes())
                    for mask in task_masks.values()
                ]
                yield pa.record_batch(
                    {
                        "task": pa.array(list(task_masks), pa.int32()),
                        "records": payloads,
                    }
                )

    def finish(
        self, crown: Level, task_ids: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build and yield a task's subtrees, one tree at a time. All batches must belong to that task."""
        if (first_batch := next(batches, None)) is None:
            return
        task_nodes = np.flatnonzero(task_ids == first_batch["task"][0].as_py())
        node_indices = np.full(len(task_ids), -1)
        node_indices[task_nodes] = task_nodes
        samples = self.samples(
            self._by_key(chain([first_batch], batches)),
            crown.routes(),
            node_indices,
            _get_tree_roots(crown, task_nodes),
        )
        for _, sample in samples:
            yield from self.to_table(
                self.rule.grow(crown, sample, self.class_count)
            ).to_batches()

    def to_table(self, nodes: Level) -> pa.Table:
        is_leaf = nodes.slots == LEAF
        return pa.table(
            {
                "tree_no": pa.array(nodes.trees, pa.int32()),
                "node_path": pa.array(nodes.paths, pa.string()),
                "slot": pa.array(nodes.slots, pa.int32(), mask=is_leaf),
                "threshold": pa.array(nodes.thresholds, mask=is_leaf),
                "sums": as_lists(nodes.sums),
                "means": as_lists(self.rule.means(nodes.sums)),
            }
        )

    @property
    def _record_type(self) -> np.dtype:
        packer = self.reader.packer
        numbers_shape = (packer.number_count,)
        slots_shape = (np.count_nonzero(packer.slot_counts),)
        slot_dtype = np.min_scalar_type(-1 - packer.width)
        return np.dtype(
            [
                ("keys", "i8"),
                ("labels", "f8"),
                ("numbers", "f8", numbers_shape),
                ("slots", slot_dtype, slots_shape),
            ]
        )

    @property
    def _first_slots(self) -> np.ndarray:
        return self.reader.packer.first_slots[self.reader.packer.slot_counts > 0]

    def _keys_and_labels(self, blocks: Iterator[Block]) -> Iterator[Block]:
        return joined(self.reader.own(map(drop_features, blocks)), _CHUNK_BYTES)

    def _rows_by_task(
        self, routes: Routes, tree_count: int, task_ids: np.ndarray, encoded: Block
    ) -> dict:
        """Return a boolean row mask for each task that needs at least one of the rows."""
        visited = routes.leading_to(task_ids >= 0)
        design = self._for_routing(self._design(encoded), routes.slots[visited])
        task_masks = defaultdict(partial(np.zeros, len(encoded["keys"]), bool))
        for root in range(tree_count):
            for node, rows in routes.part(root, design, self._first_slots, visited):
                task_masks[task_ids[node]][rows] = True
        return task_masks

    def _by_key(self, batches: Iterator[pa.RecordBatch]) -> Block:
        buffer = bytearray()
        for batch in batches:
            for payload in batch["records"]:
                buffer += pickle.loads(payload.as_buffer())
        records = np.frombuffer(buffer, self._record_type)
        order = np.argsort(records["keys"])
        return {name: records[name][order] for name in records.dtype.names}

    def _design(self, encoded: Block) -> Design:
        return Design(encoded["numbers"], encoded["slots"], self.reader.packer.width)

    def _for_routing(self, design: Design, split_slots: np.ndarray) -> Design:
        return _to_columnar_design(design, split_slots, self._first_slots)

    def _slot_index(self, encoded: Block) -> SlotIndex | None:
        return None


class _IndexedGrower(_Grower):
    """A grower for the columnar blocks produced by ``indexed``. Scans unpack only the columns they read."""

    def indexed(self, blocks: Iterator[Block]) -> Iterator[Block]:
        for encoded in joined(
            map(self.one_hot, self.reader.own(blocks)), _INDEXED_BYTES
        ):
            encoded["index"] = SlotIndex.pack(encoded["slots"])
            encoded |= {
                name: PackedColumns.pack(encoded[name]) for name in ("numbers", "slots")
            }
            yield encoded

    def portions(self, blocks: Iterator[Block]) -> Iterator[Block]:
        return blocks

    def to_tasks(
        self, routes: Routes, tree_count: int, task_ids: np.ndarray, block: Block
    ) -> Iterator[pa.RecordBatch]:
        design = self._design(block)
        batch_size = BLOCK_BYTES // self._record_type.itemsize + 1
        for task_id, mask in self._rows_by_task(
            routes, tree_count, task_ids, block
        ).items():
            row_indices = np.flatnonzero(mask)
            for rows in np.split(
                row_indices, range(batch_size, len(row_indices), batch_size)
            ):
                records = np.empty(len(rows), self._record_type)
                records["keys"], records["labels"] = (
                    block["keys"][rows],
                    block["labels"][rows],
                )
                records["numbers"], records["slots"] = (
                    design.numbers.pick(rows).T,
                    design.slots.pick(rows).T,
                )
                payload = compressed_pickle(records.tobytes())
                yield pa.record_batch(
                    {"task": pa.array([task_id], pa.int32()), "records": [payload]}
                )

    def finish(
        self, crown: Level, task_ids: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _Grower(self.rule, self.reader, self.class_count).finish(
            crown, task_ids, batches
        )

    def _keys_and_labels(self, blocks: Iterator[Block]) -> Iterator[Block]:
        return blocks

    def _design(self, encoded: Block) -> Design:
        numbers, slots = (
            PackedColumns(encoded[name], len(encoded["keys"]))
            for name in ("numbers", "slots")
        )
        return Design(numbers, slots, self.reader.packer.width)

    def _for_routing(self, design: Design, split_slots: np.ndarray) -> Design:
        return design

    def _slot_index(self, encoded: Block) -> SlotIndex:
        return SlotIndex(encoded["index"])


class _DistributedSample:
    """The rows of selected nodes in the last level, distributed across the table's partitions."""

    def __init__(
        self, blocks: Blocks, grower: _Grower, levels: list[Level], nodes: np.ndarray
    ) -> None:
        crown = Level.joined(levels)
        level_offset = len(crown.trees) - len(levels[-1].trees)
        # Earlier batches of this level are already split but have no children yet, so treat them as leaves.
        crown.slots[level_offset:] = LEAF
        nodes = level_offset + nodes
        node_indices = np.full(len(crown.trees), -1)
        node_indices[nodes] = np.arange(len(nodes))
        self._blocks, self._grower = blocks, grower
        self._whereabouts = crown.routes(), node_indices, _get_tree_roots(crown, nodes)
        self._answer_bytes = crown.sums[nodes].nbytes * grower.measured_per_node

    def gather(self, compute_stats: Callable[[Sample], Any], merge: Callable) -> Any:
        grower = self._grower
        routing_args = self._whereabouts

        def compute_partition_stats(blocks: Iterator[Block]) -> Summaries:
            for encoded in grower.portions(blocks):
                for tree, sample in grower.samples(encoded, *routing_args):
                    yield tree, compute_stats(sample)

        # Passing a finalizer merges on the executors, so each tree's sums are collected once, not once per task.
        stats_by_tree = self._blocks.summarise(
            compute_partition_stats,
            merge,
            self._answer_bytes,
            lambda tree, stats: stats,
        )
        return reduce(merge, (stats_by_tree[tree] for tree in sorted(stats_by_tree)))


def _to_columnar_design(
    design: Design, split_slots: np.ndarray, first_slots: np.ndarray
) -> Design:
    """Return a column-major design matrix for routing, which compares whole columns.

    Only the columns used by splits are populated.
    """
    numbers = np.empty(design.numbers.shape, order="F")
    slots = np.empty(
        design.slots.shape, np.min_scalar_type(-1 - design.width), order="F"
    )
    used_slots = np.unique(split_slots[split_slots != LEAF])
    numeric_cols, indicator_slots = np.split(
        used_slots, [used_slots.searchsorted(numbers.shape[1])]
    )
    categorical_cols = np.unique(first_slots.searchsorted(indicator_slots, "right") - 1)
    chunk_size = _TRANSPOSED_CELLS // (1 + numbers.shape[1] + slots.shape[1]) + 1
    for rows in (
        slice(start, start + chunk_size) for start in range(0, len(numbers), chunk_size)
    ):
        numbers[rows, numeric_cols] = design.numbers[rows, numeric_cols]
        slots[rows, categorical_cols] = design.slots[rows, categorical_cols]
    return Design(numbers, slots, design.width)


def _get_tree_roots(crown: Level, nodes: np.ndarray) -> dict[int, int]:
    """Map root index to tree number for the trees containing ``nodes``. Tree numbers in a wave are consecutive."""
    return {
        tree - crown.trees[0]: tree for tree in np.unique(crown.trees[nodes]).tolist()
    }
