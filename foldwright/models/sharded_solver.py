"""Distributed solver for linear models too wide to broadcast. Coefficients stay in a table throughout.

Feature slots are assigned round-robin to *shards*, and rows are stored in blocks that are never
shuffled. In each iteration, a shard sends a block only the weights its rows use and receives their
gradient, aggregated over the block. Even a very frequent category therefore costs one value per block.

Every point L-BFGS evaluates is a linear combination of the preconditioned gradients so far. The shards
store that gradient history, and the driver needs only its inner products to choose the next combination
(Chen, Wang and Zhou, 2014). After a *cycle* of bounded length the solver restarts: the shards move to
the best point, clear the history and recompute the curvature.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldwright.models import linear_solver
from foldwright.models.linear_solver import (
    Objective,
    Request,
    centre_across_classes,
    invert_head_hessians,
    head_capacity,
    tail_factors,
)
from foldwright.models.quasi_newton import (
    EvaluationResult,
    OptimisationResult,
    minimise,
)
from foldwright.models.vectors import Design, as_lists
from foldwright.operators.blocks import Block, Blocks, Summaries, joined
from foldwright.operators.frames import aggregate, shuffle_partitions
from foldwright.operators.messages import Message, dispatch_messages, send
from foldwright.schema import ROW, SPLIT, TRAIN
from foldwright.sources.bucketed import BucketedTable
from foldwright.sources.files import HadoopFileSystem
from foldwright.workspace import materialize, get_checkpoint_dir

# Coefficients a task holds in memory at once. Each gradient in a cycle adds the same number of values.
SHARD_COEFFICIENTS = 2**17
# A block exchanges each slot once, regardless of how many rows use it. Block size therefore grows by this
# much per shard, up to a cap, to limit shuffle traffic per row as the model gets wider.
ROW_BLOCK_BYTES = 2**22
MAX_ROW_BLOCK_BYTES = 2**25
INITIAL_CYCLE_LENGTH = 4
MAX_CYCLE_LENGTH = 48

# Message address for the partial sums collected by the driver.
_DRIVER_ADDRESS = -1
# A shard's origin and gradients are numbered from here, so they sort before all messages from blocks.
_ORIGIN_SEQUENCE_NO = -(2**31)


class ShardedSolution(NamedTuple):
    """Counterpart of ``Solution`` whose ``weights`` are a materialized DataFrame."""

    weights: DataFrame
    iterations: int
    converged: bool

    def table(self, spark: SparkSession) -> DataFrame:
        return self.weights


def solve_sharded(blocks: Blocks, objective: Objective) -> ShardedSolution:
    """Find the same minimum as ``solve``, to the same tolerance. Every iteration is checkpointed."""
    spark = blocks.table.sparkSession
    with HadoopFileSystem(spark).staging(get_checkpoint_dir(spark)) as staging_dir:
        driver, iterations, cycle_length = (
            _SolverDriver(blocks, objective, staging_dir),
            0,
            INITIAL_CYCLE_LENGTH,
        )
        while True:
            result = driver.cycle(
                min(cycle_length, objective.max_iterations - iterations)
            )
            iterations += result.iterations
            if result.converged or iterations == objective.max_iterations:
                return ShardedSolution(driver.weights(), iterations, result.converged)
            cycle_length = min(3 * iterations, MAX_CYCLE_LENGTH)


class _Iterate(NamedTuple):
    """A point in a cycle: the coefficient of each past gradient, and the resulting step in the preconditioner head."""

    shares: np.ndarray
    in_head: np.ndarray


class _SolverDriver:
    """Driver-side logic that manages the materialized tables and chooses the next iterate."""

    def __init__(self, blocks: Blocks, objective: Objective, staging_dir: str) -> None:
        spark = blocks.table.sparkSession
        parallelism = min(blocks.partitions, spark.sparkContext.defaultParallelism)
        grid = _ShardGrid(
            objective, max(math.ceil(objective.size / SHARD_COEFFICIENTS), parallelism)
        )
        self._partitions = min(grid.shard_count, shuffle_partitions(spark))

        block_bytes = min(ROW_BLOCK_BYTES * grid.shard_count, MAX_ROW_BLOCK_BYTES)
        compact_df = blocks.map(partial(grid.compact, block_bytes)).table
        keyed_df = compact_df.selectExpr(
            f"'{TRAIN}' AS {SPLIT}", f"monotonically_increasing_id() AS {ROW}", "block"
        )
        self._rows = BucketedTable.write(keyed_df, staging_dir, blocks.partitions).read(
            spark
        )
        self._needs = materialize(send(self._rows.select(ROW, "block"), grid.needs))
        self._origin = self._stored_answers(
            send(self._rows.select(ROW, "block"), grid.uses), grid.start
        )
        capacity = head_capacity(objective.labels.output_count)
        select_top_slots = partial(
            _most_frequent_slots, min(linear_solver.HEAD_SLOTS, capacity)
        )
        _, slots = self._blocks(self._origin).summarise(
            partial(grid.common_slots, select_top_slots), select_top_slots
        )["slots"]
        packer = objective.reader.packer
        numeric_slots = np.arange(
            min(packer.number_count, linear_solver.MAX_HEAD_NUMERIC_FEATURES, capacity)
        )
        self._grid = replace(
            grid,
            head_slots=np.concatenate([numeric_slots, np.sort(slots), [packer.width]]),
        )

    def cycle(self, length: int) -> OptimisationResult:
        """Run up to ``length`` iterations with a fixed preconditioner, then move the origin to the best point."""
        grid = self._grid
        state_df = self._origin
        size = length + 1
        gram = np.zeros((size, size))
        head_steps = np.zeros((size, len(grid.objective.outputs), grid.head_size))
        tolerance = grid.objective.tolerance * math.sqrt(grid.objective.size / size)
        optimiser = minimise(
            np.zeros(size), tolerance, length, length, False, lambda u, v: u @ gram @ v
        )
        coeffs = next(optimiser).point
        for i in count():
            gradient_df, sums = self._measure(
                state_df, _Iterate(coeffs[:i], np.tensordot(coeffs, head_steps, 1))
            )
            if not np.isfinite(sums["loss"]):
                raise ArithmeticError("the loss overflows")
            if i == 0:
                inverse_hessians = sums["matrices"][grid.objective.outputs]
            state_df = state_df.union(gradient_df)
            evaluated = slice(i + 1)
            head_steps[i] = np.einsum(
                "oij,oj->oi", inverse_hessians, sums["head_slopes"]
            )
            head_products = np.einsum(
                "koi,oi->k", head_steps[evaluated], sums["head_slopes"]
            )
            gram[i, evaluated] = gram[evaluated, i] = (
                head_products + sums["tail_products"]
            )
            try:
                coeffs = optimiser.send(
                    EvaluationResult(
                        sums["loss"], np.eye(size)[i], None if i else np.copy
                    )
                ).point
            except StopIteration as stop:
                best = _Iterate(
                    stop.value.point[evaluated],
                    np.tensordot(stop.value.point, head_steps, 1),
                )
                self._origin = self._stored_answers(
                    state_df, partial(grid.settle, best)
                )
                return stop.value

    def weights(self) -> DataFrame:
        return materialize(
            self._blocks(self._origin).to_rows(
                _to_weight_batches, linear_solver.WEIGHTS_SCHEMA
            )
        )

    def _measure(
        self, state_df: DataFrame, iterate: _Iterate
    ) -> tuple[DataFrame, dict]:
        """Return the sharded gradient at ``iterate`` and its aggregates. Head Hessians are returned inverted."""
        state_df = state_df.coalesce(self._partitions)
        weights_df = dispatch_messages(
            state_df.union(self._needs),
            partial(self._grid.lend, iterate),
            self._partitions,
        )
        gradients_df = send(
            _beside_blocks(self._rows, weights_df),
            partial(self._grid.differentiate, not len(iterate.shares)),
        )
        responses_df = self._stored_answers(
            state_df.union(gradients_df), partial(self._grid.gather, iterate)
        )
        sums = self._blocks(responses_df.where(f"address = {_DRIVER_ADDRESS}"))
        hessian_bytes = (
            0 if len(iterate.shares) else iterate.in_head.nbytes * self._grid.head_size
        )
        finalise = _invert_hessians if hessian_bytes else None
        totals = sums.summarise(
            _iter_named_sums,
            task_bytes=iterate.in_head.nbytes + hessian_bytes,
            finish=finalise,
        )
        return responses_df.where(f"address != {_DRIVER_ADDRESS}"), totals

    def _stored_answers(self, messages_df: DataFrame, handler: Callable) -> DataFrame:
        return materialize(dispatch_messages(messages_df, handler, self._partitions))

    def _blocks(self, messages_df: DataFrame) -> Blocks:
        return Blocks(messages_df.select("block"), self._partitions)


@dataclass(frozen=True)
class _ShardGrid:
    """Executor-side handlers for the messages exchanged between blocks and shards.

    Numeric features and the intercept are treated as ordinary slots. ``head_slots`` lists, in ascending order,
    the slots with a dedicated index in the preconditioner head. A column's remaining indicators share one index.
    """

    objective: Objective
    shard_count: int
    head_slots: np.ndarray | None = None

    @property
    def head_size(self) -> int:
        return 1 + len(self.objective.reader.packer.slot_counts) + len(self.head_slots)

    def compact(self, block_bytes: int, blocks: Iterator[Block]) -> Iterator[Block]:
        """Batch the training rows into blocks, reindexing each to only the ``slots`` it uses."""
        reader = self.objective.reader
        for block in joined(reader.own(blocks), block_bytes):
            design = reader.design(block)
            unique, (row_count, numeric_count) = (
                np.unique_all(design.slots),
                design.numbers.shape,
            )
            yield {
                "labels": block["labels"],
                "numbers": design.numbers,
                "indicators": (
                    numeric_count + unique.inverse_indices.reshape(design.slots.shape)
                ).astype(np.int32),
                "slots": np.concatenate(
                    [np.arange(numeric_count), unique.values, [design.width]]
                ),
                "row_counts": np.concatenate(
                    [np.full(numeric_count, row_count), unique.counts, [row_count]]
                ),
            }

    def needs(self, number: int, payload: bytes) -> Iterator[Message]:
        """Return a block's weight requests for every iteration: its ``uses`` messages without the row counts."""
        return (
            usage._replace(block={"places": usage.block["places"]})
            for usage in self.uses(number, payload)
        )

    def uses(self, number: int, payload: bytes) -> Iterator[Message]:
        """Send each shard the indices of the weights this block uses, with their row counts."""
        block = pickle.loads(payload)
        for shard, indices, offsets in self._by_shard(block["slots"]):
            yield Message(
                shard,
                number,
                {
                    "places": offsets,
                    "row_counts": block["row_counts"][indices].astype(np.int32),
                },
            )

    def start(self, shard: int, messages: Iterator[Message]) -> Iterator[Message]:
        labels = self.objective.labels
        width = self.objective.reader.packer.width
        slots = np.arange(shard, width + 1, self.shard_count)
        row_counts = np.zeros(len(slots), np.int64)
        for usage in messages:
            row_counts[usage.block["places"]] += usage.block["row_counts"]
        weights = np.outer(labels.base_margins, slots == width)
        yield Message(
            shard,
            _ORIGIN_SEQUENCE_NO,
            {"slots": slots, "row_counts": row_counts, "weights": weights},
        )

    def common_slots(
        self, select_top_slots: Callable, origins: Iterator[Block]
    ) -> Summaries:
        packer = self.objective.reader.packer
        for origin in origins:
            row_counts, slots = frequencies = np.array(
                [origin["row_counts"], origin["slots"]]
            )
            is_indicator = (packer.number_count <= slots) & (slots < packer.width)
            yield "slots", select_top_slots(
                frequencies[:, is_indicator & (row_counts > 0)]
            )

    def lend(
        self, iterate: _Iterate, shard: int, messages: Iterator[Message]
    ) -> Iterator[Message]:
        weights = self._recall(iterate, messages)[0]["weights"]
        for request in messages:
            yield Message(
                request.turn, shard, {"weights": weights[:, request.block["places"]]}
            )

    def differentiate(
        self, with_curvature: bool, number: int, payload: bytes, lent: list[bytes]
    ) -> Iterator[Message]:
        """Compute a block's derivatives for each shard. Block-level sums go to a single shard, chosen by hash."""
        block = pickle.loads(payload)
        objective = self.objective
        shards = self._by_shard(block["slots"])
        width = len(block["slots"]) - 1
        weights = np.empty((objective.labels.output_count, width + 1))
        for (_, indices, _), part in zip(shards, lent, strict=True):
            weights[:, indices] = pickle.loads(part)["weights"]
        request = Request.of(
            objective, weights, self._head_places(block) if with_curvature else None
        )
        sums = list(map(np.zeros, request.shapes))
        request.add(
            Design(block["numbers"], block["indicators"], width), block["labels"], sums
        )
        slot_sums = dict(zip(("gradient", "curvature"), sums[1:3]))
        block_sums = dict(zip(("loss", "matrices"), sums[::3]))
        for i, (shard, indices, offsets) in enumerate(shards):
            part = {"places": offsets} | {
                name: values[:, indices] for name, values in slot_sums.items()
            }
            yield Message(
                shard,
                number,
                part | (block_sums if i == hash((number,)) % len(shards) else {}),
            )

    def gather(
        self, iterate: _Iterate, shard: int, messages: Iterator[Message]
    ) -> Iterator[Message]:
        """Aggregate a shard's gradient, add it to the shard's history and send partial sums to the driver."""
        state, history = self._recall(iterate, messages)
        outputs = self.objective.outputs
        head_indices = self._head_places(state)
        is_penalised = state["slots"] < self.objective.reader.packer.width
        gradient = is_penalised * state["weights"]
        curvature = np.zeros_like(state["weights"])
        sums = defaultdict(float, loss=np.sum(gradient**2) / 2)
        for _, _, part in messages:
            gradient[:, part["places"]] += part["gradient"]
            if not history:
                curvature[:, part["places"]] += part["curvature"]
            for name in part.keys() & {"loss", "matrices"}:
                sums[name] += part[name]

        entry = {"slopes": centre_across_classes(gradient[outputs])}
        if not history:
            in_tail = ~np.isin(state["slots"], self.head_slots) & (
                state["row_counts"] > 0
            )
            entry["tail_factors"] = in_tail * tail_factors(curvature[outputs])
            sums["matrices"] += np.diag(
                np.bincount(head_indices[is_penalised], minlength=self.head_size)
            )
        history.append(entry)
        tail_step = history[0]["tail_factors"] * entry["slopes"]
        sums["tail_products"] = np.array(
            [np.sum(tail_step * past_entry["slopes"]) for past_entry in history]
        )
        sums["head_slopes"] = np.array(
            [
                np.bincount(head_indices, grad, self.head_size)
                for grad in entry["slopes"]
            ]
        )
        yield Message(shard, _ORIGIN_SEQUENCE_NO + len(history), entry)
        yield Message(_DRIVER_ADDRESS, shard, dict(sums))

    def settle(
        self, iterate: _Iterate, shard: int, messages: Iterator[Message]
    ) -> Iterator[Message]:
        yield Message(shard, _ORIGIN_SEQUENCE_NO, self._recall(iterate, messages)[0])

    def _recall(
        self, iterate: _Iterate, messages: Iterator[Message]
    ) -> tuple[Block, list[Block]]:
        """Consume a shard's leading state messages. Return its origin, advanced to ``iterate``, and gradient history."""
        origin, *history = (
            message.block for message in islice(messages, 1 + len(iterate.shares))
        )
        if history:
            combined_gradient = sum(
                coeff * entry["slopes"]
                for coeff, entry in zip(iterate.shares, history, strict=True)
            )
            step = (
                iterate.in_head[:, self._head_places(origin)]
                + history[0]["tail_factors"] * combined_gradient
            )
            origin["weights"][self.objective.outputs] += centre_across_classes(step)
        return origin, history

    def _head_places(self, block: Block) -> np.ndarray:
        """Map a block's or shard's slots to head indices. Unused slots and numeric features outside the head get 0."""
        slots = block["slots"]
        first_slots = self.objective.reader.packer.first_slots
        shared_indices = np.searchsorted(first_slots, slots, "right") * (
            block["row_counts"] > 0
        )
        dedicated_indices = (
            1 + len(first_slots) + np.searchsorted(self.head_slots, slots)
        )
        return np.where(
            np.isin(slots, self.head_slots), dedicated_indices, shared_indices
        )

    def _by_shard(self, slots: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Group slots into (shard, indices into ``slots``, offsets within the shard) tuples, sorted by shard."""
        offsets, shards = np.divmod(slots, self.shard_count)
        order = np.argsort(shards, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(shards[order])) + 1)
        return [
            (shards[indices[0]], indices, offsets[indices].astype(np.int32))
            for indices in groups
        ]


def _beside_blocks(rows: DataFrame, lent: DataFrame) -> DataFrame:
    """Join each block with the weights sent to it, ordered by shard. Only the weights are shuffled."""
    # A literal split would be constant-folded out of the join keys, which would then no longer match the bucketing.
    agg_exprs = {
        SPLIT: f"first('{TRAIN}')",
        "lent": "sort_array(collect_list(struct(turn, block))).block",
    }
    block_weights_df = aggregate(lent, [f"address AS {ROW}"], agg_exprs)
    return rows.join(block_weights_df.hint("merge"), [SPLIT, ROW]).select(
        ROW, "block", "lent"
    )


def _most_frequent_slots(limit: int, *counted: np.ndarray) -> np.ndarray:
    """Return the top ``limit`` (row count, slot) columns by row count, breaking ties by lowest slot."""
    row_counts, slots = frequencies = np.hstack(counted)
    return frequencies[:, np.lexsort((slots, -row_counts))[:limit]]


def _iter_named_sums(blocks: Iterator[Block]) -> Summaries:
    return (item for block in blocks for item in block.items())


def _invert_hessians(name: str, total: np.ndarray) -> np.ndarray:
    """Invert the head Hessians in a single-threaded task: threaded inversion can hang in the process that forked the JVM."""
    return (
        invert_head_hessians(total, np.zeros(total.shape[-1]))
        if name == "matrices"
        else total
    )


def _to_weight_batches(origin: Block) -> Iterator[pa.RecordBatch]:
    is_used = origin["row_counts"] > 0
    weights = as_lists(origin["weights"].T[is_used])
    yield pa.record_batch(
        {
            "slot": origin["slots"][is_used],
            "row_count": origin["row_counts"][is_used],
            "weights": weights,
        }
    )
