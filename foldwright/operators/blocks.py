"""Pack rows into blocks of NumPy arrays for iterative training that scans a table many times.

Each block is a single compressed value, so scans avoid per-row conversion. Each task aggregates its
own blocks and emits only partial aggregates (summaries). These are collected directly to the driver
when there are few, and otherwise tree-aggregated through as many shuffle stages as needed. They are
always merged in partition order.
"""

import gc
import io
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwright.workspace import materialize

BLOCK_BYTES = 2**21
# Maximum total size of task summaries collected directly to the driver.
MAX_COLLECT_BYTES = 2**27
FAN_IN = 32

Block = dict[str, np.ndarray]
# Keys and summaries consist of built-in types and arrays.
Summaries = Iterable[tuple[Hashable, Any]]
Merge = Callable[[Any, Any], Any]

_GC_FREEZE_THRESHOLD = 20_000
_CODEC = "lz4_raw"
# Sentinel values in the source column that mark a StateStore's state and report rows.
_STATE, _REPORT = -1, -2
_SUMMARIES_SCHEMA = (
    StructType().add("key", "string").add("source", "integer").add("summary", "binary")
)


@dataclass(frozen=True)
class Blocks:
    table: DataFrame
    partitions: int

    @classmethod
    def pack(
        cls, rows: DataFrame, to_block: Callable[[pa.RecordBatch], Block]
    ) -> "Blocks":
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                step = math.ceil(len(batch) / math.ceil(batch.nbytes / BLOCK_BYTES))
                yield from _packed(
                    to_block(batch.slice(start, step))
                    for start in range(0, len(batch), step)
                )

        return cls._stored(rows.mapInArrow(pack_partition, "block binary"))

    @classmethod
    def derive(
        cls,
        parts: Sequence[tuple["Blocks", Callable[[Iterator[Block]], Iterable[Block]]]],
    ) -> "Blocks":
        """Apply each function to its source's partitions, then union and materialize the results."""
        # Spark unions known single-partition tables into one partition. This coalesce only hides that partitioning.
        dfs = [
            source.map(convert).table.coalesce(source.partitions + 1)
            for source, convert in parts
        ]
        return cls._stored(reduce(DataFrame.union, dfs))

    @classmethod
    def _stored(cls, df: DataFrame) -> "Blocks":
        materialized_df = materialize(df)
        return cls(materialized_df, materialized_df.rdd.getNumPartitions())

    def map(self, convert: Callable[[Iterator[Block]], Iterable[Block]]) -> "Blocks":
        """Lazily apply a function to each partition's blocks. The result is recomputed on every read."""
        return Blocks(
            self.table.mapInArrow(partial(_convert_batches, convert), "block binary"),
            self.partitions,
        )

    def coalesce(self, num_partitions: int) -> "Blocks":
        return (
            Blocks(self.table.coalesce(num_partitions), num_partitions)
            if num_partitions < self.partitions
            else self
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the blocks for the duration of the context. A lost executor's blocks are reread from storage."""
        self.table.persist()
        try:
            yield
        finally:
            self.table.unpersist()

    def to_rows(
        self, convert: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        def convert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _unpacked(batches):
                yield from convert(block)

        return self.table.mapInArrow(convert_partition, schema)

    def summarise(
        self,
        measure: Callable[[Iterator[Block]], Summaries],
        merge: Merge = np.add,
        task_bytes: int = BLOCK_BYTES,
        finish: Callable[[Hashable, Any], Any] | None = None,
    ) -> dict:
        """Apply ``measure`` to each partition's blocks and merge the summaries by key.

        ``task_bytes`` is the estimated output size per task. ``finish`` runs on the executors and
        converts each key's fully merged summary into its final result.
        """
        max_partials = (
            1
            if finish
            else min(FAN_IN, max(MAX_COLLECT_BYTES // max(task_bytes, 1), 1))
        )
        with _function_broadcaster(
            self.table.sparkSession, _CodeRegistry()
        ) as broadcast:
            return _merge_by_key(
                _iter_sorted_summaries(
                    _aggregate_summaries(
                        self, broadcast, measure, merge, max_partials, finish
                    ).toArrow()
                ),
                merge,
            )


class StateStore:
    """Per-key state kept in a materialized table between scans. Only small reports are collected to the driver.

    ``code`` lists the functions and classes shared by every scan, so they are pickled only once.
    """

    def __init__(self, *code: Callable) -> None:
        self._states: list[DataFrame] = []
        self._code = _CodeRegistry(_summarise_task, _merge_group, _advance_task, *code)

    def update(
        self,
        blocks: Blocks,
        measure: Callable[[Iterator[Block]], Summaries],
        advance: Callable[[Hashable, Any, Any], tuple[Any, Any]],
    ) -> dict:
        """Update the state and return a report for each key emitted by ``measure``. Other keys are unchanged.

        ``advance`` runs on the executors. It takes a key, its state and the sum of its summaries, and
        returns the next state and a report. None means the key has no state.
        """
        with _function_broadcaster(blocks.table.sparkSession, self._code) as broadcast:
            df = reduce(
                DataFrame.union,
                self._states,
                _aggregate_summaries(blocks, broadcast, measure, np.add, FAN_IN),
            )
            sorted_df = df.repartition("key").sortWithinPartitions("key", "source")
            result_df = materialize(
                sorted_df.mapInArrow(
                    broadcast(partial(_advance_task, advance)), _SUMMARIES_SCHEMA
                )
            )
        self._states = [result_df.where(f"source = {_STATE}")]
        return dict(
            _iter_sorted_summaries(result_df.where(f"source = {_REPORT}").toArrow())
        )


def summarise_in_memory(
    blocks: Sequence[Block],
    measure: Callable[[Iterator[Block]], Summaries],
    merge: Merge = np.add,
    task_bytes: int = 0,
    finish: Callable[[Hashable, Any], Any] | None = None,
) -> dict:
    """Run the equivalent of ``Blocks.summarise`` on blocks already in a task's memory."""
    totals = _merge_by_key(measure(iter(blocks)), merge)
    return (
        {key: finish(key, summary) for key, summary in totals.items()}
        if finish
        else totals
    )


def joined(blocks: Iterable[Block], size: int) -> Iterator[Block]:
    """Concatenate consecutive blocks into blocks of at least ``size`` bytes. The last may be smaller."""
    blocks = iter(blocks)
    for first in blocks:
        buffer, buffered_bytes = [first], _block_nbytes(first)
        while buffered_bytes < size and (block := next(blocks, None)):
            buffer.append(block)
            buffered_bytes += _block_nbytes(block)
        yield {name: np.concatenate([part[name] for part in buffer]) for name in first}


def freeze_worker_gc() -> None:
    """Exclude pandas and Arrow objects from the garbage collection that runs after every task.

    In an iterative job, repeatedly traversing them would cost more than the aggregation itself.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


class _CodeRegistry:
    """Functions and classes that are pickled once and referenced by persistent ID in later pickles."""

    def __init__(self, *parts: Callable) -> None:
        self._parts = parts
        self._pickled = cloudpickle.dumps(parts)

    def dumps(self, function: Callable) -> tuple[bytes, bytes]:
        persistent_ids = {id(part): index for index, part in enumerate(self._parts)}
        stream = io.BytesIO()

        class RegistryPickler(cloudpickle.CloudPickler):
            def persistent_id(self, value: Any) -> int | None:
                return persistent_ids.get(id(value))

        (RegistryPickler if persistent_ids else cloudpickle.CloudPickler)(stream).dump(
            function
        )
        return self._pickled, stream.getvalue()


class _CodeUnpickler(pickle.Unpickler):
    """An unpickler for the output of ``_CodeRegistry.dumps``."""

    def __init__(self, code: bytes, pickled_function: bytes) -> None:
        super().__init__(io.BytesIO(pickled_function))
        self._parts = pickle.loads(code)

    def persistent_load(self, place: int) -> Callable:
        return self._parts[place]


@contextmanager
def _function_broadcaster(
    spark: SparkSession, code: _CodeRegistry
) -> Iterator[Callable[[Callable], Callable]]:
    """Yield a helper that broadcasts functions, and destroy the broadcasts on exit.

    If the functions were embedded in the query plan, the models they capture would be hashed repeatedly.
    """
    with ExitStack() as cleanup:

        def broadcast_function(function: Callable) -> Callable:
            broadcast_var = spark.sparkContext.broadcast(code.dumps(function))
            cleanup.callback(broadcast_var.destroy)
            return lambda arg: _CodeUnpickler(*broadcast_var.value).load()(arg)

        yield broadcast_function


@dataclass(frozen=True)
class _DeferredCall:
    """A wrapper that unpickles to the result of ``function(*arguments)``."""

    function: Callable
    arguments: tuple

    def __reduce__(self) -> tuple:
        return self.function, self.arguments


def compressed_pickle(value: Any) -> bytes:
    """Serialize a value to a compressed pickle that decompresses automatically on load.

    Decompression is much cheaper than transferring the uncompressed bytes to a Python worker.
    """
    pickled = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
    decompress_call = _DeferredCall(
        pa.decompress,
        (pa.compress(pickled, _CODEC, asbytes=True), len(pickled), _CODEC),
    )
    return pickle.dumps(
        _DeferredCall(pickle.loads, (decompress_call,)), pickle.HIGHEST_PROTOCOL
    )


def _block_nbytes(block: Block) -> int:
    return sum(values.nbytes for values in block.values())


def _packed(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch({"block": [compressed_pickle(block)]}) for block in blocks)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    freeze_worker_gc()
    return (
        pickle.loads(block.as_buffer()) for batch in batches for block in batch["block"]
    )


def _convert_batches(
    convert: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _packed(convert(_unpacked(batches)))


def _aggregate_summaries(
    blocks: Blocks,
    broadcast: Callable,
    measure: Callable,
    merge: Merge,
    max_partials: int,
    finish: Callable | None = None,
) -> DataFrame:
    """Tree-aggregate the task summaries until at most ``max_partials`` remain per key."""
    num_partials = blocks.partitions
    summarise_fn = partial(
        _summarise_task, measure, merge, finish if num_partials == 1 else None
    )
    summaries_df = blocks.table.mapInArrow(broadcast(summarise_fn), _SUMMARIES_SCHEMA)
    while num_partials > max_partials:
        num_partials = math.ceil(num_partials / FAN_IN)
        grouped = summaries_df.selectExpr("*", f"source DIV {FAN_IN} AS group").groupBy(
            "key", "group"
        )
        merge_group_fn = partial(
            _merge_group, merge, finish if num_partials == 1 else None
        )
        summaries_df = grouped.applyInArrow(
            broadcast(merge_group_fn), _SUMMARIES_SCHEMA
        )
    return summaries_df


def _summarise_task(
    measure: Callable,
    merge: Merge,
    finish: Callable | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for key, summary in _merge_by_key(measure(_unpacked(batches)), merge).items():
        yield _to_summary_row(TaskContext.get().partitionId(), key, summary, finish)


def _merge_group(merge: Merge, finish: Callable | None, group: pa.Table) -> pa.Table:
    ((key, summary),) = _merge_by_key(_iter_sorted_summaries(group), merge).items()
    return pa.table(_to_summary_row(group["group"][0].as_py(), key, summary, finish))


def _advance_task(
    advance: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    freeze_worker_gc()
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("key")
    ):
        state = total = None
        for row in rows:
            key, payload = pickle.loads(row["summary"])
            if row["source"] == _STATE:
                state = payload
            else:
                total = payload if total is None else total + payload
        if total is not None:
            state, report = advance(key, state, total)
            yield _to_summary_row(_REPORT, key, report, None)
        if state is not None:
            yield _to_summary_row(_STATE, key, state, None)


def _to_summary_row(
    source: int, key: Hashable, summary: Any, finish: Callable | None
) -> pa.RecordBatch:
    pickled = pickle.dumps(
        (key, finish(key, summary) if finish else summary), pickle.HIGHEST_PROTOCOL
    )
    return pa.record_batch(
        {
            "key": [repr(key)],
            "source": pa.array([source], pa.int32()),
            "summary": [pickled],
        }
    )


def _iter_sorted_summaries(summaries: pa.Table) -> Summaries:
    order = np.argsort(summaries["source"].to_numpy(), kind="stable")
    return (
        pickle.loads(summaries["summary"][index].as_buffer())
        for index in order.tolist()
    )


def _merge_by_key(summaries: Summaries, merge: Merge) -> dict:
    totals = {}
    for key, summary in summaries:
        totals[key] = merge(totals[key], summary) if key in totals else summary
    return totals
