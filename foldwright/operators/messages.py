"""Message passing for iterative jobs whose state is too large to broadcast.

Each message has an ``address`` (recipient ID), a ``turn`` (sequence number) and a ``block`` of arrays.
Messages are shuffled by address and sorted, so a recipient can iterate over its messages without
loading them all into memory.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from foldwright.operators.blocks import BLOCK_BYTES, Block, freeze_worker_gc

_MESSAGES_SCHEMA = "address bigint, turn bigint, block binary"


class Message(NamedTuple):
    address: int
    turn: int
    block: Block


def send(table: DataFrame, producer: Callable[..., Iterable[Message]]) -> DataFrame:
    """Call ``producer`` with each row's values and return the resulting messages as a DataFrame."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _batch_messages(
            message for row in _rows(batches) for message in producer(*row)
        )

    return table.mapInArrow(process_partition, _MESSAGES_SCHEMA)


def dispatch_messages(
    messages: DataFrame,
    handler: Callable[[int, Iterator[Message]], Iterable[Message]],
    partition_count: int,
) -> DataFrame:
    """Call ``handler`` with each address and its messages, ordered by ``turn``, and return the emitted messages."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoded = (
            Message(address, turn, pickle.loads(block))
            for address, turn, block in _rows(batches)
        )
        by_address = groupby(decoded, attrgetter("address"))
        return _batch_messages(
            message
            for address, incoming in by_address
            for message in handler(address, incoming)
        )

    sorted_messages = messages.repartition(
        partition_count, "address"
    ).sortWithinPartitions("address", "turn")
    return sorted_messages.mapInArrow(process_partition, _MESSAGES_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    freeze_worker_gc()
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _batch_messages(messages: Iterable[Message]) -> Iterator[pa.RecordBatch]:
    rows = (
        (
            int(msg.address),
            int(msg.turn),
            pickle.dumps(msg.block, pickle.HIGHEST_PROTOCOL),
        )
        for msg in messages
    )
    for first_row in rows:
        batch = [first_row]
        batch_bytes = len(first_row[-1])
        while batch_bytes < BLOCK_BYTES and (row := next(rows, None)):
            batch.append(row)
            batch_bytes += len(row[-1])
        yield pa.record_batch(dict(zip(Message._fields, map(list, zip(*batch)))))
