"""Pack tokenized documents into fixed-length training sequences using bounded memory.

Each partition is packed as it is read, using best-fit bin packing over a fixed number of open windows.
Texts are never shuffled. Only the windows still open at the end are shuffled: they are repacked in
groups of bounded size, level by level, until one group remains.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from foldwright.llm.tables import column, text_or_empty, write_table
from foldwright.llm.tasks import rebatch_by_size
from foldwright.llm.tokenizing import ID_TYPE, Encoder, broadcast_encoder
from foldwright.workspace import new_checkpoint_path

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
_WINDOWS_SCHEMA = f"packer long, number long, leftover boolean, n_tokens long, ids binary, pieces {_PIECES_TYPE}"
_WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``length`` tokens, with up to ``open_windows`` open per task.

    Before a window with more than ``max_padding`` free slots is evicted, it is filled with the head
    of the piece that did not fit any window. With ``max_padding=length``, only documents longer than a
    sequence are split. Each merge group combines the leftovers of up to ``merge_width`` packers.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 8
    merge_width: int = 64

    def __post_init__(self) -> None:
        if (
            self.length < 1
            or self.open_windows < 1
            or self.max_padding < 0
            or self.merge_width < 2
        ):
            raise ValueError(
                f"Sizes must be positive and merge_width at least 2: {self}"
            )


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    leftover: bool = False

    def add(self, piece: Piece) -> "Window":
        # Copy the slice so a long-lived window does not keep a whole batch of token ids in memory.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)
        return self


def pack_best_fit(pieces: Iterable[Piece], packing: PackingConfig) -> Iterator[Window]:
    """Pack non-empty pieces in input order. Windows still open at the end are yielded last, as leftovers.

    When filling or evicting, ties between equally full windows go to the one that reached that size first.
    """
    open_windows: list[Window] = []
    by_free_space = attrgetter("room")
    for piece in pieces:
        while len(piece.ids) >= packing.length:
            head, piece = piece.cut(packing.length)
            yield Window(packing.length).add(head)
        if not len(piece.ids):
            continue
        if len(open_windows) == packing.open_windows and open_windows[-1].room < len(
            piece.ids
        ):
            fullest = open_windows.pop(0)
            if fullest.room > packing.max_padding:
                head, piece = piece.cut(fullest.room)
                fullest.add(head)
            yield fullest
        best_fit_index = bisect_left(open_windows, len(piece.ids), key=by_free_space)
        window = (
            open_windows.pop(best_fit_index)
            if best_fit_index < len(open_windows)
            else Window(packing.length)
        )
        if window.add(piece).room:
            insort(open_windows, window, key=by_free_space)
        else:
            yield window
    for window in open_windows:
        window.leftover = True
        yield window


def merge_leftovers(
    pieces: Iterable[Piece], packing: PackingConfig
) -> Iterator[Window]:
    """Repack with best-fit decreasing, then repack underfilled leftovers using a single open window."""
    remaining_pieces = []
    for window in pack_best_fit(
        sorted(pieces, key=lambda piece: -len(piece.ids)), packing
    ):
        if window.leftover and window.room > packing.max_padding:
            remaining_pieces += window.pieces
        else:
            yield window
    yield from pack_best_fit(
        remaining_pieces, PackingConfig(packing.length, 1, packing.max_padding)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``padding``, ``ids`` and ``pieces``.

    ``ids`` holds the unpadded tokens as little-endian 32-bit integers. ``padding`` is the number of tokens
    needed to fill the sequence, or 0 if ``n_tokens`` is a power of two. Each piece has a ``doc_id``, the
    ``start`` and ``length`` of its span within that document's ``doc_tokens``, and its ``offset`` in
    the sequence. Sequence ids are unique but not consecutive, and the layout depends on the input
    partitioning. The result is written to the shared checkpoint directory, so it is stable across reads.

    Every row is treated as a document terminated by ``end_id``, even if its id is null or duplicated
    or its text is null or empty. Empty input produces no sequences.
    """
    spark = docs.sparkSession
    checkpoint_dir = new_checkpoint_path(spark, "sequences")
    texts = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    pack_partition = partial(
        _pack_partition, broadcast_encoder(spark, tokenizer_path), end_id, packing
    )
    level = write_table(
        texts.mapInArrow(pack_partition, _WINDOWS_SCHEMA), f"{checkpoint_dir}/0"
    )

    finished = []
    first_packer = 0
    n_packers = (level.agg(F.max("packer")).first()[0] or 0) + 1
    while n_packers > 1 or not finished:
        finished.append(level.where("NOT leftover"))
        merge_group_id = expr(
            f"{first_packer + n_packers} + (packer - {first_packer}) DIV {packing.merge_width}"
        )
        groups = (
            level.where("leftover")
            .withColumn("merger", merge_group_id)
            .groupBy("merger")
        )
        merged = groups.applyInArrow(
            lambda windows: _merge_group(packing, windows), _WINDOWS_SCHEMA
        )
        level = write_table(merged, f"{checkpoint_dir}/{len(finished)}")
        first_packer = first_packer + n_packers
        n_packers = -(-n_packers // packing.merge_width)

    return reduce(DataFrame.union, [*finished, level]).selectExpr(
        "shiftleft(packer, 32) + number AS sequence_id",
        "n_tokens",
        f"IF(bit_count(n_tokens) = 1, 0, {packing.length} - n_tokens) AS padding",
        "ids",
        "pieces",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    piece_ids_sql = f"substring(ids, int(offset * {ID_TYPE.itemsize} + 1), int(length * {ID_TYPE.itemsize})) AS ids"
    return sequences.selectExpr("*", "inline(pieces)").selectExpr(
        "sequence_id", *_PIECE_FIELDS, piece_ids_sql
    )


def _pack_partition(
    encoder: Callable[[], Encoder],
    end_id: int,
    packing: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = (
        Piece(doc_id, 0, len(ids), ids)
        for batch in rebatch_by_size(batches)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            encoder()(batch["text"]).ended_with(end_id).rows(),
        )
    )
    return _to_batches(
        pack_best_fit(documents, packing), TaskContext.get().partitionId()
    )


def _merge_group(packing: PackingConfig, windows: pa.Table) -> pa.Table:
    pieces = []
    for window in windows.sort_by(
        [("packer", "ascending"), ("number", "ascending")]
    ).to_pylist():
        ids = np.frombuffer(window["ids"], ID_TYPE)
        for doc_id, start, length, doc_tokens, offset in map(
            dict.values, window["pieces"]
        ):
            pieces.append(
                Piece(doc_id, start, doc_tokens, ids[offset : offset + length])
            )
    return pa.Table.from_batches(
        _to_batches(merge_leftovers(pieces, packing), windows["merger"][0].as_py())
    )


def _to_batches(windows: Iterable[Window], packer_id: int) -> Iterator[pa.RecordBatch]:
    piece_type = pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))
    metadata_fields = {
        "packer": pa.int64(),
        "number": pa.int64(),
        "leftover": pa.bool_(),
        "n_tokens": pa.int64(),
    }
    row_type = pa.struct(
        metadata_fields | {"ids": pa.binary(), "pieces": pa.list_(piece_type)}
    )

    def build_row(index: int, window: Window) -> tuple:
        spans, offset = [], 0
        for piece in window.pieces:
            spans.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset += len(piece.ids)
        return (
            packer_id,
            index,
            window.leftover,
            offset,
            b"".join(piece.ids for piece in window.pieces),
            spans,
        )

    for batch in batched(enumerate(windows), _WINDOWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(
            pa.array([build_row(*item) for item in batch], row_type)
        )
