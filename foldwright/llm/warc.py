"""Write pages to WARC archives, make whole-file gzip archives seekable, and read records in parallel.

An archive compressed as a single gzip stream is compact but not splittable. ``normalise_archives``
decompresses it once and rewrites each record as a separate gzip member, with a JSON Lines sidecar
index of member offsets. Any number of tasks can then read the same file in parallel, and fetching
one record takes a single read.

Writes are atomic and every task attempt produces the same bytes, so task retries and speculative
execution are safe. Output folders must be new or empty, and accessible to PyArrow.
"""

import gzip
import hashlib
import io
import json
import math
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
)

from foldwright.errors import summarize_error
from foldwright.llm.arrays import lengths_to_offsets, run_offsets
from foldwright.llm.hot_keys import join_salted
from foldwright.llm.tables import (
    column,
    text_or_empty,
    unused_column_name,
    add_group_aggregates,
    write_table,
)
from foldwright.llm.task_files import open_atomic_output, open_input
from foldwright.llm.tasks import TARGET_BATCH_BYTES, rebatch_by_size
from foldwright.llm.warc_records import (
    PAGE_ID,
    REVISIT,
    DamagedArchive,
    parse_header_fields,
    format_record,
    read_block,
    read_header,
    split_record,
)
from foldwright.sources.files import HadoopFileSystem, escape_glob

MIN_REVISIT_BYTES = 1000
TARGET_FILE_BYTES = 2**30
SPLIT_BYTES = 2**26
COMPRESSION_LEVEL = 4

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_UUID_GROUPS = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
_INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_NAMED_FIELDS = _INDEXED_FIELDS | {"refers_to": "warc-refers-to"}
_INDEX_SCHEMA = "file string, offset long, length long, record_id string, record_type string, url string"
_RECORDS_SCHEMA = "file string, offset long, fields map<string, string>, http_head string, payload binary"
_RECORD_TYPES = (
    pa.string(),
    pa.int64(),
    pa.map_(pa.string(), pa.string()),
    pa.string(),
    pa.binary(),
)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = TARGET_FILE_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one record per page to whole-file gzip archives of about ``file_bytes``. Return ``path, records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID
    becomes the response record and the rest become revisit records that refer to it. Null IDs sort
    lowest, and a hash of the URL breaks ties. Null HTML is written as an empty payload, a null or empty
    URL becomes ``about:blank``, and payloads are never truncated. Rows with the same ID, URL and HTML
    are written once. Other columns are dropped, and an empty DataFrame produces no archives. Records
    are timestamped with ``captured``, which defaults to the current time.
    """
    folder = _prepare_output_folder(pages.sparkSession, folder)
    captures = pages.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).cast("string").alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    record_hash = sha2(to_json(struct("page_id", "url", "content")), 256)
    captures = captures.withColumn(
        "record_id",
        regexp_replace(record_hash, _UUID_GROUPS, "<urn:uuid:$1-$2-8$3-8$4-$5>"),
    )

    # Find duplicate payloads by digest alone, so full pages are shuffled only once, by record ID.
    revisit_candidates = captures.where(
        F.length("payload") >= min_revisit_bytes
    ).select("record_id", "page_id", "content")
    aggregates = {"latest": (F.max, struct("page_id", "record_id"))}
    grouped = add_group_aggregates(
        revisit_candidates.distinct(), "content", "record_id", aggregates
    )
    revisits = grouped.selectExpr("record_id", "latest.record_id AS refers_to").where(
        "record_id != refers_to"
    )
    records = (
        captures.drop("content")
        .dropDuplicates(["record_id"])
        .join(revisits, "record_id", "left")
    )

    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_streams, folder, date, file_bytes, level)
    manifest = records.sortWithinPartitions("record_id").mapInArrow(
        write_partition, "path string, records long"
    )
    return write_table(manifest, f"{folder}/listing")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ``.warc`` and ``.warc.gz`` file under a folder without reading its content."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(escape_glob(folder)).select("path")


def normalise_archives(
    archives: DataFrame, folder: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite each archive in the ``path`` column with one gzip member per record and a ``<file>.idx`` index.

    Returns ``source, file, records, error``. Sources may be uncompressed, single-member gzip or
    multi-member gzip. Tasks stream their input and hold one compressed record in memory at a time.
    For a corrupt archive, records before the corruption are kept and ``error`` describes the failure.
    Null and duplicate paths are dropped.
    """
    folder = _prepare_output_folder(archives.sparkSession, folder)
    sources = archives.select("path").dropna().distinct()

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            file_name, count, error = _normalise_archive(source, folder, level)
            result = {
                "source": [source],
                "file": [file_name],
                "records": [count],
                "error": pa.array([error], pa.string()),
            }
            yield pa.record_batch(result)

    partitioned_sources = sources.repartitionByRange(max(sources.count(), 1), "path")
    summary = partitioned_sources.mapInArrow(
        normalise_partition, "source string, file string, records long, error string"
    )
    return write_table(summary, f"{folder}/listing")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's indexes as ``file, offset, length, record_id, record_type, url`` per record."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter="*.idx", mode="FAILFAST")
        .json(escape_glob(folder))
    )


def read_records(
    index: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records referenced by ``read_index`` rows. Filter the index first to read only matching records.

    Columns: ``file, offset``, ``fields`` (all header fields, keyed by lowercase name), ``http_head``,
    ``payload``, and ``record_id, record_type, url, refers_to, page_id`` extracted from the header.
    Revisit records have an empty payload.
    """
    spark = index.sparkSession
    members = index.select("file", "offset", "length")
    (total_bytes,) = members.agg(coalesce(F.sum("length"), lit(1))).first()
    min_partitions = min(
        math.ceil(total_bytes / TARGET_BATCH_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    splits = members.repartitionByRange(
        max(math.ceil(total_bytes / split_bytes), min_partitions), "file", "offset"
    )
    read_partition = partial(_read_records, HadoopFileSystem(spark).qualified(folder))
    header_columns = {
        name: col("fields")[field] for name, field in _NAMED_FIELDS.items()
    }
    records = splits.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )
    return records.withColumns(
        header_columns | {"page_id": col("fields")[PAGE_ID.lower()].try_cast("long")}
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from a revisit's referenced record, or else from the record itself.

    The struct is null if the referenced record is missing. ``records`` is scanned several times, so
    materialise it first.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    original_struct = struct(*columns)
    temp_column = unused_column_name(records)
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("refers_to"), original_struct.alias(temp_column)
    )
    originals = originals.join(
        revisits.select("refers_to").distinct(), "refers_to"
    ).dropDuplicates(["refers_to"])
    resolved = join_salted(revisits, originals, ["refers_to"], "record_id", "left")
    return (
        non_revisits.withColumn(temp_column, original_struct)
        .unionByName(resolved)
        .withColumn("original", col(temp_column))
        .drop(temp_column)
    )


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    fs = HadoopFileSystem(spark)
    if fs.names(folder):
        raise FileExistsError(f"Archives need a new or empty folder: {folder}")
    return fs.qualified(folder)


def _write_streams(
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        format_record(**row, date=date)
        for batch in rebatch_by_size(batches)
        for row in batch.to_pylist()
    )
    for file_index, first_record in enumerate(records):
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        count = 0
        with open_atomic_output(path) as file:
            for record in chain([first_record], records):
                file.write(compressor.compress(record))
                count += 1
                if file.tell() >= file_bytes:
                    break
            file.write(compressor.flush())
        yield pa.record_batch({"path": [path], "records": [count]})


def _normalise_archive(
    source: str, folder: str, level: int
) -> tuple[str, int, str | None]:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    file_name = f"{hashlib.sha256(source.encode()).hexdigest()[:24]}-{stem}.warc.gz"
    count = 0
    # Commit the index last so that its presence guarantees the archive is complete.
    with (
        open_input(source) as source_file,
        open_atomic_output(f"{folder}/{file_name}.idx") as index_file,
        open_atomic_output(f"{folder}/{file_name}") as archive_file,
    ):
        try:
            for fields, member in _compress_records(
                _open_decompressed(source_file), level
            ):
                entry = {
                    "file": file_name,
                    "offset": archive_file.tell(),
                    "length": len(member),
                }
                entry |= {
                    key: fields.get(field) for key, field in _INDEXED_FIELDS.items()
                }
                index_file.write(f"{json.dumps(entry)}\n".encode())
                archive_file.write(member)
                count += 1
        except (DamagedArchive, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return file_name, count, summarize_error(error)
    return file_name, count, None


def _open_decompressed(file: pa.NativeFile) -> BinaryIO:
    buffered = io.BufferedReader(file, TARGET_BATCH_BYTES)
    return (
        gzip.GzipFile(fileobj=buffered, mode="rb")
        if buffered.peek(2).startswith(_GZIP_MAGIC)
        else buffered
    )


def _compress_records(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    while header := read_header(stream):
        fields = parse_header_fields(header)
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        yield fields, b"".join(
            [
                *map(compressor.compress, chain([header], read_block(stream, fields))),
                compressor.flush(),
            ]
        )


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        column_names = ["file", "offset", "fields", "http_head", "payload"]
        return pa.record_batch(
            list(map(pa.array, zip(*rows), _RECORD_TYPES)), column_names
        )

    rows, batch_bytes = [], 0
    for file_name, offset, member in chain.from_iterable(
        _read_members(folder, batch) for batch in filter(len, batches)
    ):
        record = zlib.decompress(member, _GZIP_FORMAT)
        rows.append((file_name, offset, *split_record(record)))
        if (batch_bytes := batch_bytes + len(record)) >= TARGET_BATCH_BYTES:
            yield to_batch(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield to_batch(rows)


def _read_members(
    folder: str, entries: pa.RecordBatch
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the gzip members for sorted index entries, coalescing adjacent members into batch-sized reads."""
    file_names = entries["file"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    skipped_bytes = offsets - lengths_to_offsets(lengths)[:-1]
    runs = pairwise(
        run_offsets(
            file_names.indices.to_numpy(), skipped_bytes, offsets // TARGET_BATCH_BYTES
        ).tolist()
    )
    for file_name, file_runs in groupby(
        ((file_names[start].as_py(), slice(start, end)) for start, end in runs),
        itemgetter(0),
    ):
        with open_input(f"{folder}/{file_name}") as file:
            for _, run in file_runs:
                buffer = io.BytesIO(
                    file.read_at(int(np.sum(lengths[run])), int(offsets[run.start]))
                )
                for offset, length in zip(offsets[run].tolist(), lengths[run].tolist()):
                    yield file_name, offset, buffer.read(length)
