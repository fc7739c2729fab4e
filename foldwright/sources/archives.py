"""Unpack uploaded tar archives into rows without extracting them to a file system.

Each archive is streamed twice: once to validate it in full, and once to emit its files one by
one. A task therefore holds one payload and one file at a time, regardless of the uncompressed size.
"""

import gzip
import io
import posixpath
import tarfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_BYTES = 2**22
_UNPACKED_SCHEMA = "path string, content binary, problem string, too_large boolean"
_UNPACKED_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "content": pa.binary(),
        "problem": pa.string(),
        "too_large": pa.bool_(),
    }
)
_CORRUPT_ARCHIVE_ERRORS = (
    tarfile.TarError,
    zlib.error,
    EOFError,
    OSError,
    ValueError,
    OverflowError,
    RecursionError,
)
# Spark cannot store a larger binary value.
_MAX_FILE_BYTES = 2**31 - 2**24


def unpack(
    df: DataFrame, payload_column: str, max_bytes: int | None = None
) -> DataFrame:
    """Replace the payload column with ``path``, ``content``, ``problem`` and ``too_large``.

    Each archive produces a status row with a null path and its error, if any. A valid archive also
    produces one row per regular file. It is ``too_large`` if its total file size exceeds ``max_bytes``,
    which guards against decompression bombs, or if any file exceeds Spark's binary size limit.
    """

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for source_index, payload in enumerate(batch[payload_column]):
                for row in _rows(payload.as_py(), max_bytes):
                    if buffered_bytes >= _CHUNK_BYTES:
                        yield _append_unpacked_columns(
                            batch.drop_columns(payload_column).take(source_indices),
                            rows,
                        )
                        source_indices, rows, buffered_bytes = [], [], 0
                    source_indices.append(source_index)
                    rows.append(row)
                    buffered_bytes += len(row.get("content", b"")) + tarfile.BLOCKSIZE
            if rows:
                yield _append_unpacked_columns(
                    batch.drop_columns(payload_column).take(source_indices), rows
                )

    return df.mapInArrow(
        unpack_batches,
        StructType(
            [*df.drop(payload_column).schema, *StructType.fromDDL(_UNPACKED_SCHEMA)]
        ),
    )


def _append_unpacked_columns(batch: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *pa.array(rows, _UNPACKED_ARROW_TYPE).flatten()],
        [*batch.column_names, *_UNPACKED_ARROW_TYPE.names],
    )


def _rows(payload: bytes | None, max_bytes: int | None) -> Iterator[dict]:
    try:
        files = _regular_files(payload, max_bytes)
    except (_ArchiveTooLargeError, *_CORRUPT_ARCHIVE_ERRORS) as error:
        yield {
            "problem": str(error) or type(error).__name__,
            "too_large": isinstance(error, _ArchiveTooLargeError),
        }
        return
    yield {"too_large": False}
    with _open(_open_payload(payload)) as archive:
        for path, member in files.items():
            yield {"path": path, "content": archive.extractfile(member).read()}


class _ArchiveTooLargeError(Exception):
    pass


def _open_payload(payload: bytes) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=io.BytesIO(payload))
        if payload.startswith(_GZIP_MAGIC)
        else io.BytesIO(payload)
    )


def _open(stream: BinaryIO) -> tarfile.TarFile:
    return tarfile.open(fileobj=stream, mode="r:", encoding="utf-8", errors="replace")


def _regular_files(
    payload: bytes | None, max_bytes: int | None
) -> dict[str, tarfile.TarInfo]:
    """Validate the archive and return its regular files in archive order, using the last entry for each path."""
    if not payload:
        raise ValueError("no payload")
    files = {}
    total_bytes = 0
    stream = _open_payload(payload)
    with _open(stream) as archive:
        for member in archive:
            path = posixpath.normpath(member.name.lstrip("/"))
            if path.partition("/")[0] == "..":
                raise ValueError(f"path leads out of the archive: {member.name}")
            files.pop(path, None)
            if member.isfile():
                files[path], total_bytes = member, total_bytes + member.size
            if max_bytes is not None and total_bytes > max_bytes:
                raise _ArchiveTooLargeError(
                    f"the archive unpacks to more than {max_bytes} bytes"
                )
        # tarfile treats a truncated or corrupt header as EOF, so check for the end-of-archive marker.
        stream.seek(archive.offset)
    if stream.read(tarfile.BLOCKSIZE) != bytes(tarfile.BLOCKSIZE):
        raise ValueError("the archive is cut off or damaged")
    # Drain the stream, because the gzip checksum is only verified at EOF.
    while stream.read(_CHUNK_BYTES):
        pass
    if oversized := [
        path for path, member in files.items() if member.size > _MAX_FILE_BYTES
    ]:
        raise _ArchiveTooLargeError(
            f"{oversized[0]} is larger than a Spark value can be"
        )
    return files
