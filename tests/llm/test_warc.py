"""WARC read and write tests. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from foldwright.llm import jobs, jobs_sql, warc
from foldwright.operators.frames import create_local_table
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_clashing_columns
from tests.support import assert_matches_sql

LARGE, JUST_SMALL = "é" * 500, "x" * 999
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def make_pages(spark, rows):
    df = create_local_table(spark, rows, "page_id long, url string, html string")
    return with_clashing_columns(
        df.selectExpr("*", "1 AS payload", "2 AS record_id")
    ).repartition(3)


def members(path):
    """Yield (offset, length, decompressed bytes) for each gzip member in a file."""
    content, offset = Path(path).read_bytes(), 0
    while offset < len(content):
        decompressor = zlib.decompressobj(31)
        decompressed = decompressor.decompress(content[offset:])
        length = len(content) - offset - len(decompressor.unused_data)
        yield offset, length, decompressed
        offset += length


def read_all(spark, archive_dir, **options):
    return warc.read_records(
        warc.read_index(spark, str(archive_dir)), str(archive_dir), **options
    )


def make_external_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nX-Note: one\r\n two\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_through_normalised_archives(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        EMBEDDED_WARC_HEADER,
        random_text(0, 500_000),
        *[LARGE, JUST_SMALL] * 3,
    ]
    texts += [random_text(seed, 4000) for seed in range(1, 60)]
    rows = [
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [
        (None, None, LARGE),
        (0, "https://example.org/a b\r\nWARC-Type: forged", "same id"),
    ]
    raw_dir = tmp_path / "plain [1]"
    seekable_dir = tmp_path / "seek able%"
    captured_at = datetime(2024, 5, 1, tzinfo=UTC)
    archives_df = warc.write_archives(
        make_pages(spark, rows + rows[-9:]),
        str(raw_dir),
        captured=captured_at,
        file_bytes=30_000,
    )
    summary = warc.normalise_archives(archives_df, str(seekable_dir)).collect()
    assert len(summary) > 3
    assert (sum(row.records for row in summary), {row.error for row in summary}) == (
        len(rows),
        {None},
    )

    index = warc.read_index(spark, str(seekable_dir)).collect()
    for row in summary:
        ((_, _, source_bytes),) = members(raw_dir / Path(row.source).name)
        gzip_members = list(members(seekable_dir / row.file))
        assert b"".join(record for _, _, record in gzip_members) == source_bytes
        assert [member[:2] for member in gzip_members] == sorted(
            entry[1:3] for entry in index if entry.file == row.file
        )

    records = warc.resolve_revisits(
        read_all(spark, seekable_dir, split_bytes=200_000), "page_id", "payload"
    ).collect()
    assert {(row.page_id, row.original.payload.decode()) for row in records} == {
        (n, text or "") for n, _, text in rows
    }
    assert len({row.record_id for row in records}) == len(records) == len(rows)
    *duplicate_ids, latest_id = [
        page_id for page_id, text in enumerate(texts) if text == LARGE
    ]
    revisits = {
        row.page_id: (row.original.page_id, row.payload)
        for row in records
        if row.record_type != "response"
    }
    assert revisits == dict.fromkeys([None, *duplicate_ids], (latest_id, b""))
    for row in records:
        digest = base64.b32encode(hashlib.sha1(row.original.payload).digest()).decode()
        assert row.fields["warc-payload-digest"] == f"sha1:{digest}"
        assert row.fields["warc-date"] == "2024-05-01T00:00:00Z"
    assert {"about:blank", "https://example.org/a%20b%0D%0AWARC-Type:%20forged"} < {
        row.url for row in records
    }


def test_recovers_valid_records_from_external_and_corrupt_archives(spark, tmp_path):
    blocks = [b"", b"\x1f\x8b\r\n\r\n\x00", random_text(1, 300_000).encode()]
    records = [
        make_external_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    compressed = gzip.compress(b"".join(records))
    archives = {
        "plain.warc": (b"".join(records), 3, None),
        "whole.warc.gz": (compressed, 3, None),
        "nested/whole.warc.gz": (b"".join(map(gzip.compress, records)), 3, None),
        "cut.warc.gz": (compressed[:-5000], 2, "EOFError"),
        "short.warc": (b"".join(records)[:-9], 2, "DamagedArchive"),
        "lengthless.warc": (
            records[0] + b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n",
            1,
            "DamagedArchive",
        ),
        "other.warc.gz": (gzip.compress(b"no archive"), 0, "DamagedArchive"),
    }
    (tmp_path / "in/nested").mkdir(parents=True)
    for name, (content, _, _) in archives.items():
        (tmp_path / "in" / name).write_bytes(content)
    archives_df = warc.list_archives(spark, f"{tmp_path}/in")
    summary = warc.normalise_archives(
        archives_df.union(archives_df), f"{tmp_path}/out"
    ).collect()
    recovered = sorted(
        read_all(spark, tmp_path / "out").collect(), key=lambda record: record.offset
    )

    assert len(summary) == len(archives)
    for row in summary:
        _, count, error = archives[row.source.partition("/in/")[2]]
        assert (row.records, row.error and row.error.partition(":")[0]) == (
            count,
            error,
        )
        assert [
            record.payload for record in recovered if record.file == row.file
        ] == blocks[:count]
    assert {
        (row.fields["x-note"], row.http_head, row.page_id) for row in recovered
    } == {("one two", None, None)}


def test_reads_single_record_without_scanning_archive(spark, tmp_path):
    archives_df = warc.write_archives(
        make_pages(spark, [(n, f"u{n}", random_text(n, 50)) for n in range(20)]),
        f"{tmp_path}/in",
    )
    warc.normalise_archives(archives_df, f"{tmp_path}/out")
    filtered_index = warc.read_index(spark, f"{tmp_path}/out").where("url = 'u7'")
    entry = filtered_index.first()
    path = tmp_path / "out" / entry.file
    path.write_bytes(
        bytes(entry.offset) + path.read_bytes()[entry.offset :][: entry.length]
    )
    assert [
        row.payload.decode()
        for row in warc.read_records(filtered_index, f"{tmp_path}/out").collect()
    ] == [random_text(7, 50)]


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    archives_df = warc.write_archives(make_pages(spark, []), f"{tmp_path}/in")
    assert warc.normalise_archives(archives_df, f"{tmp_path}/out").collect() == []
    assert read_all(spark, tmp_path / "out").collect() == []
    with pytest.raises(FileExistsError):
        warc.normalise_archives(archives_df, f"{tmp_path}/in")


def test_archive_pages_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, data_dir), jobs_sql.ARCHIVED_PAGES, data_dir
    )
