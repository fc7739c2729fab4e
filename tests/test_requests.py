import gzip
import hashlib
import io
import tarfile

import pytest

from foldwright.jobs import streams
from foldwright.sources import archives
from tests.brute_force import Bundle
from tests.support import column, read_rows
from tests.uploads import pack


def unpack_payloads(spark, payloads, max_bytes=None):
    """Return the archive-level row and a path-to-content mapping for each payload."""
    rows = sorted(
        archives.unpack(column(spark, "binary", payloads), "x", max_bytes).collect(),
        key=lambda row: row[0],
    )
    archive_rows = [row for row in rows if row.path is None]
    assert len(archive_rows) == len(payloads)
    return [
        (
            archive,
            {
                row.path: row.content
                for row in rows
                if row.path and row[0] == archive[0]
            },
        )
        for archive in archive_rows
    ]


def test_duplicate_paths_resolve_to_last_member(spark):
    members = [
        ("./a", b"old"),
        ("/a", b"new"),
        ("A", b""),
        ("was_file", b"x"),
        ("was_file", "a"),
        ("d/../b", b"in"),
    ]
    for _, contents in unpack_payloads(
        spark, [pack(members), pack(members, compressed=False)]
    ):
        assert contents == {"a": b"new", "A": b"", "b": b"in"}


def test_corrupt_and_unsafe_archives_yield_no_files(spark):
    # These archives are corrupted on purpose.
    tar_bytes = pack([("a", b"1"), ("b", b"2" * 600)], compressed=False)
    truncated = [
        gzip.compress(tar_bytes)[:-4],
        tar_bytes[:1024],
        tar_bytes[:1100],
        tar_bytes[:1800],
    ]
    unsafe = [
        pack([("a", b""), ("./x/../../up", b"")]),
        pack([("bomb", bytes(200_000))]),
    ]
    results = unpack_payloads(
        spark,
        [None, b"", b"no archive", b"\x1f\x8bnor this", *truncated, *unsafe],
        max_bytes=100_000,
    )
    assert all(archive.problem and not contents for archive, contents in results)
    assert [archive.too_large for archive, _ in results] == [False] * 9 + [True]


def test_unpacks_archive_larger_than_one_gib(spark):
    # Gzip streams can be concatenated, so reuse one compressed block of zeros for every file.
    file_size, file_count, parts = 2**24, 70, []
    zeros = gzip.compress(bytes(file_size))
    for index in range(file_count):
        header = tarfile.TarInfo(str(index))
        header.size = file_size
        parts += [gzip.compress(header.tobuf()), zeros]
    payload_df = column(spark, "binary", [b"".join(parts) + gzip.compress(bytes(1024))])
    unpacked_df = archives.unpack(payload_df, "x")
    assert unpacked_df.selectExpr("count(problem)", "sum(length(content))").first() == (
        0,
        file_count * file_size,
    )


def read_archive_members(payload):
    try:
        tar_bytes = gzip.decompress(payload) if payload[:2] == b"\x1f\x8b" else payload
        with tarfile.open(fileobj=io.BytesIO(tar_bytes)) as tar:
            members = {
                entry.name.removeprefix("./"): tar.extractfile(entry).read()
                for entry in tar
                if entry.isfile()
            }
    except (EOFError, tarfile.TarError):
        return None
    return None if any(path.startswith("../") for path in members) else members


def expected_request_status(request):
    if not request["payload"]:
        return "no_archive"
    if (members := read_archive_members(request["payload"])) is None:
        return "bad_archive"
    bundle = Bundle(members)
    if bundle.status != "ok":
        return bundle.status
    is_complete = bundle.is_usable and all(
        None not in record for record in bundle.fallback()
    )
    return "accepted" if is_complete else "bad_template"


@pytest.fixture(scope="module")
def requests(data_dir):
    rows = read_rows(data_dir, "bundle_requests")
    return {
        row["request_id"]: row | {"context": row["context_id"] or "default"}
        for row in rows
    }


def test_stream_answers_every_context_with_a_valid_request(
    spark, data_dir, tmp_path, requests
):
    contexts = streams.answer_requests_stream(spark, data_dir, str(tmp_path)).collect()
    assert {row.context for row in contexts} == {
        request["context"] for request in requests.values()
    }
    for row in contexts:
        context_requests = [
            request
            for request in requests.values()
            if request["context"] == row.context
        ]
        accepted_row_counts = {
            r["request_id"]: Bundle(read_archive_members(r["payload"])).lengths[2]
            for r in context_requests
            if expected_request_status(r) == "accepted"
        }
        assert (row.request_count, row.answered) == (
            len(context_requests),
            bool(accepted_row_counts),
        )
        assert (row.request_id, row.submission_rows) in (
            accepted_row_counts.items() or [(None, None)]
        )
    assert len(list(tmp_path.rglob("submission.csv"))) == sum(
        row.answered for row in contexts
    )
