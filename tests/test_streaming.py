"""Tests that streams produce exactly-once results when stopped and restarted with new input."""

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foldwright.bundles import features, solving
from foldwright.jobs import streams, streams_sql
from foldwright.models import forests
from foldwright.models.extra_trees import ExtraTrees
from foldwright.operators.frames import create_local_table
from foldwright.streaming.answering import RequestProcessor
from foldwright.streaming.files import run_available_now
from foldwright.streaming.scoring import StreamScorer
from foldwright.streaming.updates import UpsertTable
from foldwright.workspace import materialize
from tests.support import NO_BROADCAST, assert_matches_sql, collect_ordered, settings
from tests.test_extra_trees import fitted, make_training_data
from tests.uploads import VALID_BUNDLE, VALID_SUBMISSION, pack


def write_input_batch(input_dir: Path, table_name: str, batch: pa.Table) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(batch, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def crash_at_write(monkeypatch, *, written: bool) -> None:
    """Inject a failure before Spark commits a micro-batch, just before or just after the sink write."""
    original_write = UpsertTable.write

    def failing_write(table, batch_df, batch_id):
        if written:
            original_write(table, batch_df, batch_id)
        else:
            batch_df.count()
        raise OSError("made-up outage")

    monkeypatch.setattr(UpsertTable, "write", failing_write)


@pytest.fixture
def bookings(odd_dir):
    return {
        name: pq.read_table(f"{odd_dir}/{name}.parquet")
        for name in ("booking_train", "booking_test")
    }


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        (streams.encoding_stats_stream, "booking_train", streams_sql.SELLER_ENCODING),
        (streams.group_stats_stream, "booking_test", streams_sql.PARTY_FARES),
    ],
    ids=["encoding", "groups"],
)
def test_statistics_count_rows_exactly_once_across_crashes(
    spark, tmp_path, monkeypatch, bookings, job, streamed, sql
):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    stream_rows = bookings.pop(streamed)
    write_input_batch(input_dir, *bookings.popitem())
    write_input_batch(input_dir, streamed, stream_rows[200:])
    job(spark, str(input_dir), state_dir)
    for written, late_batch in (False, stream_rows[:100]), (True, stream_rows[100:200]):
        write_input_batch(input_dir, streamed, late_batch)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            crash_at_write(patch, written=written)
            job(spark, str(input_dir), state_dir)
    assert_matches_sql(job(spark, str(input_dir), state_dir), sql, str(input_dir))


def test_scorer_reuses_model_after_restart(spark, tmp_path, bookings):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "state")
    first_batch = bookings["booking_test"][:50].set_column(
        0, "row_no", pa.array(range(50))
    )
    write_input_batch(input_dir, "booking_train", bookings["booking_train"][:300])
    write_input_batch(input_dir, "booking_test", first_batch)
    with settings(spark, NO_BROADCAST):
        streams.score_stream(spark, str(input_dir), state_dir)

    write_input_batch(input_dir, "booking_train", bookings["booking_train"][300:])
    write_input_batch(
        input_dir,
        "booking_test",
        first_batch.set_column(0, "row_no", pa.array(range(50, 100))),
    )
    scored = sorted(streams.score_stream(spark, str(input_dir), state_dir).collect())
    assert [row.row_no for row in scored] == list(range(100))
    assert [row[1:] for row in scored[:50]] == [row[1:] for row in scored[50:]]


def test_forest_too_large_to_broadcast_scores_stream_per_micro_batch(
    spark, tmp_path, monkeypatch
):
    df, _, _ = make_training_data(spark, 0)
    predictor = fitted(df, 0, ExtraTrees("trees", 3))
    expected = collect_ordered(predictor.transform(df, "output"), "output")
    monkeypatch.setattr(forests, "NODE_CELLS", 1000)
    monkeypatch.setattr(forests, "by_broadcast", None)
    df.write.parquet(f"{tmp_path}/in")
    scorer = StreamScorer(spark, f"{tmp_path}/state", lambda: predictor)
    run_available_now(
        scorer.follow(
            spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in"), "output"
        )
    )
    assert collect_ordered(scorer.read(), "output") == expected


def test_upsert_is_idempotent_and_keeps_latest_value_per_key(spark, tmp_path):
    totals = UpsertTable(
        spark, f"{tmp_path}/totals", "name", "name string, amount bigint"
    )
    assert totals.read().collect() == []
    batches = {
        0: [("a", 1), ("b", 1), ("c", 1)],
        2: [("a", 2), ("b", 2)],
        10: [("a", None)],
    }
    for batch_id in 0, 2, 2, 10, 10:
        totals.write(
            create_local_table(spark, batches[batch_id], totals.schema), batch_id
        )
    assert sorted(totals.read().collect()) == [("a", None), ("b", 2), ("c", 1)]


def test_context_is_answered_exactly_once_across_restarts(spark, tmp_path, monkeypatch):
    def submit_requests(*requests):
        ids, contexts, days, payloads = zip(*requests)
        timestamps = [
            datetime.datetime(2024, 1, day, tzinfo=datetime.UTC) for day in days
        ]
        write_input_batch(
            tmp_path,
            "bundle_requests",
            pa.table(
                {
                    "request_id": ids,
                    "context_id": contexts,
                    "sent_at": timestamps,
                    "payload": payloads,
                }
            ),
        )
        return sorted(
            streams.answer_requests_stream(
                spark, str(tmp_path), f"{tmp_path}/state"
            ).collect()
        )

    valid_payload = pack(VALID_BUNDLE.items())
    first_batch = [
        (1, None, 9, valid_payload),
        (1, None, 9, valid_payload),
        (2, "chat", 9, b"no archive"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        crash_at_write(patch, written=True)
        submit_requests(*first_batch)
    assert submit_requests(*first_batch) == [
        ("chat", 1, False, None, None),
        ("default", 1, True, 1, 3),
    ]
    assert submit_requests(
        *first_batch, (3, "", 1, valid_payload), (4, "chat", 1, valid_payload)
    ) == [("chat", 2, True, 4, 3), ("default", 2, True, 1, 3)]
    assert submit_requests((5, "chat", 20, valid_payload), (6, "new", 20, pack([])))[
        ::2
    ] == [
        ("chat", 3, True, 4, 3),
        ("new", 1, False, None, None),
    ]

    processor = RequestProcessor(spark, f"{tmp_path}/state")
    statuses = [row.status for row in sorted(processor.ledger.read().collect())]
    assert statuses == [
        "accepted",
        "bad_archive",
        "skipped",
        "accepted",
        "skipped",
        "missing_files",
    ]
    assert [
        Path(row.path).read_text() for row in processor.finished.read().collect()
    ] == [VALID_SUBMISSION] * 2
    assert len(list(tmp_path.rglob("submission.csv"))) == 2


def test_only_large_bundles_shuffle_and_both_paths_produce_same_submissions(
    spark, tmp_path, monkeypatch
):
    # Synthetic uploads covering missing values, duplicate IDs and records, an empty column, and an empty test set.
    records = [
        f"{n % 20},{n % 7 or ''},{['a/1', 'b/2/x', 'a/3', ''][n % 4]},"
        for n in range(60)
    ]
    lines_by_file = {
        "train.csv": [
            "id,size,shop,gone,label",
            *(f"{record},{'pq'[n % 2]}" for n, record in enumerate(records * 2)),
        ],
        "test.csv": ["id,size,shop,gone", *records[:4]],
        "sample_submission.csv": ["id,label", *["0,p"] * 4],
    }
    edge_case_bundle = {
        name: "\n".join(lines).encode() for name, lines in lines_by_file.items()
    }
    payloads = [
        pack(edge_case_bundle.items()),
        pack((VALID_BUNDLE | {"data/test.csv": b"id,size\n"}).items()),
        None,
    ]
    timestamps = [datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)] * 3
    requests = {
        "request_id": [1, 2, 3],
        "context_id": [None, "a", "b"],
        "sent_at": timestamps,
        "payload": payloads,
    }
    write_input_batch(tmp_path, "bundle_requests", pa.table(requests))

    def run_stream(state_dir):
        plans = []

        def materialize_spy(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return materialize(df)

        monkeypatch.setattr(features, "materialize", materialize_spy)
        streams.answer_requests_stream(spark, str(tmp_path), str(state_dir))
        submissions = {
            path.parent.name: path.read_text()
            for path in state_dir.rglob("submission.csv")
        }
        return submissions, any("Exchange" in plan for plan in plans)

    expected = {
        "1": "id,label\n0,p\n1,q\n2,p\n3,q\n",
        "2": VALID_BUNDLE["data/sample_submission.csv"].decode(),
    }
    assert run_stream(tmp_path / "small") == (expected, False)
    monkeypatch.setattr(solving, "TASK_CELLS", 200)
    assert run_stream(tmp_path / "large") == (expected, True)
