"""Generate submissions from a stream of requests, at most once per conversation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwright.bundles import requests
from foldwright.bundles.reading import BUNDLE
from foldwright.bundles.submissions import write_submissions
from foldwright.concurrency import run_concurrently
from foldwright.functions.sql import literal
from foldwright.operators.frames import aggregate, project, with_columns
from foldwright.operators.lookup import LookupTable, lookup_field
from foldwright.schema import ROW
from foldwright.sources.csv_writer import SUBMISSION_FILE
from foldwright.streaming.updates import BATCH, UpsertTable
from foldwright.workspace import materialize

_LEDGER_SCHEMA = "request_id bigint, context string, status string, reason string"
_FINISHED_SCHEMA = "context string, request_id bigint, submission_rows bigint, path string, fallback_reason string"


class RequestProcessor:
    """Process requests, storing the request ledger, finished contexts and submissions in ``base_dir``.

    Requests are deduplicated by id without a watermark, so a request or its duplicate may arrive
    arbitrarily late. A micro-batch only sees contexts finished by earlier batches, so retrying it
    after a failure gives the same results. ``max_bytes`` limits the unpacked size of each request.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, max_bytes: int | None = None
    ) -> None:
        self._folder = base_dir
        self._max_bytes = max_bytes
        self.ledger = UpsertTable(
            spark, f"{base_dir}/requests", "request_id", _LEDGER_SCHEMA
        )
        self.finished = UpsertTable(
            spark, f"{base_dir}/finished_contexts", "context", _FINISHED_SCHEMA
        )

    def follow(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that deduplicates and processes a stream with schema ``REQUEST_SCHEMA``."""
        writer = stream_df.dropDuplicates(["request_id"]).writeStream.foreachBatch(
            self._handle
        )
        return writer.option("checkpointLocation", f"{self._folder}/checkpoint")

    def contexts(self) -> DataFrame:
        """Return the request count and the answered request, if any, for each context."""
        counts_df = aggregate(
            self.ledger.read(), ["context"], {"request_count": "count(*)"}
        )
        return counts_df.join(self.finished.read(), "context", "left").selectExpr(
            "context",
            "request_count",
            "request_id IS NOT NULL AS answered",
            "request_id",
            "submission_rows",
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        base_dir = self._folder
        flagged_df = self._mark_finished(
            materialize(requests.with_context(batch_df)), batch_id
        )
        unpacked_df = requests.unpack_requests(
            flagged_df.where("NOT is_finished"), self._max_bytes
        )
        bundles_df = requests.get_request_bundles(unpacked_df)
        statuses_df = materialize(
            requests.assign_request_status(unpacked_df, bundles_df)
        )

        accepted_df = statuses_df.where(f"status = '{requests.ACCEPTED}'").selectExpr(
            f"request_id AS {BUNDLE}", "context"
        )
        answers_df = materialize(
            requests.answer(
                materialize(bundles_df.join(accepted_df, BUNDLE, "left_semi"))
            )
        )
        finished_df = answers_df.join(accepted_df, BUNDLE).selectExpr(
            "context",
            f"{BUNDLE} AS request_id",
            "bigint(size(records)) AS submission_rows",
            f"concat({literal(base_dir)}, '/submissions/', {BUNDLE}, '/{SUBMISSION_FILE}') AS path",
            "fallback_reason",
        )
        skipped_df = project(
            flagged_df.where("is_finished"),
            ["request_id", "context"],
            {"status": literal(requests.SKIPPED), "reason": "string(NULL)"},
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_submissions(answers_df, f"{base_dir}/submissions"),
            lambda: self.finished.write(finished_df, batch_id),
            lambda: self.ledger.write(statuses_df.unionByName(skipped_df), batch_id),
        )

    def _mark_finished(self, requests_df: DataFrame, batch_id: int) -> DataFrame:
        """Add an ``is_finished`` flag so requests for finished contexts can be skipped before unpacking."""
        contexts_df = requests_df.select("context").distinct()
        history_df = (
            self.finished.history().where(f"{BATCH} < {batch_id}").select("context")
        )
        finished_df = history_df.join(contexts_df, "context", "left_semi").distinct()
        lookup = LookupTable.of(
            finished_df.selectExpr("0 AS key_no", "context AS key", "true AS closed")
        )
        joined_df = lookup.attach(
            with_columns(requests_df, {ROW: "request_id"}), ["context"]
        )
        return project(
            joined_df,
            requests_df.columns,
            {"is_finished": f"{lookup_field(0, 'closed')} IS NOT NULL"},
        )
