"""Process prediction requests. Each contains a bundle archive, and at most one is accepted per context."""

from pyspark.sql import DataFrame

from foldwright.bundles.reading import (
    BUNDLE,
    IS_USABLE,
    MISSING_FILES,
    OK,
    read_bundles,
)
from foldwright.bundles.solving import predict_bundles
from foldwright.bundles.submissions import (
    NULL_CELLS_ERROR,
    build_fallback_records,
    is_valid,
    build_prediction_records,
)
from foldwright.operators.frames import (
    aggregate,
    project,
    shuffle_partitions,
    with_columns,
)
from foldwright.operators.lookup import LookupTable, lookup_field
from foldwright.schema import ROW
from foldwright.sources.archives import unpack
from foldwright.workspace import materialize

REQUEST_SCHEMA = (
    "request_id bigint, context_id string, sent_at timestamp, payload binary"
)
DEFAULT_CONTEXT = "default"

ACCEPTED = "accepted"
SKIPPED = "skipped"
NO_ARCHIVE = "no_archive"
BAD_ARCHIVE = "bad_archive"
TOO_LARGE = "too_large"
BAD_TEMPLATE = "bad_template"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id`` and add ``context``. Each task drops its own duplicates before the shuffle."""
    return with_context(requests.dropDuplicates(["request_id"]))


def with_context(requests: DataFrame) -> DataFrame:
    context = f"coalesce(nullif(context_id, ''), '{DEFAULT_CONTEXT}')"
    return project(requests, ["request_id", "sent_at", "payload"], {"context": context})


def unpack_requests(
    unique_requests: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Unpack payloads into materialized rows for ``get_request_files`` and ``get_request_outcomes``.

    ``max_bytes`` limits the uncompressed size of each request.
    """
    # Compressed payloads are expensive to process for their size, so fix the partition count to prevent coalescing.
    repartitioned = unique_requests.repartition(
        shuffle_partitions(unique_requests.sparkSession), "request_id"
    )
    metadata_cols = ["request_id", "context", "sent_at"]
    unpacked = unpack(
        project(
            repartitioned,
            [*metadata_cols, "payload"],
            {"has_payload": "length(payload) > 0"},
        ),
        "payload",
        max_bytes,
    )
    rejection = f"""CASE WHEN has_payload IS NOT TRUE THEN '{NO_ARCHIVE}'
                         WHEN too_large THEN '{TOO_LARGE}'
                         WHEN problem IS NOT NULL THEN '{BAD_ARCHIVE}' END"""
    return materialize(
        project(
            unpacked,
            [*metadata_cols, "path", "content"],
            {"rejection": rejection, "reason": "problem"},
        )
    )


def get_request_files(unpacked: DataFrame) -> DataFrame:
    return unpacked.where("path IS NOT NULL").selectExpr(
        "request_id", "path", "content"
    )


def get_request_outcomes(unpacked: DataFrame) -> DataFrame:
    """Return one row per request, with ``rejection`` and ``reason`` if unpacking failed."""
    return unpacked.where("path IS NULL").drop("path", "content")


def get_request_bundles(unpacked: DataFrame) -> DataFrame:
    """Return the requests' materialized bundles, using the request id as the bundle id."""
    return read_bundles(
        get_request_files(unpacked).withColumnRenamed("request_id", BUNDLE)
    )


def assign_request_status(unpacked: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return ``request_id``, ``context``, ``status`` and ``reason`` for each request.

    The earliest valid request in each context is accepted, and all later ones are skipped. It is found
    with an aggregation rather than a sort, because the default context can be very large.
    """
    validated = materialize(_validate_requests(unpacked, bundles))
    candidates = validated.where("rejection IS NULL").selectExpr(
        "0 AS key_no", "context AS key", "sent_at", "request_id"
    )
    earliest = "min(struct(sent_at, request_id))"
    accepted_lookup = LookupTable.of(
        aggregate(
            candidates,
            ["key_no", "key"],
            {name: f"{earliest}.{name}" for name in ("sent_at", "request_id")},
        )
    )
    sent_at = lookup_field(0, "sent_at")
    request_id = lookup_field(0, "request_id")
    is_after_accepted = (
        f"sent_at > {sent_at} OR (sent_at = {sent_at} AND request_id > {request_id})"
    )
    return project(
        accepted_lookup.attach(
            with_columns(validated, {ROW: "request_id"}), ["context"]
        ),
        ["request_id", "context"],
        {
            "status": f"if({is_after_accepted}, '{SKIPPED}', coalesce(rejection, '{ACCEPTED}'))",
            "reason": f"if({is_after_accepted}, NULL, reason)",
        },
    )


def _validate_requests(unpacked: DataFrame, bundles: DataFrame) -> DataFrame:
    """Validate each request independently. ``rejection`` is null for valid requests."""
    error = f"""CASE WHEN status != '{OK}' THEN status
                     WHEN NOT ({IS_USABLE}) OR NOT {is_valid(build_fallback_records())} THEN '{BAD_TEMPLATE}' END"""
    bundle_checks = project(
        bundles,
        [],
        {"request_id": BUNDLE, "fault": error, "detail": "reason", "has_files": "true"},
    )
    detail = f"""CASE WHEN has_files IS NULL THEN 'the archive holds no files'
                      WHEN fault IS NOT NULL THEN coalesce(detail, '{NULL_CELLS_ERROR}') END"""
    return project(
        get_request_outcomes(unpacked).join(bundle_checks, "request_id", "left"),
        ["request_id", "context", "sent_at"],
        {
            "rejection": f"coalesce(rejection, if(has_files, fault, '{MISSING_FILES}'))",
            "reason": f"coalesce(reason, {detail})",
        },
    )


def answer(accepted_bundles: DataFrame) -> DataFrame:
    """Build a valid submission for each accepted bundle, as ``header``, ``records`` and ``fallback_reason``."""
    predictions = with_columns(
        predict_bundles(accepted_bundles), {"predicted": build_prediction_records()}
    )
    is_prediction_valid = is_valid("predicted")
    return project(
        predictions,
        [BUNDLE],
        {
            "header": "template.header",
            "records": f"if({is_prediction_valid}, predicted, {build_fallback_records()})",
            "fallback_reason": f"if({is_prediction_valid}, fallback_reason, 'the predicted submission was invalid')",
        },
    )
