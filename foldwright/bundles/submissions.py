"""Build, validate and write one submission per bundle."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from foldwright.bundles.reading import BUNDLE
from foldwright.functions import csv
from foldwright.functions.flags import coerce_to_format
from foldwright.operators.frames import project
from foldwright.sources.csv_writer import SUBMISSION_FILE
from foldwright.sources.files import HadoopFileSystem

NULL_CELLS_ERROR = "the submission holds null cells"


def _fill_template(id_column: str, prediction: str) -> str:
    """Return SQL that fills the template's records with test ids and ``prediction``, matched by ``position``."""
    id_index = f"int(array_position(test.header, {id_column})) - 1"
    has_test_id = f"{id_index} >= 0 AND position < size(test.records)"
    cell = f"""CASE index WHEN 0 THEN if({has_test_id}, get(test.records[position], {id_index}), get(example, 0))
                          WHEN 1 THEN {coerce_to_format(prediction, "format")}
                          ELSE get(example, index) END"""
    return f"transform(template.records, (example, position) -> transform(template.header, (name, index) -> {cell}))"


def build_fallback_records() -> str:
    """Return SQL for a usable bundle's fallback submission, which requires no model."""
    return _fill_template("template.header[0]", "get(example, 1)")


def build_prediction_records() -> str:
    """Return SQL for a scored bundle's submission, using the fallback if it has no predictions."""
    predicted = _fill_template(
        "id_col", "coalesce(get(predictions, position), get(example, 1))"
    )
    return f"if(predictions IS NULL, {build_fallback_records()}, {predicted})"


def is_valid(records: str) -> str:
    """Return a SQL predicate checking that records match the template's row and column counts and have no nulls."""
    is_complete = "size(array_compact(cells)) = size(template.header)"
    return f"(size({records}) = size(template.records) AND forall({records}, cells -> {is_complete}))"


def submission_rows(submissions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``records`` into rows with the first two cells (id and prediction) and a one-based ``row_pos``."""
    return submissions.selectExpr(
        BUNDLE, *passthrough_cols, "posexplode(records) AS (index, cells)"
    ).selectExpr(
        BUNDLE,
        "bigint(index + 1) AS row_pos",
        "cells[0] AS id_value",
        "cells[1] AS prediction",
        *passthrough_cols,
    )


def write_submissions(submissions: DataFrame, output_dir: str) -> None:
    """Write each row's ``header`` and ``records`` to ``<folder>/<bundle_id>/submission.csv``.

    Tasks write the files, since Spark's writers cannot name them. Each file is finished under a
    name of its own and then renamed, so a repeated task does no harm.
    """
    root = HadoopFileSystem(submissions.sparkSession).qualified(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root)
        for batch in batches:
            for bundle_id, text in zip(batch[BUNDLE], batch["text"]):
                bundle_dir = f"{base_path}/{bundle_id.as_py()}"
                temp_path = f"{bundle_dir}/.draft-{uuid.uuid4().hex}"
                filesystem.create_dir(bundle_dir)
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, f"{bundle_dir}/{SUBMISSION_FILE}")
            yield batch.select([BUNDLE])

    lines = f"transform(array_prepend(records, header), cells -> {csv.join_fields('cells')})"
    csv_contents = project(
        submissions, [BUNDLE], {"text": rf"concat(array_join({lines}, '\n'), '\n')"}
    )
    csv_contents.mapInArrow(write_partition, f"{BUNDLE} bigint").write.format(
        "noop"
    ).mode("append").save()


def _resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
