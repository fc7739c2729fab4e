"""A parallel, order-preserving reader for large CSV files, with support for multiline fields.

Spark's reader supports quoted line breaks only by reading each file in a single task, and it
reports neither record positions nor unclosed quotes, so files are read as splittable text instead.
A split may start inside a quoted field, so the first pass summarises it for both initial states,
and chaining the summaries resolves the actual state. The second pass numbers the records within
each task. Only records that span split or batch boundaries are shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession

from foldwright.errors import DatasetError
from foldwright.functions import csv
from foldwright.functions.sql import array
from foldwright.operators.frames import aggregate, project
from foldwright.schema import METADATA_COLUMNS, ROW
from foldwright.sources.files import escape_glob
from foldwright.workspace import materialize

_SPLIT_SUMMARY_SCHEMA = "split long, file string, start long, is_utf8 boolean, ends_inside array<long>, records array<long>"
_FRAGMENT_SCHEMA = f"{ROW} long, is_header boolean, file_no long, start long, is_whole boolean, text string"


@dataclass(frozen=True)
class CsvRecords:
    """A CSV header and its data records, each with a 1-based ``_row`` and a string array ``cells``."""

    header: Sequence[str]
    records: DataFrame

    def as_text(self) -> DataFrame:
        return self._as_table({})

    def with_inferred_types(self, string_columns: Sequence[str] = ()) -> DataFrame:
        """Cast each column to the narrowest type that fits its values. Dates and ``string_columns`` remain strings."""
        cells_df = self.records.selectExpr(
            f"posexplode({array(self._cells)}) AS (column_no, cell)"
        )
        types = aggregate(
            cells_df,
            ["column_no"],
            {"type": csv.infer_column_type("cell", infinities=True)},
        ).collect()
        return self._as_table(
            {
                index: data_type
                for index, data_type in types
                if self.header[index] not in string_columns
            }
        )

    @property
    def _cells(self) -> list[str]:
        return [f"get(cells, {index})" for index in range(len(self.header))]

    def _as_table(self, types: dict[int, str]) -> DataFrame:
        cast_exprs = [
            csv.cast_cell(cell, types.get(index, "string"))
            for index, cell in enumerate(self._cells)
        ]
        return project(
            self.records, [ROW], dict(zip(column_names(self.header), cast_exprs))
        )


def column_names(header: Sequence[str]) -> list[str]:
    """Deduplicate column names, ignoring case: blanks are numbered, and duplicates get ``.1``, ``.2`` and so on."""
    used_names = set(METADATA_COLUMNS)
    names = []
    for index, raw_name in enumerate(header):
        name = base_name = raw_name or f"Unnamed: {index}"
        suffix = 0
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}.{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory of files in name order, into a DataFrame with inferred types and ``_row``."""
    return read_records(spark, path).with_inferred_types()


def read_records(
    spark: SparkSession, path: str, null_markers: tuple[str, ...] = csv.NULL_MARKERS
) -> CsvRecords:
    """Parse the files into records and fields. Raises ``DatasetError`` if they are malformed."""
    lines_df = _read_lines(spark, path)
    summaries = (
        lines_df.drop("line")
        .mapInArrow(_summarise_splits, _SPLIT_SUMMARY_SCHEMA)
        .collect()
    )
    # The broadcast holds six integers per split, or about 40 MB for 100 TB of input.
    placement = spark.sparkContext.broadcast(_resolve_split_offsets(summaries))
    fragments_df = lines_df.drop("file", "is_valid").mapInArrow(
        partial(_build_record_fragments, placement), _FRAGMENT_SCHEMA
    )

    def parse_cells(text: str) -> str:
        fields = f"transform(array({csv.strip_carriage_return(text)}), record -> {csv.split_fields('record')})"
        return f"transform({fields}, fields -> if(is_header, fields, {csv.replace_null_markers('fields', null_markers)}))[0]"

    record_key = [ROW, "is_header", "file_no"]
    parse_exprs = {
        "cells": f"if(is_whole, {parse_cells('text')}, NULL)",
        "fragment": "if(is_whole, NULL, struct(start, text))",
    }
    parsed_df = materialize(project(fragments_df, record_key, parse_exprs))
    concat_expr = r"array_join(sort_array(collect_list(fragment)).text, '\n')"
    merged_text_df = aggregate(
        parsed_df.where("fragment IS NOT NULL"), record_key, {"text": concat_expr}
    )
    reassembled_df = materialize(
        project(merged_text_df, record_key, {"cells": parse_cells("text")})
    )
    records_df = (
        parsed_df.where("fragment IS NULL")
        .drop("fragment")
        .union(reassembled_df)
        .drop("file_no")
    )

    header_expr = "if(is_header, cells, NULL)"
    agg_exprs = {
        "header": f"min({header_expr})",
        "other_header": f"max({header_expr})",
        "widest": "max(size(cells))",
    }
    stats = project(records_df, [], agg_exprs).first()
    if stats["header"] is None:
        raise DatasetError(f"{path}: {csv.NO_HEADER}")
    if stats["header"] != stats["other_header"]:
        raise DatasetError(f"{path}: the files have different headers")
    if stats["widest"] > len(stats["header"]):
        raise DatasetError(f"{path}: {csv.LONG_RECORD}")
    return CsvRecords(
        stats["header"], records_df.where("NOT is_header").drop("is_header")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, flagging those that end in a quoted field if they start outside (``opens``) or inside (``keeps_open``) one."""
    # Quotes and commas have the same bytes in UTF-8 and Latin-1.
    text = "make_valid_utf8(value)"
    quote_prefixed_text = f"""concat('"', {text})"""
    return spark.read.text(escape_glob(path), lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "CAST(value AS BINARY) AS line",
        r"int(value NOT IN ('', '\r')) AS has_text",
        f"{csv.is_utf8('value')} AS is_valid",
        f"int({csv.has_unclosed_quote(text)}) AS opens",
        f"""int(NOT contains(value, '"') OR {csv.has_unclosed_quote(quote_prefixed_text)}) AS keeps_open""",
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's batches by input split, preserving line order."""

    def slice_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            split_ids = batch["split"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(batch)]
            ):
                yield int(split_ids[start]), batch[start:end]

    return (
        (split_id, map(itemgetter(1), group))
        for split_id, group in groupby(slice_batches(), itemgetter(0))
    )


def _track_quote_state(
    lines: pa.RecordBatch, starts_in_quotes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each line ends inside a quoted field, and whether it ends a record.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The current state
    is the one at the last reset (or the initial state), plus the toggles since then, modulo 2.
    """
    opens = lines["opens"].to_numpy()
    keeps_open = lines["keeps_open"].to_numpy()
    toggle_counts = np.cumsum(opens > keeps_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == keeps_open, np.arange(len(lines)), -1)
    )
    ends_in_quotes = (
        np.where(last_reset < 0, starts_in_quotes, (opens + toggle_counts)[last_reset])
        + toggle_counts
    ) % 2
    return ends_in_quotes, lines["has_text"].to_numpy() > ends_in_quotes


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and completed record count, for both possible initial quote states."""
    for _, split_batches in _group_by_split(batches):
        quote_states = [0, 1]
        record_counts = [0, 0]
        is_utf8 = True
        for lines in split_batches:
            is_utf8 &= pc.all(lines["is_valid"]).as_py()
            for index, state in enumerate(quote_states):
                ends_in_quotes, ends_record = _track_quote_state(lines, state)
                quote_states[index], record_counts[index] = (
                    ends_in_quotes[-1],
                    record_counts[index] + ends_record.sum(),
                )
        (split_metadata,) = lines.select(["split", "file", "start"])[:1].to_pylist()
        yield pa.RecordBatch.from_pylist(
            [
                split_metadata
                | {
                    "is_utf8": is_utf8,
                    "ends_inside": quote_states,
                    "records": record_counts,
                }
            ]
        )


def _resolve_split_offsets(splits: Sequence[Row]) -> np.ndarray:
    """Scan the summaries in order to resolve each split's initial quote state and record offsets.

    The result has one column per split, sorted by the split ID in its first row.
    """
    split_offsets = []
    row_offset = 0
    sorted_splits = sorted(splits, key=lambda split: (unquote(split.file), split.start))
    for file_no, (file, group) in enumerate(
        groupby(sorted_splits, key=lambda split: split.file)
    ):
        file_splits = list(group)
        is_utf8 = all(split.is_utf8 for split in file_splits)
        in_quotes, record_count = 0, 0
        for split in file_splits:
            split_offsets.append(
                (split["split"], file_no, in_quotes, record_count, row_offset, is_utf8)
            )
            in_quotes, record_count = (
                split.ends_inside[in_quotes],
                record_count + split.records[in_quotes],
            )
        if in_quotes:
            raise DatasetError(f"{unquote(file)}: {csv.UNCLOSED_QUOTE}")
        row_offset += max(record_count - 1, 0)
    return np.array(sorted(split_offsets), np.int64).T.copy()


def _build_record_fragments(
    placement: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate lines into one fragment per record within each batch of a split."""
    for split_id, split_batches in _group_by_split(batches):
        split_index = np.searchsorted(placement.value[0], split_id)
        found_id, file_no, in_quotes, record_offset, row_offset, is_utf8 = (
            placement.value.take(split_index, 1, mode="clip")
        )
        if found_id != split_id:
            raise RuntimeError(
                "The files were split differently in two passes; did they or the cluster change?"
            )
        line_offset = 0
        for lines in split_batches:
            ends_in_quotes, ends_record = _track_quote_state(lines, in_quotes)
            line_indices = np.flatnonzero(ends_record | (ends_in_quotes > 0))
            line_record_numbers = record_offset + np.cumsum(ends_record) - ends_record
            record_numbers, record_starts = np.unique(
                line_record_numbers[line_indices], return_index=True
            )
            offsets = np.append(record_starts, len(line_indices)).astype(np.int32)
            raw_fragments = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines["line"].take(line_indices)),
                b"\n",
            )
            texts = (
                raw_fragments
                if is_utf8
                else pa.array(
                    [raw.decode("latin-1") for raw in raw_fragments.to_pylist()]
                )
            )
            yield pa.record_batch(
                {
                    ROW: row_offset + record_numbers,
                    "is_header": record_numbers == 0,
                    "file_no": np.full(len(record_numbers), file_no),
                    "start": lines["start"].take(line_indices[record_starts]).to_numpy()
                    + line_offset,
                    "is_whole": ends_record[line_indices[offsets[1:] - 1]]
                    & ((record_numbers > record_offset) | (not in_quotes)),
                    "text": texts.cast(pa.string()),
                }
            )
            in_quotes = ends_in_quotes[-1]
            record_offset = record_offset + ends_record.sum()
            line_offset += len(lines)
