"""Corpus-wide line deduplication by exact match or small edit distance.

Two lines within ``k`` edits become equal when at most ``k`` characters are deleted from each, so
they are found by joining hashed deletion variants (Bocek, Hunt and Stiller, 2007). Three lossless
optimizations keep that join linear:

- Identical lines are deduplicated first, however many there are.
- Near-duplicate lines share one of ``k + 1`` segments. A line that shares none emits no variants.
- The deletion positions bound the edit distance, so a line is compared only with the earliest line
  for each compatible deletion pattern of a variant, never with all lines that share the variant.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    bool_or,
    btrim,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from foldwright.hashing import GOLDEN_RATIO
from foldwright.llm.arrays import Ragged
from foldwright.llm.hot_keys import join_salted
from foldwright.llm.tables import (
    Store,
    column,
    document_key,
    select_keyed_texts,
    scratch_tables,
    join_lookup,
)
from foldwright.workspace import materialize

_VARIANT_BATCH_SIZE = 2**16


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_untouched: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines and add the removal counts ``n_exact_lines`` and ``n_near_lines``.

    Texts are split on line feeds. Lines are compared without surrounding ASCII whitespace and ordered
    by document id and line number. A line is removed if any earlier line, including one in the same
    document, equals it or is within ``max_edits`` code point insertions, deletions or substitutions.
    A line of ``n`` characters may emit about ``n ** max_edits`` variants.

    Lines of every length are compared. A single edit can completely change a short line, so set
    ``min_untouched`` to require that many unedited characters. Exact duplicates are always removed.

    Blank lines are kept, and null and empty texts are unchanged. Null ids sort last. Different texts
    with the same id are ordered by hash. Duplicate rows count as one document and get identical
    results. The two counts overwrite existing columns of the same name. Empty input gives empty output.
    """
    if min(max_edits, min_untouched) < 0:
        raise ValueError("max_edits and min_untouched must be at least 0")
    with scratch_tables(docs.sparkSession) as store:
        texts = select_keyed_texts(docs, id_column, text_column)
        removals = materialize(
            _find_lines_to_remove(texts, max_edits, min_untouched, store)
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        text = column(text_column).cast("string")
        return {
            text_column: when(removal.isNull(), text).otherwise(
                _remove_lines(text, removal["numbers"])
            ),
            "n_exact_lines": coalesce(
                array_size(removal["numbers"]) - removal["near"], lit(0)
            ),
            "n_near_lines": coalesce(removal["near"], lit(0)),
        }

    return join_lookup(
        docs, document_key(id_column, text_column), removals, build_output_columns
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in linear time for a small bound."""
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def _split_trimmed_lines() -> Column:
    return transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\v\f\r")))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    # Passing the lines through a lambda splits the text once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _find_lines_to_remove(
    texts: DataFrame, max_edits: int, untouched: int, store: Store
) -> DataFrame:
    """Return each affected document's ``key``, the line ``numbers`` to remove and its ``near`` match count."""
    lines = texts.select(
        "key", posexplode(_split_trimmed_lines()).alias("number", "line")
    ).where("line != ''")
    occurrences = store(
        lines.withColumn("length", F.length("line").cast("long")).selectExpr(
            "struct(key.rank, key.version, number) AS place",
            "xxhash64(line) AS digest",
            "xxhash64(length, line) AS checksum",
            f"IF(length >= {untouched}, array({', '.join(_segment_keys(max_edits))}), NULL) AS segments",
        )
    )
    distinct_lines = occurrences.groupBy("digest", "checksum").agg(
        F.min("place").alias("first"),
        count("*").alias("count"),
        first("segments").alias("segments"),
    )
    distinct_lines = store(
        distinct_lines.withColumn("line_id", monotonically_increasing_id())
    )

    candidates = store(_find_candidate_lines(distinct_lines, texts, store))
    near_duplicates = _find_near_duplicate_lines(
        candidates, max_edits, untouched, store
    ).withColumn("near", lit(True))
    duplicates = distinct_lines.join(near_duplicates, "line_id", "left").where(
        "near OR count > 1"
    )
    duplicate_lookup = duplicates.select("digest", "checksum", "first", "near")
    matched = join_salted(
        occurrences, duplicate_lookup, ["digest", "checksum"], "place"
    )
    by_document = matched.where("near OR place != first").groupBy(
        struct("place.rank", "place.version").alias("key")
    )
    return by_document.agg(
        collect_set("place.number").alias("numbers"),
        expr("size(collect_set(IF(place = first, place.number, NULL))) AS near"),
    )


def _segment_keys(max_edits: int) -> Iterator[str]:
    """Yield SQL for blocking keys. Lines within ``max_edits`` share at least one (Li et al., 2011).

    The longer line is split into ``max_edits + 1`` segments. Some segment ``i`` is unedited and has
    at most ``i`` edits before it and the rest after it, which limits how far it has shifted.
    """
    n_segments = max_edits + 1
    for length_diff in range(n_segments):
        longer_length = f"(length + {length_diff})"
        for index in range(n_segments):
            start = f"({longer_length} * {index} DIV {n_segments})"
            end = f"({longer_length} * {index + 1} DIV {n_segments})"
            edits_after = max_edits - index
            for shift in range(
                max(-index, -length_diff - edits_after),
                min(index, edits_after - length_diff) + 1,
            ):
                yield f"xxhash64({longer_length}, {index}, substring(line, int({start} + {shift + 1}), int({end} - {start})))"


def _find_candidate_lines(
    distinct_lines: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Return ``line_id, first, line`` for the distinct lines that share a segment with another."""
    segments = distinct_lines.select("line_id", explode("segments").alias("segment"))
    shared_segments = store(
        segments.groupBy("segment").count().where("count > 1").select("segment")
    )
    candidates = distinct_lines.join(
        join_salted(segments, shared_segments, ["segment"], "line_id", "left_semi"),
        "line_id",
        "left_semi",
    )
    by_document = candidates.groupBy(
        struct("first.rank", "first.version").alias("key")
    ).agg(collect_list(struct("line_id", "first")).alias("wanted"))

    def attach_line_text(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda candidate: candidate.withField(
                "line", lines[candidate["first"]["number"]]
            ),
        )

    with_text = texts.join(materialize(by_document), "key").select(
        inline(transform(array(_split_trimmed_lines()), attach_line_text)[0])
    )
    return with_text.dropDuplicates(["line_id"])


def _find_near_duplicate_lines(
    candidates: DataFrame, max_edits: int, untouched: int, store: Store
) -> DataFrame:
    """Return the ``line_id`` of each line within ``max_edits`` of an earlier, different line."""
    schema = "line_id long, variant long, gaps array<int>"
    emit_variants = partial(_emit_variants, max_edits, untouched)
    variants = store(
        candidates.select("line_id", "line").mapInArrow(emit_variants, schema)
    )
    shared_variants = (
        variants.groupBy("variant")
        .agg((F.min("line_id") != F.max("line_id")).alias("shared"))
        .where("shared")
    )
    matched = join_salted(
        variants, store(shared_variants), ["variant"], "line_id", "left_semi"
    )
    pairs = _find_candidate_pairs(
        materialize(matched.join(candidates.select("line_id", "first"), "line_id")),
        max_edits,
    )

    @arrow_udf("boolean")
    def is_near_match(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        return pa.array(
            [
                is_within_edit_distance(*pair, max_edits)
                for pair in zip(lines.to_pylist(), other_lines.to_pylist())
            ]
        )

    lines = candidates.select("line_id", "line")
    # Salt the join to handle skew: all near-duplicates of a boilerplate line reference the same earliest line.
    with_earlier = join_salted(
        materialize(pairs), lines.toDF("other_id", "other"), ["other_id"], "line_id"
    )
    line_pairs = with_earlier.join(lines, "line_id")
    return (
        line_pairs.groupBy("line_id")
        .agg(bool_or(is_near_match("line", "other")).alias("ok"))
        .where("ok")
        .select("line_id")
    )


def _find_candidate_pairs(variants: DataFrame, max_edits: int) -> DataFrame:
    """Return ``line_id, other_id``, pairing each line with its earliest variant matches within ``max_edits``.

    A gap (deletion position) shared by both lines counts as one substitution, and any other gap as
    a separate edit. Each subset of a line's gaps is therefore treated as substitutions and joined
    to a line with the same subset whose remaining gaps fit the edit budget.
    """
    subsets_sql = "transform(sequence(0, shiftleft(1, size(gaps)) - 1), m -> filter(gaps, (g, i) -> getbit(m, i) = 1))"
    gap_subsets = variants.selectExpr("*", f"explode({subsets_sql}) AS substituted")
    earliest_lines = gap_subsets.groupBy(
        "variant", "substituted", expr("size(gaps) - size(substituted) AS further")
    ).agg(F.min(struct("first", "line_id")).alias("earliest"))
    probes = gap_subsets.selectExpr(
        "*", f"explode(sequence(0, {max_edits} - size(gaps))) AS further"
    )
    matches = join_salted(
        probes,
        materialize(earliest_lines),
        ["variant", "substituted", "further"],
        "line_id",
    )
    return (
        matches.where("earliest.first < first")
        .selectExpr("line_id", "earliest.line_id AS other_id")
        .distinct()
    )


def _emit_variants(
    max_edits: int, untouched: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for line_id, line in zip(
            batch["line_id"].to_pylist(), batch["line"].to_pylist()
        ):
            for hashes, gaps in _hash_deletion_variants(
                line, min(max_edits, len(line) - untouched)
            ):
                gaps = Ragged(
                    gaps.ravel().astype(np.int32),
                    np.arange(len(gaps) + 1) * gaps.shape[1],
                )
                columns = [
                    np.full(len(hashes), line_id),
                    hashes.view(np.int64),
                    gaps.to_lists(),
                ]
                buffer.append(pa.record_batch(columns, ["line_id", "variant", "gaps"]))
                n_buffered += len(hashes)
                if n_buffered >= _VARIANT_BATCH_SIZE:
                    yield pa.concat_batches(buffer)
                    buffer, n_buffered = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _hash_deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and gap positions of all variants with up to ``max_edits`` characters deleted.

    The hash is polynomial, so it is computed from prefix sums without building the variant strings.
    """
    codes = np.frombuffer(line.encode("utf-32-le"), "<u4") + np.uint64(1)
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * np.full(len(codes), GOLDEN_RATIO).cumprod(), out=prefix_sums[1:])
    for deletions in _iter_deletion_positions(len(codes), max_edits):
        n_deleted = deletions.shape[1]
        starts = np.column_stack([np.zeros(len(deletions), np.int64), deletions + 1])
        ends = np.column_stack([deletions, np.full(len(deletions), len(codes))])
        inverse_powers = np.array(
            [pow(int(GOLDEN_RATIO), -shift, 2**64) for shift in range(n_deleted + 1)],
            np.uint64,
        )
        yield (
            prefix_sums[ends] - prefix_sums[starts]
        ) @ inverse_powers, deletions - np.arange(n_deleted)


def _iter_deletion_positions(length: int, max_edits: int) -> Iterator[np.ndarray]:
    """Yield matrices with one combination of deletion positions per row, in ascending order."""
    yield np.zeros((1, 0), np.int64)
    if max_edits:
        yield np.arange(length)[:, None]
    for n_deleted in range(2, max_edits + 1):
        yield from map(
            np.array,
            batched(combinations(range(length), n_deleted), _VARIANT_BATCH_SIZE),
        )
