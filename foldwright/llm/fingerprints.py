"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The lexicon contains the terms that are neither common nor rare in the corpus. A signature is a hash
of a text's sorted distinct lexicon terms, so it ignores word order, repetition, stop words and
typos. A fingerprint is that signature followed by 64 more, computed over random subsets ranging from
1/8 to about 1/1000 of the lexicon. An edit changes only the signatures whose subset contains an edited
term: large subsets distinguish near-duplicates, while small ones still match when half a text is shared.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    struct,
    transform,
    when,
    zip_with,
)

from foldwright.hashing import mix
from foldwright.llm.arrays import (
    Ragged,
    isin_sorted,
    matrix_to_binary,
    lengths_to_offsets,
    portions,
    concat_ranges,
)
from foldwright.llm.tables import (
    text_or_empty,
    unused_column_name,
    join_lookup,
    write_table,
)
from foldwright.llm.tasks import (
    TARGET_BATCH_BYTES,
    broadcast_with_worker_cache,
    row_weights,
    rebatch_by_size,
    add_computed_columns,
)
from foldwright.llm.words import split_terms
from foldwright.workspace import new_checkpoint_path

MAX_BROADCAST_TERMS = 4_000_000
SIGNATURE_DIGITS = 8

_LEVELS = 8
_SUBSETS_PER_LEVEL = 8
_TERM_BUFFER_SIZE = 2_000_000


@dataclass(frozen=True)
class IdfBand:
    """Bounds on IDF, ``ln(documents / documents with the term)``. Defaults keep terms in 0.01% to 10% of documents.

    A term must also occur in at least ``min_documents`` documents, which filters out typos in a small corpus.
    """

    low: float = math.log(10)
    high: float = math.log(10_000)
    min_documents: int = 2


class Lexicon(NamedTuple):
    """A materialized table with the 64-bit hash of each ``term``, and its row count."""

    table: DataFrame
    size: int


def fit_lexicon(
    docs: DataFrame, band: IdfBand = IdfBand(), text_column: str = "text"
) -> Lexicon:
    """Build a lexicon of the terms within the IDF band, counting all rows, including duplicate and empty ones."""
    num_docs = docs.count()
    partial_counts = docs.select(text_or_empty(text_column)).mapInArrow(
        _count_document_frequencies, "term long, documents long"
    )
    frequencies = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents")
    )
    in_band = log(num_docs / col("documents")).between(band.low, band.high)
    selected_terms = frequencies.where(
        in_band & (col("documents") >= band.min_documents)
    ).select("term")
    table = write_table(
        selected_terms, new_checkpoint_path(docs.sparkSession, "lexicon")
    )
    return Lexicon(table, table.count())


def add_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    columns: Mapping[str, str] | None = None,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add hexadecimal fingerprints. ``columns`` maps output names to text columns, by default ``fingerprint: text``.

    Identical texts get identical fingerprints, and null is treated as empty text. If a text has no
    lexicon terms, its first signature hashes all its terms so that such texts do not all collide.
    A lexicon of up to ``broadcast_terms`` terms is broadcast to avoid a shuffle; a larger one is joined,
    with the same result. Existing output columns are overwritten. Empty input produces empty output.
    """
    columns = columns or {"fingerprint": "text"}
    texts = struct(
        *(text_or_empty(source).alias(name) for name, source in columns.items())
    )
    temp_column = unused_column_name(docs)
    if lexicon.size <= broadcast_terms:
        result = docs.withColumn(
            temp_column, _build_broadcast_fingerprinter(lexicon, list(columns))(texts)
        )
    else:
        result = docs.withColumn(temp_column, texts)
        for name in columns:
            result = _fingerprint_with_join(result, temp_column, name, lexicon)
    return result.withColumns(
        {name: lower(F.hex(col(temp_column)[name])) for name in columns}
    ).drop(temp_column)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those empty on both sides. Identical fingerprints score 1."""
    empty = "0" * SIGNATURE_DIGITS
    left, right = (
        regexp_extract_all(side, lit(f".{{{SIGNATURE_DIGITS}}}"), 0)
        for side in (left, right)
    )
    matches = array_compact(
        zip_with(left, right, lambda a, b: when((a != empty) | (b != empty), a == b))
    )
    return transform(
        array(matches), lambda flags: F.size(array_remove(flags, False)) / F.size(flags)
    )[0]


def _build_broadcast_fingerprinter(
    lexicon: Lexicon, names: list[str]
) -> Callable[[Column], Column]:
    hashes = lexicon.table.toArrow()["term"].to_numpy().view(np.uint64)
    get_sorted_hashes = broadcast_with_worker_cache(
        lexicon.table.sparkSession, hashes, np.sort
    )

    @arrow_udf(", ".join(f"`{name}` binary" for name in names))
    def fingerprint_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in portions(
                row_weights(*batch.flatten()), len(names) * TARGET_BATCH_BYTES
            ):
                texts = pa.concat_arrays(batch[start:end].flatten()).dictionary_encode()
                terms = _distinct_terms(texts.dictionary)
                lexicon_terms = terms.where(
                    isin_sorted(terms.values, get_sorted_hashes())
                )
                fingerprints = _compute_fingerprints(
                    lexicon_terms, _hash_sequences(terms)
                ).take(texts.indices)
                fields = [
                    fingerprints.slice(i * (end - start), end - start)
                    for i in range(len(names))
                ]
                yield pa.StructArray.from_arrays(fields, names)

    return fingerprint_texts


def _fingerprint_with_join(
    docs: DataFrame, struct_column: str, name: str, lexicon: Lexicon
) -> DataFrame:
    """Replace the text in field ``name`` of ``struct_column`` with its fingerprint."""

    def extract_terms(texts: pa.Array) -> list:
        terms = _distinct_terms(texts)
        return [
            Ragged(terms.values.view(np.int64), terms.offsets).to_lists(),
            _hash_sequences(terms).view(np.int64),
        ]

    @arrow_udf("binary")
    def fingerprint_terms(lexicon_terms: pa.Array, fallbacks: pa.Array) -> pa.Array:
        values, offsets = Ragged.of_lists(lexicon_terms)
        sorted_terms = Ragged(values.view(np.uint64), offsets).distinct()[0]
        return _compute_fingerprints(sorted_terms, fallbacks.to_numpy().view(np.uint64))

    text = col(struct_column)[name]
    texts = docs.select(md5(text).alias("key"), text.alias("text")).dropDuplicates(
        ["key"]
    )
    with_terms = add_computed_columns(
        texts, "text", extract_terms, "terms array<long>, fallback long"
    )
    terms = with_terms.select(
        "key", "fallback", explode_outer("terms").alias("candidate")
    )
    matched = terms.join(lexicon.table, col("candidate") == col("term"), "left")
    lexicon_terms = matched.groupBy("key", "fallback").agg(
        collect_list("term").alias("kept")
    )
    lookup = lexicon_terms.select(
        "key", fingerprint_terms("kept", "fallback").alias("signatures")
    )
    return join_lookup(
        docs,
        md5(text),
        lookup,
        lambda row: {
            struct_column: col(struct_column).withField(name, row["signatures"])
        },
    )


def _distinct_terms(texts: pa.Array) -> Ragged:
    return split_terms(texts).hashes().distinct()[0]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_terms(chunks: list[np.ndarray]) -> pa.RecordBatch:
        counts = pc.value_counts(
            pa.chunked_array([chunk.view(np.int64) for chunk in chunks], pa.int64())
        )
        return pa.record_batch(counts.flatten(), ["term", "documents"])

    buffer = []
    for batch in rebatch_by_size(batches):
        buffer.append(_distinct_terms(batch[0]).values)
        if sum(map(len, buffer)) >= _TERM_BUFFER_SIZE:
            yield count_terms(buffer)
            buffer = []
    yield count_terms(buffer)


def _hash_sequences(rows: Ragged) -> np.ndarray:
    """Return an order-sensitive hash of each row's values, or 0 for an empty row."""
    positions = concat_ranges(np.zeros(rows.row_count, np.int64), rows.lengths)
    return Ragged(mix(rows.values + positions.astype(np.uint64)), rows.offsets).sums()


def _compute_fingerprints(terms: Ragged, fallbacks: np.ndarray) -> pa.Array:
    """Hash sorted lexicon terms into two 32-bit signatures of the full set, then one per subset (0 if empty)."""
    full_hashes = mix(np.where(terms.lengths > 0, _hash_sequences(terms), fallbacks))
    signatures = [np.column_stack([full_hashes >> np.uint64(32), full_hashes])]
    row_idx = terms.owners()
    for level in range(_LEVELS):
        subsets = (
            mix(terms.values, level + 1) & np.uint64((_SUBSETS_PER_LEVEL << level) - 1)
        ).astype(np.int64)
        sampled = np.flatnonzero(subsets < _SUBSETS_PER_LEVEL)
        groups = row_idx[sampled] * _SUBSETS_PER_LEVEL + subsets[sampled]
        sizes = np.bincount(groups, minlength=terms.row_count * _SUBSETS_PER_LEVEL)
        subset_terms = Ragged(
            terms.values[sampled[np.argsort(groups, kind="stable")]],
            lengths_to_offsets(sizes),
        )
        signatures.append(_hash_sequences(subset_terms).reshape(-1, _SUBSETS_PER_LEVEL))
    return matrix_to_binary(np.hstack(signatures).astype(">u4"))
