"""Group misspelt words under a more frequent word at edit distance one.

Candidate pairs come from joining each word's pivots to the prefix grams of other words. A shared gram is
unchanged by the edit, so the edit lies on one side of it and the gram keeps its offset from the opposite
end. The join key therefore covers the gram, that offset and the characters on the unedited side. Oversized
buckets are split by repeatedly halving the span that may contain the edit, which causes no false negatives.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from foldwright.llm.hot_keys import join_salted
from foldwright.llm.pivotal_grams import (
    GRAM_CLASSES,
    GRAM_LENGTH,
    MIN_WORD_LENGTH,
    GramOrder,
    gram_classes,
)
from foldwright.llm.tables import (
    Store,
    column,
    scratch_tables,
    text_or_empty,
    write_table,
)
from foldwright.llm.tasks import (
    broadcast_with_worker_cache,
    rebatch_by_size,
    add_computed_columns,
)
from foldwright.workspace import new_checkpoint_path

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
BUCKET_WORDS = 32

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Spark's levenshtein takes quadratic time, so longer words are compared by binary search for their common prefix.
_MAX_LEVENSHTEIN_LENGTH = 40
_PREFIXES_SCHEMA = (
    "grams array<struct<position int, is_pivot boolean>>, prefix_end long"
)


def extract_words(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id, word`` for every run of Latin-1 letters in the full text, lowercasing only A to Z."""
    tokens = explode(
        regexp_extract_all(text_or_empty(text_column), lit(WORD_PATTERN), 0)
    )
    is_ascii = octet_length("run") == length("run")
    word = when(is_ascii, lower("run")).otherwise(
        translate("run", _UPPER_CASE, _UPPER_CASE.lower())
    )
    return docs.select(column(id_column).alias("doc_id"), tokens.alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    word_column: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    min_count_ratio: float = 2,
    bucket_words: int = BUCKET_WORDS,
    output: str | None = None,
) -> DataFrame:
    """Map each distinct word that meets ``min_length`` and ``min_count`` to its canonical spelling.

    The result has one row per word and is written to ``output`` or to the shared checkpoint directory.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. ``n`` is
    a word's row count, including duplicates, and ``n_near`` is its neighbour count. ``form`` is its most
    frequent neighbour, with ties going to the lowest in code-point order, and ``form_n`` is that
    neighbour's count. Both are null unless ``form_n`` is at least ``min_count_ratio`` times ``n``.
    ``root`` is the word reached by following ``form`` links transitively.

    Null and empty words are dropped as too short, long words are compared without truncation, and other
    columns are dropped. Empty input gives empty output. ``bucket_words`` affects only the execution plan.
    """
    if min_length < MIN_WORD_LENGTH or min_count_ratio <= 1:
        raise ValueError(
            f"Words need {MIN_WORD_LENGTH} letters for two pivots, and forms must be commoner than words"
        )
    spark = occurrences.sparkSession
    tokens = occurrences.select(text_or_empty(word_column).alias("word")).where(
        length("word") >= min_length
    )
    with scratch_tables(spark) as store:
        words = store(
            tokens.groupBy("word")
            .agg(count("*").alias("n"))
            .where(col("n") >= min_count)
        )
        directed_pairs = _find_near_pairs(words, bucket_words, store).selectExpr(
            "inline(array(struct(one.word, other), struct(other.word, one AS other)))"
        )
        top_neighbour = F.min(struct((-col("other.n")).alias("rarity"), "other.word"))
        neighbours = directed_pairs.groupBy("word").agg(
            count("*").alias("n_near"), top_neighbour.alias("best")
        )
        best_form = when(-col("best.rarity") >= min_count_ratio * col("n"), col("best"))
        forms = words.join(neighbours, "word", "left").select(
            "word",
            best_form["word"].alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            (-best_form["rarity"]).alias("form_n"),
        )
        forms = store(forms)
        resolved = forms.join(_resolve_roots(forms, store), "word", "left").withColumn(
            "root", coalesce("root", "word")
        )
        result = resolved.select("word", "form", "root", "n", "n_near", "form_n")
        return write_table(
            result, output or new_checkpoint_path(spark, "spelling-variants")
        )


def _find_near_pairs(words: DataFrame, bucket_words: int, store: Store) -> DataFrame:
    """Return the distinct pairs at edit distance one, as ``(word, n)`` structs named ``one`` and ``other``."""
    entries = _build_index_entries(_add_prefixes(words))
    pair_dfs = []
    while True:
        entries = store(entries.withColumn("bucket", _bucket_key()))
        needs_split = (count("*") > bucket_words) & (
            F.max(col("high") - col("low")) > 1
        )
        has_candidates = (
            (count("*") > 1)
            & bool_or("is_pivot")
            & bool_or(length("word") == col("frame"))
        )
        buckets = entries.groupBy("bucket").agg(
            needs_split.alias("is_crowded"), has_candidates.alias("is_shared")
        )
        candidates = store(
            join_salted(
                entries,
                buckets.where("is_shared").drop("is_shared"),
                ["bucket"],
                "word",
            )
        )
        pair_dfs.append(_verify_pairs(candidates.where("NOT is_crowded")))
        oversized = candidates.where("is_crowded").drop("is_crowded")
        if oversized.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()
        entries = _explode_spans(
            oversized, ("low", "(low + high) DIV 2"), ("(low + high) DIV 2", "high")
        )


def _add_prefixes(words: DataFrame) -> DataFrame:
    get_gram_order = broadcast_with_worker_cache(
        words.sparkSession, _count_grams(words), GramOrder
    )

    def compute_prefixes(texts: pa.Array) -> list[pa.Array]:
        (positions, offsets), is_pivot, ends = get_gram_order().prefixes(texts)
        grams = pa.StructArray.from_arrays(
            [positions.astype(np.int32), is_pivot], ["position", "is_pivot"]
        )
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), grams),
            pa.array(ends),
        ]

    return add_computed_columns(words, "word", compute_prefixes, _PREFIXES_SCHEMA)


def _count_grams(words: DataFrame) -> np.ndarray:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                list(np.unique(gram_classes(batch["word"]).values, return_counts=True)),
                ["gram", "n"],
            )

    counts = (
        words.select("word")
        .mapInArrow(count_per_batch, "gram long, n long")
        .groupBy("gram")
        .sum("n")
        .toArrow()
    )
    return np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), GRAM_CLASSES)


def _build_index_entries(words: DataFrame) -> DataFrame:
    """Return one row per prefix gram, ``frame`` (length of a pair's longer word) and possible side of the edit."""
    grams = words.selectExpr("word", "n", "prefix_end", "inline(grams)")
    entries = grams.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS frame"
    )
    return _explode_spans(
        entries,
        ("0", "position + frame - length(word)"),
        (f"position + {GRAM_LENGTH}", "frame"),
    )


def _explode_spans(entries: DataFrame, *spans: tuple[str, str]) -> DataFrame:
    """Return one row per non-empty span ``[low, high)`` of possible edit positions in the longer word."""
    span_structs = ", ".join(
        f"struct(int({low}) AS low, int({high}) AS high)" for low, high in spans
    )
    exploded = entries.selectExpr(
        "word", "n", "prefix_end", "is_pivot", "frame", f"inline(array({span_structs}))"
    )
    return exploded.where("low < high")


def _bucket_key() -> Column:
    return expr(
        "xxhash64(frame, low, high, left(word, low), right(word, frame - high))"
    )


def _verify_pairs(entries: DataFrame) -> DataFrame:
    pivots = entries.where("is_pivot").selectExpr(
        "bucket", "prefix_end AS earlier_end", "struct(word, n) AS one"
    )
    prefixes = entries.selectExpr("bucket", "prefix_end", "struct(word, n) AS other")
    candidates = pivots.join(prefixes, "bucket").where(
        "earlier_end <= prefix_end AND one.word != other.word"
    )
    matches = candidates.where(_within_one_edit("one.word", "other.word"))
    return matches.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )


def _within_one_edit(col_a: str, col_b: str) -> str:
    max_len = f"greatest(length({col_a}), length({col_b}))"
    probe_len = "same + shiftleft(1, bit)"
    search_step = f"(same, bit) -> if(left({col_a}, {probe_len}) = left({col_b}, {probe_len}), {probe_len}, same)"
    tail_len = f"{max_len} - 1 - aggregate(sequence(int(log2({max_len})), 0), 0, {search_step})"
    tails_match = f"abs(length({col_a}) - length({col_b})) <= 1 AND right({col_a}, {tail_len}) = right({col_b}, {tail_len})"
    return f"if({max_len} <= {_MAX_LEVENSHTEIN_LENGTH}, levenshtein({col_a}, {col_b}) = 1, {tails_match})"


def _resolve_roots(forms: DataFrame, store: Store) -> DataFrame:
    """Return ``word, root`` for words with a ``form``, using pointer jumping.

    Few iterations are needed: each doubles the jump length, and chains are short because counts grow along them.
    """
    pointers = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        updated = join_salted(
            pointers, pointers.toDF("root", "further"), ["root"], "word", "left"
        )
        updated = store(
            updated.selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
        pointers = updated.drop("moved")
        if updated.where("moved").isEmpty():
            return pointers
