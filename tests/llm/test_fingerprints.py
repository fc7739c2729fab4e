import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from foldwright.hashing import mix
from foldwright.llm.fingerprints import (
    IdfBand,
    fit_lexicon,
    fingerprint_similarity,
    add_fingerprints,
)
from foldwright.llm.words import split_terms
from foldwright.operators.frames import create_local_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_words_replaced,
)

TEXTS = [f"the {random_text(seed, 150, 8000)}" for seed in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(make_documents(spark, enumerate(TEXTS)))


def compute_fingerprints(spark, lexicon, texts, **options) -> list[str]:
    rows = add_fingerprints(
        make_documents(spark, enumerate(texts)), lexicon, **options
    ).collect()
    assert all(row.key == "key" for row in rows)
    return [row.fingerprint for row in sorted(rows, key=lambda row: row.doc_id)]


def test_terms_ignore_case_and_punctuation_in_any_script():
    first, second = (
        split_terms(pa.array(["«Été», Привет—x_1 🙂y。", "été привет x 1 y"]))
        .hashes()
        .rows()
    )
    assert len(first) == 5 and first.tolist() == second.tolist()


def test_signatures_hash_sorted_terms_of_each_subset(spark, lexicon):
    def hash_scalar(value, seed=0):
        return int(mix(np.array([value % 2**64], np.uint64), seed)[0])

    def compute_signature(terms):
        return sum(hash_scalar(term + i) for i, term in enumerate(sorted(terms)))

    lexicon_terms = {row.term % 2**64 for row in lexicon.table.collect()}
    for text, actual in zip(TEXTS[:5], compute_fingerprints(spark, lexicon, TEXTS[:5])):
        terms = lexicon_terms.intersection(
            split_terms(pa.array(text.split())).hashes().values.tolist()
        )
        subsets = [
            [t for t in terms if hash_scalar(t, n // 8 + 1) % (8 << n // 8) == n % 8]
            for n in range(64)
        ]
        assert actual == f"{hash_scalar(compute_signature(terms)):016x}" + "".join(
            f"{compute_signature(subset) % 2**32:08x}" for subset in subsets
        )


def test_lexicon_filters_terms_by_exact_idf(spark):
    doc_frequencies = Counter(
        term for text in TEXTS for term in set(re.findall(r"\w+", text))
    )
    expected = [
        term
        for term, count in doc_frequencies.items()
        if 3.5 <= math.log(300 / count) <= 4.5
    ]
    actual = fit_lexicon(make_documents(spark, enumerate(TEXTS)), IdfBand(3.5, 4.5))
    assert 0 < actual.size == len(expected) < len(doc_frequencies)
    assert {row.term % 2**64 for row in actual.table.collect()} == set(
        split_terms(pa.array(expected)).hashes().values
    )


def test_fingerprint_ignores_order_repetition_and_terms_outside_idf_band(
    spark, lexicon
):
    text = TEXTS[0]
    variants = [
        text,
        " ".join(sorted(text.split())),
        f"{text} {text}".upper(),
        text.removeprefix("the ") + " unheard",
    ]
    *variant_fingerprints, unrelated_fingerprint = compute_fingerprints(
        spark, lexicon, [*variants, TEXTS[1]]
    )
    assert (
        len(set(variant_fingerprints)) == 1
        and unrelated_fingerprint != variant_fingerprints[0]
    )


def test_similarity_decreases_with_more_edits(spark, lexicon):
    texts = [
        *(with_words_replaced(TEXTS[0], count, 1) for count in (0, 4, 75)),
        TEXTS[1],
    ]
    fingerprints = compute_fingerprints(spark, lexicon, texts)
    pairs = create_local_table(
        spark,
        [(fingerprints[0], other) for other in fingerprints],
        "a string, b string",
    )
    identical, lightly_edited, half_edited, unrelated = (
        row[0]
        for row in pairs.select(fingerprint_similarity(col("a"), col("b"))).collect()
    )
    assert identical == 1 > lightly_edited > 0.6 > half_edited > unrelated == 0


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(spark, lexicon):
    texts = [*EDGE_CASE_TEXTS, *TEXTS[:20], *TEXTS[:3], " ".join(TEXTS)]
    fingerprints = compute_fingerprints(spark, lexicon, texts)
    assert (
        compute_fingerprints(spark, lexicon, texts, broadcast_terms=0) == fingerprints
    )
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints[2 : len(EDGE_CASE_TEXTS)])) == len(EDGE_CASE_TEXTS) - 2
    )


def test_handles_empty_corpus(spark):
    empty_lexicon = fit_lexicon(make_documents(spark, []))
    assert compute_fingerprints(spark, empty_lexicon, []) == []
    assert (
        len(set(compute_fingerprints(spark, empty_lexicon, ["one", "one", "two"]))) == 2
    )
