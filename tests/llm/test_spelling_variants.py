"""Tests for spelling variant grouping. All words are synthetic test data, and many are intentionally misspelt."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from foldwright.llm.pivotal_grams import choose_pivots
from foldwright.llm.spelling_variants import group_spelling_variants, extract_words
from foldwright.operators.frames import create_local_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


def brute_force(occurrences, min_length=5, min_count=3):
    """Compute the expected groups by looking up every single-character edit of each word in the vocabulary."""
    counts = Counter(word for word in occurrences if len(word or "") >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    letters = {letter for word in counts for letter in word} | {""}
    neighbours = {word: set() for word in counts}
    for word in counts:
        for pos, letter in product(range(len(word)), letters):
            if (
                other := word[:pos] + letter + word[pos + 1 :]
            ) in counts and other != word:
                neighbours[word].add(other)
                neighbours[other].add(word)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            w,
            preferred_forms.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms.get(w)),
        )
        for w, n in counts.items()
    )


def collect_variant_groups(spark, words, **options):
    df = (
        create_local_table(spark, zip(words), "word string")
        .selectExpr("*", "0 AS n", "'x' AS form")
        .repartition(3)
    )
    return sorted(
        group_spelling_variants(with_clashing_columns(df), **options).collect()
    )


@pytest.mark.parametrize(
    ("alphabet", "bucket_words"), [("ab", 1000), ("aaabé🙂", 32), ("abcdeßü", 2)]
)
def test_variant_groups_match_brute_force(spark, alphabet, bucket_words):
    rng = random.Random(alphabet)
    words = ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(3000)]
    for word in words[:1500]:
        pos = rng.randrange(len(word))
        words.append(
            word[:pos] + rng.choice(["", *alphabet]) + word[pos + rng.randint(0, 1) :]
        )
    words = [word for word in words for _ in range(int(rng.paretovariate(1.2)) % 50)]
    expected = brute_force(words, 4, 1)
    assert sum(row[4] for row in expected) > 2000
    assert (
        collect_variant_groups(
            spark, words, min_length=4, min_count=1, bucket_words=bucket_words
        )
        == expected
    )


def test_preferred_forms_require_double_frequency_and_resolve_to_root(spark):
    chain = {"a" * (5 + step): 3 * 2**step for step in range(7)}
    counts = chain | {
        "house": 6,
        "mouse": 6,
        "louse": 3,
        "horse": 4,
        "hose": 90,
        "hoise": 2,
        None: 9,
        "": 9,
    }
    rows = {
        row.word: row[1:]
        for row in collect_variant_groups(spark, Counter(counts).elements())
    }
    assert {rows[word][1] for word in chain} == {"a" * 11}
    assert {word: row for word, row in rows.items() if word not in chain} == {
        "house": (None, "house", 6, 3, None),
        "mouse": (None, "mouse", 6, 2, None),
        "louse": ("house", "house", 3, 2, 6),
        "horse": (None, "horse", 4, 1, None),
    }


def test_long_words_are_compared_without_truncation(spark):
    long_word = "".join(random.Random(0).choices("abé", k=50_000))
    variants = [
        long_word + "x",
        long_word[:-1],
        "y" + long_word[1:],
        long_word[:30_000] + "z" + long_word[30_000:],
        long_word[:9] + "xx" + long_word[11:],
    ]
    form_by_word = {
        row.word: row.form
        for row in collect_variant_groups(
            spark, [long_word, long_word, *variants, "a" * 50_000], min_count=1
        )
    }
    assert [form_by_word[variant] == long_word for variant in variants] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_pivots_are_minimum_weight_disjoint_grams():
    rng = np.random.default_rng(0)
    positions = np.sort([rng.choice(7, 4, replace=False) for _ in range(300)])
    weights = rng.integers(1, 6, positions.shape)
    for row_positions, row_weights, pivot_mask in zip(
        positions, weights, choose_pivots(positions, weights)
    ):
        min_weight = min(
            row_weights[a] + row_weights[b]
            for a, b in combinations(range(4), 2)
            if row_positions[b] - row_positions[a] >= 2
        )
        assert (
            pivot_mask.sum(),
            row_weights[pivot_mask].sum(),
            np.ptp(row_positions[pivot_mask]) >= 2,
        ) == (2, min_weight, True)


def test_extract_words_matches_latin_letters_and_lowercases_only_ascii(spark):
    words = extract_words(
        make_documents(
            spark, [(1, "ÉCOLE, Größe×2 naïve_X Ωmega"), (2, None), (None, "Up")]
        )
    ).collect()
    assert Counter(map(tuple, words)) == Counter(
        [*product([1], "École größe× naïve x mega".split()), (None, "up")]
    )


def test_texts_without_frequent_words_return_no_rows(spark):
    assert (
        group_spelling_variants(
            extract_words(make_documents(spark, enumerate(EDGE_CASE_TEXTS)))
        ).collect()
        == []
    )
    assert collect_variant_groups(spark, []) == []
    with pytest.raises(ValueError, match="two pivots"):
        collect_variant_groups(spark, [], min_length=3)
