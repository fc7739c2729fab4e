import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foldwright.hashing import mix
from foldwright.llm import jobs, jobs_sql, near_duplicates
from foldwright.llm.arrays import Ragged
from foldwright.llm.components import connected_components
from foldwright.llm.hyperminhash import (
    band_width,
    densify,
    estimate_jaccard,
    expected_collisions,
    compute_sketches,
)
from foldwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from foldwright.llm.rare_shingles import assign_rare_shingle_buckets
from foldwright.llm.words import build_shingle_sets
from foldwright.operators.frames import create_local_table
from foldwright.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    least_reachable,
    random_text,
    shingles,
    with_words_replaced,
)
from tests.support import assert_matches_sql, assert_same_rows


def sketches_of_ranges(starts: np.ndarray, size: int) -> np.ndarray:
    hashes = mix((starts[:, None] + np.arange(size)).ravel())
    return compute_sketches(
        Ragged(hashes, np.arange(len(starts) + 1) * size).distinct()[0]
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hashed_shingle_sets_preserve_intersection_sizes(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b\tc a B",
        "a b c",
        "b a",
        "É é",
        "abcdefgh abcdefghi abcdefgh\0",
    ]
    hash_sets = [
        set(row.tolist()) for row in build_shingle_sets(pa.array(texts), width).rows()
    ]
    for text, hashes in zip(texts, hash_sets):
        assert [len(hashes & other) for other in hash_sets] == [
            len(shingles(text, width) & shingles(t, width)) for t in texts
        ]


def test_register_encodes_leading_zeros_and_mantissa_bits():
    min_hash = 3 << 56 | 0b1_1010101010 << 40
    registers = compute_sketches(
        Ragged(np.array([min_hash, min_hash + 2**54], np.uint64), np.array([0, 2]))
    )
    assert np.flatnonzero(registers[0]).tolist() == [3]
    assert divmod(registers[0, 3], 1024) == (5 + 1, 0b1010101010)
    assert set(densify(registers)[0]) == {registers[0, 3]}


@pytest.mark.parametrize(("size", "shift"), [(45, 5), (900, 100), (3000, 1000)])
def test_jaccard_estimates_are_unbiased(size, shift):
    starts = np.arange(200) * 10_000
    sizes = np.full(200, size)
    shifted = sketches_of_ranges(starts + shift, size)
    estimates = estimate_jaccard(
        sketches_of_ranges(starts, size), shifted, sizes, sizes
    )
    assert estimates.mean() == pytest.approx((size - shift) / (size + shift), abs=0.006)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = sketches_of_ranges(np.arange(400) * 10_000, 2000)
    collisions = (registers[:200, None] == registers[200:]) & (registers[200:] > 0)
    assert collisions.sum(axis=2).mean() == pytest.approx(
        expected_collisions(np.array(2000), np.array(2000)), rel=0.1
    )
    assert band_width(0.8) == 6


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(shingle_words=2, tile_places=3)],
    ids=["whole", "cut"],
)
def test_groups_match_brute_force(spark, likeness):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        random_text(1, 30_000),
        with_words_replaced(random_text(1, 30_000), 300, 1),
    ]
    texts += [with_words_replaced(random_text(2, 200), i % 19, i) for i in range(120)]
    texts += [
        " ".join(random_text(3, 400).split()[step * 9 :][:100]) for step in range(25)
    ]
    texts += [
        random_text(4, 60) + " " + random_text(100 + seed, 20) for seed in range(30)
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 10**12), len(texts)), texts))
    shingle_sets = {
        doc_id: shingles(text, likeness.shingle_words) for doc_id, text in rows
    }
    pairs = combinations(shingle_sets, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
        > 0
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in least_reachable(shingle_sets, edges).items()
    ]
    assert_same_rows(
        mark_near_duplicates(make_documents(spark, rows), likeness).collect(), expected
    )


@pytest.mark.parametrize("percent", [50, 80])
def test_every_similar_pair_shares_rare_shingle_bucket(spark, percent):
    texts = [random_text(seed, seed % 23, vocabulary=14) for seed in range(400)]
    df = create_local_table(spark, enumerate(texts), "node long, text string")
    buckets = defaultdict(set)
    for node, bucket in assign_rare_shingle_buckets(
        df, 1, percent, materialize
    ).collect():
        buckets[node].add(bucket)
    pairs = combinations(enumerate(shingles(text, 1) for text in texts), 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 100 * len(set_a & set_b) >= percent * len(set_a | set_b) > 0
    ]
    assert len(edges) > 500
    assert all(buckets[a] & buckets[b] for a, b in edges)


def test_rebucketing_templated_texts_reduces_cost_and_preserves_edges(
    spark, monkeypatch
):
    texts = [
        f"{random_text(5, 85)} {random_text(1000 + seed, 15)}" for seed in range(600)
    ]
    texts += [
        f"{text.rsplit(' ', 11)[0]} {random_text(2000 + seed, 11)}"
        for seed, text in enumerate(texts[:60])
    ]
    costs, estimate_cost = [], near_duplicates._work
    monkeypatch.setattr(
        near_duplicates,
        "_work",
        lambda layouts: costs.append(estimate_cost(layouts)) or costs[-1],
    )
    marked_df = mark_near_duplicates(
        make_documents(spark, enumerate(texts)),
        SimilarityConfig(shingle_words=2, tile_places=4),
    )

    pairs = combinations(enumerate(shingles(text, 2) for text in texts), 2)
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    ]
    assert len(edges) == 60
    assert dict(
        marked_df.select("doc_id", "component_id").collect()
    ) == least_reachable(range(len(texts)), edges)
    banded_cost, rebucketed_cost = costs
    assert rebucketed_cost < len(texts) < banded_cost / 100


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    at_threshold, below_threshold = "a b c d", "p q r"
    rows = [
        (7, "same"),
        (7, "same"),
        (None, "same"),
        (7, "other"),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    rows += [
        (1, at_threshold),
        (2, at_threshold + " e"),
        (3, below_threshold),
        (4, below_threshold + " s"),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(shingle_words=1))
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        set(rows) - {(None, "same"), (2, at_threshold + " e")},
    )


def test_empty_input_returns_no_groups(spark):
    assert mark_near_duplicates(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("task_edges", [0, 30])
def test_connected_components_of_chain_star_and_isolated_pair(spark, task_edges):
    edges = (
        [(n, n + 1) for n in range(24)]
        + [(100, n) for n in range(101, 160)]
        + [(200, 201), (201, 200)]
    )
    edges_df = create_local_table(
        spark, [*edges, (300, 300), (None, 5)], "a long, b long"
    )
    actual = dict(connected_components(edges_df, task_edges).collect())
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    assert {
        node: expected[component_id] for node, component_id in actual.items()
    } == expected
    assert len(set(actual.values())) == 3


def test_job_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        jobs.find_near_duplicate_groups(spark, tiny_dir),
        jobs_sql.NEAR_DUPLICATE_GROUPS,
        tiny_dir,
    )
