import math

import numpy as np
import pytest

from foldwright.llm import jobs
from foldwright.llm.clustering import fit_codebooks, find_nearest_cells
from foldwright.llm.embedding_duplicates import (
    GraphIndex,
    mark_near_duplicate_vectors,
    recall_lower_bound,
)
from foldwright.llm.proximity_graph import (
    build_graph,
    adjacency_to_matrix,
    greedy_search,
    medoid,
    robust_prune,
)
from foldwright.operators.frames import create_local_table
from tests.llm.support import least_reachable, with_clashing_columns
from tests.support import assert_same_rows


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def mark_duplicates(spark, rows, **options) -> list:
    df = with_clashing_columns(
        create_local_table(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )
    return mark_near_duplicate_vectors(df, label_column="label", **options).collect()


def make_vectors_with_duplicates() -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled random vectors with pairs on both sides of the threshold, a large dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base = normalize(rng.normal(size=(900, 32)))
    sources = np.concatenate([base[:400], np.repeat(base[400:401], 500, axis=0)])
    noise = np.concatenate(
        [rng.uniform(0.05, 0.25, 400), rng.uniform(0.05, 0.16, 500)]
    )[:, None]
    vectors = np.concatenate(
        [
            base,
            3 * (sources + noise * normalize(rng.normal(size=sources.shape))),
            base[:50],
        ]
    )
    return vectors, (rng.random(len(vectors)) < 0.1).astype(int)


def test_pruning_keeps_one_neighbour_in_each_direction():
    angles = np.array([0, 0.1, 0.2, -0.25, 0.3])
    similarities = np.cos(angles[:, None] - angles)
    assert robust_prune(similarities, np.array([[1, 2, 3, 4]]), 3).tolist() == [
        [1, 3, -1]
    ]


def test_greedy_search_from_medoid_finds_nearest_neighbours():
    rng = np.random.default_rng(1)
    vectors = normalize(rng.normal(size=(1500, 64))).astype(np.float32)
    queries = normalize(
        vectors + 0.2 * normalize(rng.normal(size=vectors.shape))
    ).astype(np.float32)
    index = GraphIndex()
    edges = adjacency_to_matrix(build_graph(vectors, index.degree))
    beams = greedy_search(queries, vectors, edges, medoid(vectors), index.beam_width)
    assert (beams[:, 0] == np.arange(1500)).mean() >= 0.9


def test_similar_vectors_share_cell_in_two_level_codebook():
    rng = np.random.default_rng(2)
    vectors = normalize(rng.normal(size=(4000, 32)))
    codebooks = fit_codebooks(vectors, 900)
    cells = find_nearest_cells(vectors, codebooks, 3)
    perturbed_cells = find_nearest_cells(
        normalize(vectors + 0.15 * normalize(rng.normal(size=vectors.shape))),
        codebooks,
        3,
    )
    assert len(codebooks) == 2 and len(np.unique(cells)) > 700
    assert (cells[:, :, None] == perturbed_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() >= 0.95


@pytest.mark.parametrize(
    "index",
    [GraphIndex(shard_size=1000), GraphIndex(shard_size=60)],
    ids=["one shard", "many"],
)
def test_links_have_high_recall_and_no_false_positives(spark, index):
    vectors, labels = make_vectors_with_duplicates()
    adjacency = (
        (normalize(vectors) @ normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    expected_components = least_reachable(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )
    rows = sorted(
        mark_duplicates(
            spark,
            zip(range(len(labels)), vectors.tolist(), labels.tolist()),
            index=index,
        )
    )

    actual_counts = np.array([row.n_links for row in rows])
    expected_counts = adjacency.sum(axis=1)
    recall = (
        actual_counts[expected_counts > 0] / expected_counts[expected_counts > 0]
    ).mean()
    assert (actual_counts <= expected_counts).all() and actual_counts.sum() % 2 == 0
    assert recall >= (1 if index.shard_size == 1000 else 0.97)
    assert rows[0].audited_recall == pytest.approx(recall, abs=0.01)
    assert all(
        expected_components[row.component_id] == expected_components[row.vec_id]
        for row in rows
    )
    assert (
        np.mean([row.component_id == expected_components[row.vec_id] for row in rows])
        >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0, 0.0], 1),
        (33, [1.0, 2.0], 2),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (2, [1e300, 2e300], 1),
        (1, [1e-300, 2e-300], 1),
        (1, [1e-300, 2e-300], 1),
        (None, [1.0, 2.01], 1),
    ]
    expected += [
        (2, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
    ]
    assert_same_rows([row[:4] for row in mark_duplicates(spark, rows)], expected)


def test_empty_input_returns_no_groups(spark):
    assert mark_duplicates(spark, []) == []


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # Use two adjacent float32 values whose cosine similarities to (1, 0) fall on opposite sides of the threshold.
    boundary = math.tan(math.acos(0.98))
    nearest = np.float32(boundary)
    inside, outside = sorted(
        [nearest, np.nextafter(nearest, np.float32(float(nearest) < boundary))]
    )
    rows = [
        (1, [1, 0], 0),
        (2, [1, float(inside)], 0),
        (3, [1, 0], 1),
        (4, [1, float(outside)], 1),
    ]
    df = create_local_table(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    actual = mark_near_duplicate_vectors(df, label_column="label").collect()
    assert {row.vec_id: row.component_id for row in actual} == {1: 1, 2: 1, 3: 3, 4: 4}


def make_vectors_with_pairs(n_vectors: int, n_pairs: int) -> list[tuple]:
    """Generate random vectors with one label, adding a neighbour at cosine 0.981 for each of the first ``n_pairs``."""
    rng = np.random.default_rng(3)
    base = normalize(rng.normal(size=(n_vectors, 64)))
    directions = rng.normal(size=(n_pairs, 64))
    directions = normalize(
        directions
        - (directions * base[:n_pairs]).sum(axis=1, keepdims=True) * base[:n_pairs]
    )
    vectors = np.concatenate(
        [base, 0.981 * base[:n_pairs] + math.sqrt(1 - 0.981**2) * directions]
    )
    return [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]


def test_small_audit_of_sparse_links_excludes_synthetic_neighbours_from_output(spark):
    rows = mark_duplicates(
        spark, make_vectors_with_pairs(600, 1), index=GraphIndex(audit_size=32)
    )
    assert {row.audited_recall for row in rows} == {1.0}
    assert sorted(row[:4] for row in rows if row.n_links or not row.kept) == [
        (0, 1, 0, True),
        (600, 1, 0, False),
    ]
    assert len(rows) == 601


def test_low_recall_index_falls_back_to_exact_search(spark):
    vectors, labels = make_vectors_with_duplicates()
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    low_recall_index = GraphIndex(
        shard_size=60, overlap=0, degree=1, beam_width=1, min_recall=1, attempts=1
    )
    rows = sorted(
        mark_duplicates(
            spark,
            zip(range(len(labels)), vectors.tolist(), labels.tolist()),
            index=low_recall_index,
        )
    )
    assert [row.n_links for row in rows] == (adjacency.sum(axis=1) - 1).tolist()


def test_job_groups_within_labels(spark, tmp_path):
    rows = [(1, [1.0, 0.1], 7), (2, [2.0, 0.3], 7), (3, [1.0, 0.1], 8)]
    df = create_local_table(
        spark, rows, "vec_id long, embedding array<float>, label int"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = jobs.find_embedding_groups(spark, str(tmp_path)).collect()
    assert sorted(row[:4] for row in actual) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_finds_isolated_pairs_across_many_cells_without_rebuild(spark):
    index = GraphIndex(shard_size=30, sample_size=500, min_recall=0)
    rows = mark_duplicates(spark, make_vectors_with_pairs(3000, 600), index=index)
    assert sum(not row.kept for row in rows) >= 0.99 * 600


def test_recall_lower_bound_is_loose_for_small_samples():
    assert (
        recall_lower_bound(1, 10)
        < recall_lower_bound(0.96, 400)
        < 0.95
        < recall_lower_bound(0.99, 400)
        < 0.99
    )
