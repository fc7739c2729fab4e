import math
from pathlib import Path

import numpy as np
import pytest

from foldwright.hashing import mix
from foldwright.jobs import models
from foldwright.jobs.tables import WIDE_BOOKING
from foldwright.models import forests, random_forest
from foldwright.models.experiment import Experiment
from foldwright.models.levels import Level, Sample, draw_hashes, grow_subtrees
from foldwright.models.preprocessing import Inputs
from foldwright.models.random_forest import RandomForest, SlotOrder
from foldwright.models.vectors import Design
from foldwright.schema import LABEL, SPLIT
from tests.brute_force import one_hot_design, one_hot_terms
from tests.support import collect_ordered, read_rows, table
from tests.test_models import load_bookings

ROWS = 500
INPUTS = Inputs("abc", ["word", "code"])


@pytest.fixture(scope="module")
def planted(spark):
    """Return a synthetic training DataFrame and its experiment.

    Column `a` has low cardinality, `b` spans many orders of magnitude, and `c` has values that differ only in their
    last digits.
    """
    rng = np.random.default_rng(1)
    a = rng.integers(-2, 3, ROWS) * 1.0
    b = rng.normal(size=ROWS) ** 5
    c = rng.integers(0, 2, ROWS) + rng.random(ROWS) / 1e6
    words = rng.integers(0, 3, ROWS)
    codes = rng.zipf(1.5, ROWS) % 9
    labels = (a + np.sign(b) + words + rng.normal(size=ROWS) > 1) * 1.0
    schema = f"a double, b double, c double, word string, code string, {LABEL} double, {SPLIT} string"
    df = table(
        spark,
        schema,
        zip(a, b, c, map(str, words), map(str, codes), labels, ["train"] * ROWS),
    )
    return df, Experiment(INPUTS.gather(df), 2, for_new_rows=True)


def impurity(weights, labels):
    return 2 * (weights @ labels) * (weights @ (1 - labels)) / weights.sum()


def test_node_splits_match_exhaustive_search(planted):
    (df, experiment), learner = planted, RandomForest(
        "trees", 4, max_depth=9, min_leaf_rows=2
    )
    predictor = experiment.predictor(learner)
    nodes = {
        (node.tree_no, node.node_path): node
        for node in predictor.models["trees"].nodes.collect()
    }
    records = [row.asDict() for row in sorted(df.collect())]
    matrix = one_hot_design(records, records, INPUTS)[:, 1:]
    labels = np.array([row[LABEL] for row in records])
    width = matrix.shape[1]
    expected = np.zeros(ROWS)
    used_fallback = []

    def iter_candidate_splits(node_key, weights):
        slot_ranks = SlotOrder.of(node_key, width).turns(
            np.zeros(1, int), np.arange(width)
        )[0]
        nonconstant_slots = [
            slot for slot in np.argsort(slot_ranks) if np.ptp(matrix[weights > 0, slot])
        ]
        sampled_slots = [
            slot for slot in nonconstant_slots if slot_ranks[slot] < math.isqrt(width)
        ]
        used_fallback.append(not sampled_slots)
        for slot in sampled_slots or nonconstant_slots[:1]:
            values = np.unique(matrix[weights > 0, slot])
            for threshold in (values[1:] + values[:-1]) / 2:
                left = weights * (matrix[:, slot] <= threshold)
                right = weights * (matrix[:, slot] > threshold)
                if min(np.count_nonzero(left), np.count_nonzero(right)) >= 2:
                    yield impurity(left, labels) + impurity(
                        right, labels
                    ), slot, threshold

    def check_subtree(tree, path, node_key, in_node):
        node = nodes.pop((tree, path))
        weights = learner.draws(3 * np.arange(ROWS), tree) * in_node
        assert node.sums == [
            in_node.sum(),
            np.count_nonzero(weights),
            weights @ (1 - labels),
            weights @ labels,
        ]
        candidates = (
            list(iter_candidate_splits(node_key, weights))
            if len(path) < 9 and impurity(weights, labels)
            else []
        )
        assert (node.slot is None) == (not candidates)
        if not candidates:
            expected[in_node] += weights @ labels / weights.sum() / 4
            return
        best_splits = [
            (slot, threshold)
            for cost, slot, threshold in candidates
            if cost < min(candidates)[0] + 1e-9
        ]
        assert (node.slot, pytest.approx(node.threshold, abs=1e-11)) in best_splits
        for side, mask in enumerate(
            [
                matrix[:, node.slot] <= node.threshold,
                matrix[:, node.slot] > node.threshold,
            ]
        ):
            check_subtree(
                tree,
                path + "LR"[side],
                draw_hashes(node_key, np.array([side]), 0),
                in_node & mask,
            )

    for tree in range(4):
        check_subtree(
            tree, "", mix(np.array([tree]), learner.seed), np.ones(ROWS, bool)
        )
    assert not nodes
    assert any(used_fallback)
    assert collect_ordered(
        predictor.transform(df, "output"), "output"
    ) == pytest.approx(expected)


def test_batched_training_matches_single_task_training_when_rows_exceed_task_limit(
    spark, monkeypatch, planted
):
    def fit_and_collect_nodes():
        return sorted(
            planted[1]
            .predictor(RandomForest("trees", 5, 4, 2))
            .models["trees"]
            .nodes.collect()
        )

    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    def spy_grow_wave(*args):
        files_before = list_shuffle_files()
        result = original_grow_wave(*args)
        leaked_files.append(list_shuffle_files() - files_before)
        return result

    single_task_nodes = fit_and_collect_nodes()
    leaked_files = []
    original_grow_wave = forests._grow_wave
    monkeypatch.setattr(
        forests, "TASK_CELLS", 6 * 1600 // spark.sparkContext.defaultParallelism // 2
    )
    monkeypatch.setattr(forests, "WAVE_COPIES", 3)
    monkeypatch.setattr(forests, "_grow_wave", spy_grow_wave)
    assert fit_and_collect_nodes() == single_task_nodes
    assert leaked_files == [set(), set()]


def test_training_cost_scales_with_nonzero_entries_not_feature_count():
    rng = np.random.default_rng(0)
    learner = RandomForest("trees", 1, 18, 2)
    width = 10**9
    slots = 1 + rng.integers(0, 60, (3000, 2)) * 10**7 + np.arange(2)
    labels = (slots[:, 0] > 3 * 10**8) * 1.0
    row_ids = np.arange(3000)
    row_stats = learner.addends(labels, row_ids, 0, 2)
    root = Level.of_roots(
        np.arange(1), 0, np.array([[stat.sum() for stat in row_stats]], float)
    )
    sample = Sample(
        Design(np.zeros((3000, 1)), slots, width),
        labels,
        row_stats,
        row_ids,
        np.zeros(3000, int),
    )
    assert grow_subtrees(learner, 2, root, sample).depths.max() == 18


@pytest.mark.parametrize("width", [1, 2, 24, 90])
def test_slots_are_sampled_uniformly_without_replacement(width):
    ranks = SlotOrder.of(mix(np.arange(20_000)), width).turns(
        np.arange(20_000), np.arange(width)
    )
    assert (np.sort(ranks) == np.arange(width)).all()
    assert (ranks < math.isqrt(width)).mean(axis=0) == pytest.approx(
        [math.isqrt(width) / width] * width, rel=0.1
    )


def test_bootstrap_weights_have_unit_mean_and_are_uncorrelated_across_trees():
    first, second = (
        RandomForest("trees", 2).draws(np.arange(100_000), tree) for tree in (0, 1)
    )
    assert (first.mean(), (first > 0).mean()) == pytest.approx(
        (1, 1 - math.exp(-1)), abs=0.01
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01


def test_exported_booking_forest_reproduces_predictions_and_meets_holdout_auc(
    spark, data_dir, tmp_path
):
    nodes = sorted(models.random_forest_nodes(spark, data_dir, str(tmp_path)).collect())
    labelled = load_bookings(data_dir)
    train, holdout = (
        [row for row in labelled if bool(row["row_no"] % 7) == is_train]
        for is_train in (True, False)
    )
    terms = one_hot_terms(
        train,
        train + holdout + read_rows(data_dir, "booking_test"),
        WIDE_BOOKING.inputs,
    )
    slots = sorted(spark.read.parquet(f"{tmp_path}/slots").collect())
    assert [(row.kind, row.column_name, row.category or "") for row in slots] == list(
        terms
    )[1:]

    columns = np.array(list(terms.values())[1:], float)
    probabilities = np.zeros(columns.shape[1])
    for node in nodes:
        if not node.node_path:
            rows_by_path = {"": np.arange(len(probabilities))}
            assert 0.59 < node.drawn_rows / node.row_count < 0.67
        rows = rows_by_path[node.node_path]
        assert (
            2
            <= node.drawn_rows
            <= node.row_count
            == np.count_nonzero(rows < len(train))
        )
        if node.slot is None:
            probabilities[rows] += node.positive_draws / node.draw_count / 20
        else:
            goes_left = columns[node.slot, rows] <= node.threshold
            rows_by_path |= {
                node.node_path + "L": rows[goes_left],
                node.node_path + "R": rows[~goes_left],
            }
    assert max(len(node.node_path) for node in nodes) == 18
    scores = probabilities[len(train) : len(labelled)]
    labels = np.array([row["label"] for row in holdout])
    assert np.mean(scores[labels == 1, None] > scores[labels == 0]) > 0.7
    output_rows = sorted(spark.read.parquet(f"{tmp_path}/probabilities").collect())
    assert [row.probability for row in output_rows] == pytest.approx(
        probabilities[len(labelled) :]
    )


@pytest.mark.parametrize(
    ("count", "distinct"), [(0, 1), (5000, 3), (5000, 100), (5000, 2000)]
)
def test_composite_sort_key_orders_buckets_by_trial_then_prefix(count, distinct):
    rng = np.random.default_rng(distinct)
    trials = rng.choice(rng.integers(0, 2**62, distinct), count)
    prefixes = rng.choice(rng.integers(-(2**63), 2**63 - 1, distinct), count)
    sort_indices, bucket_starts = random_forest._sort_into_buckets(trials, prefixes)
    sorted_pairs = list(zip(trials[sort_indices], prefixes[sort_indices]))
    assert sorted_pairs == sorted(zip(trials, prefixes))
    assert [sorted_pairs[start] for start in bucket_starts] == sorted(set(sorted_pairs))
