import numpy as np
import pytest

from foldwright.jobs import models
from foldwright.models import extra_trees, forests, leaf_values
from foldwright.models.experiment import Experiment
from foldwright.models.extra_trees import ExtraTrees
from foldwright.models.levels import Level, Sample
from foldwright.models.preprocessing import Inputs
from foldwright.models.vectors import Design
from foldwright.operators.blocks import Blocks
from foldwright.schema import LABEL, SPLIT
from tests.support import assert_same_rows, collect_ordered, read_rows, table

ROWS = 300


def make_training_data(spark, class_count):
    """Return a training DataFrame, its one-hot design matrix and its labels. Some rows differ only by label."""
    rng = np.random.default_rng(class_count)
    numeric = rng.integers(0, 5, (ROWS, 2)).astype(float)
    categories = rng.integers(0, 7, ROWS)
    signal = numeric[:, 0] + categories % 3 + rng.normal(size=ROWS)
    labels = np.digitize(signal, [2, 4]).astype(float) if class_count else signal
    schema = f"a double, b double, word string, {LABEL} double, {SPLIT} string"
    df = table(
        spark, schema, zip(*numeric.T, map(str, categories), labels, ["train"] * ROWS)
    )
    return (
        df,
        np.hstack(
            [
                (numeric - numeric.mean(axis=0)) / numeric.std(axis=0),
                np.eye(7)[categories],
            ]
        ),
        labels,
    )


def fitted(df, class_count, learner):
    return Experiment(
        Inputs("ab", ["word"]).gather(df), class_count, for_new_rows=True
    ).predictor(learner)


@pytest.mark.parametrize(("class_count", "max_depth"), [(3, None), (0, 4)])
def test_nodes_and_predictions_match_reference_traversal(spark, class_count, max_depth):
    df, matrix, labels = make_training_data(spark, class_count)
    predictor = fitted(df, class_count, ExtraTrees("trees", 5, max_depth))
    nodes = {
        (node.tree_no, node.node_path): node
        for node in predictor.models["trees"].nodes.collect()
    }
    targets = np.eye(3)[labels.astype(int)] if class_count else labels[:, None]
    expected = np.zeros(targets.shape)

    def visit(tree, path, mask):
        node = nodes.pop((tree, path))
        assert node.sums == pytest.approx([mask.sum(), *targets[mask].sum(axis=0)])
        is_leaf = (
            np.ptp(labels[mask]) == 0
            or not np.ptp(matrix[mask], axis=0).any()
            or len(path) == max_depth
        )
        assert (node.slot is None) == is_leaf
        if is_leaf:
            expected[mask] += targets[mask].mean(axis=0) / 5
        else:
            visit(tree, path + "L", mask & (matrix[:, node.slot] <= node.threshold))
            visit(tree, path + "R", mask & (matrix[:, node.slot] > node.threshold))

    for tree in range(5):
        visit(tree, "", np.ones(ROWS, bool))
    assert not nodes
    assert np.array(
        collect_ordered(predictor.transform(df, "output"), "output")
    ) == pytest.approx(expected.squeeze())


@pytest.mark.parametrize("class_count", [3, 0])
def test_distributed_training_matches_single_task_training(
    spark, monkeypatch, class_count
):
    df, _, _ = make_training_data(spark, class_count)

    def fit_and_collect_nodes():
        nodes_df = (
            fitted(df, class_count, ExtraTrees("trees", 3, 7)).models["trees"].nodes
        )
        return nodes_df.selectExpr(
            "tree_no", "node_path", "slot", "threshold", "sums[0]", "sums[1]"
        ).collect()

    single_task_nodes = fit_and_collect_nodes()
    monkeypatch.setattr(forests, "TASK_CELLS", 4 * 100)
    monkeypatch.setattr(forests, "AGGREGATE_CELLS", 100)
    monkeypatch.setattr(forests, "WAVE_COPIES", 1)
    assert_same_rows(fit_and_collect_nodes(), single_task_nodes)


@pytest.mark.parametrize("class_count", [3, 0])
def test_large_model_predictions_match_without_collecting_all_nodes_at_once(
    spark, monkeypatch, class_count
):
    df, _, _ = make_training_data(spark, class_count)
    predictor = fitted(df, class_count, ExtraTrees("trees", 3))
    expected = collect_ordered(predictor.transform(df, "output"), "output")
    collected, to_arrow = [], type(df).toArrow

    def spy_to_arrow(source_df):
        collected.append(to_arrow(source_df))
        return collected[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    monkeypatch.setattr(forests, "NODE_CELLS", 1000)
    monkeypatch.setattr(leaf_values, "PART_CELLS", 100)
    assert collect_ordered(predictor.transform(df, "output"), "output") == expected
    assert 3 < max(map(len, collected)) < predictor.models["trees"].nodes.count() / 5


def test_booking_tree_thresholds_are_uniformly_distributed(spark, tiny_dir, tmp_path):
    nodes = models.extra_trees_nodes(spark, tiny_dir, str(tmp_path)).collect()
    indicator_thresholds = [node.threshold for node in nodes if (node.slot or 0) >= 5]
    assert len(indicator_thresholds) > 1000
    assert np.histogram(indicator_thresholds, 4, (0, 1))[0].min() > 0.2 * len(
        indicator_thresholds
    )
    assert (
        len(
            {
                (node.row_count, node.positive_count, node.depth_limit)
                for node in nodes
                if not node.node_path
            }
        )
        == 1
    )
    assert spark.read.parquet(f"{tmp_path}/probabilities").count() == len(
        read_rows(tiny_dir, "booking_test")
    )


@pytest.mark.parametrize("class_count", [3, 0])
def test_shallow_trees_on_large_table_share_scans_without_shuffling_rows(
    spark, monkeypatch, class_count
):
    df, _, _ = make_training_data(spark, class_count)
    experiment = Experiment(
        Inputs("ab", ["word"]).gather(df), class_count, for_new_rows=True
    )

    def fit_and_collect_nodes():
        nodes_df = (
            experiment.predictor(ExtraTrees("trees", 12, 3)).models["trees"].nodes
        )
        return nodes_df.selectExpr(
            "tree_no", "node_path", "slot", "threshold", "sums[0]", "sums[1]"
        ).collect()

    single_task_nodes = fit_and_collect_nodes()
    scans = []
    summarise = Blocks.summarise
    monkeypatch.setattr(forests, "TASK_CELLS", 4 * 100)
    monkeypatch.setattr(forests, "MOVED_CELLS", 0)
    monkeypatch.setattr(
        Blocks,
        "summarise",
        lambda *args, **kwargs: scans.append(1) or summarise(*args, **kwargs),
    )
    monkeypatch.delattr(Blocks, "to_rows")
    assert_same_rows(fit_and_collect_nodes(), single_task_nodes)
    assert len(scans) == 1 + 3 * 3


def test_rows_are_shuffled_in_blocks(spark, monkeypatch):
    shuffle_counts, to_rows = [], Blocks.to_rows

    def spy_to_rows(blocks, *args):
        routed_df = to_rows(blocks, *args)
        shuffle_counts.append((routed_df.count(), blocks.table.count()))
        return routed_df

    monkeypatch.setattr(Blocks, "to_rows", spy_to_rows)
    nodes_df = (
        fitted(make_training_data(spark, 0)[0], 0, ExtraTrees("trees", 1))
        .models["trees"]
        .nodes
    )
    assert nodes_df.where("node_path = ''").first().sums[0] == ROWS
    ((record_count, block_count),) = shuffle_counts
    assert record_count == block_count < ROWS


def test_batched_training_respects_task_row_limit_and_builds_same_trees(
    spark, monkeypatch
):
    experiment = Experiment(
        Inputs("ab", ["word"]).gather(make_training_data(spark, 3)[0]),
        3,
        for_new_rows=True,
    )
    rows_per_task = []
    assign_tasks = forests._deal_to_tasks

    def fit_and_collect_nodes():
        return sorted(
            experiment.predictor(ExtraTrees("trees", 2)).models["trees"].nodes.collect()
        )

    def spy_assign_tasks(row_counts, task_rows):
        task_ids = list(assign_tasks(row_counts, task_rows))
        rows_per_task.extend(np.bincount(task_ids, row_counts))
        return task_ids

    unbatched_nodes = fit_and_collect_nodes()
    monkeypatch.setattr(forests, "TASK_CELLS", 4 * 250)
    monkeypatch.setattr(forests, "_deal_to_tasks", spy_assign_tasks)
    monkeypatch.setattr(extra_trees, "_ROWS_PER_PORTION", 37)
    assert fit_and_collect_nodes() == unbatched_nodes
    assert 0 < max(rows_per_task) <= 250


@pytest.mark.parametrize("class_count", [3, 0])
def test_large_nodes_skip_per_cell_hashing_and_match_batched_splits(
    monkeypatch, class_count
):
    rng = np.random.default_rng(class_count)
    learner = ExtraTrees("trees", 3)
    size = 900
    design = Design(
        np.asfortranarray(rng.random((size, 2))),
        rng.integers([2, 22], [22, 42], (size, 2)),
        42,
    )
    labels = (design.slots.sum(axis=1) % 3).astype(float)
    node_ids = np.arange(size) // 300
    addends = learner.addends(labels, np.arange(size), 0, class_count)
    hash_counts = []
    hash_slots = extra_trees._turns

    def compute_splits():
        sums = np.column_stack([np.bincount(node_ids, addend) for addend in addends])
        level = Level.of_roots(np.arange(3), learner.seed, sums)
        learner.split(
            level,
            np.arange(3),
            Sample(design, labels, addends, np.arange(size), node_ids),
            42,
            class_count,
        )
        return (
            level.slots.tolist(),
            level.thresholds.tolist(),
            level.right_sums.tolist(),
        )

    monkeypatch.setattr(
        extra_trees,
        "_turns",
        lambda keys, slots: hash_counts.append(slots.size) or hash_slots(keys, slots),
    )
    unbatched_splits = compute_splits()
    assert max(hash_counts) <= 3 * design.width
    monkeypatch.setattr(extra_trees, "_ROWS_PER_PORTION", 37)
    assert compute_splits() == unbatched_splits


def test_shuffle_payload_is_under_half_of_raw_size(spark, monkeypatch):
    payload_bytes, to_rows = [], Blocks.to_rows

    def spy_to_rows(blocks, *args):
        routed_df = to_rows(blocks, *args)
        payload_bytes.append(routed_df.selectExpr("sum(length(records))").first()[0])
        return routed_df

    monkeypatch.setattr(Blocks, "to_rows", spy_to_rows)
    nodes_df = (
        fitted(make_training_data(spark, 3)[0], 3, ExtraTrees("trees", 1))
        .models["trees"]
        .nodes
    )
    assert nodes_df.where("node_path = ''").first().sums[0] == ROWS
    assert sum(payload_bytes) < ROWS * 5 * 8 / 2
