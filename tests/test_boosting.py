import json
from dataclasses import replace

import numpy as np
import pytest

from foldwright import EarlyStopping, ModelSizes
from foldwright.jobs import models
from foldwright.jobs.tables import BOOKING
from foldwright.models import boosting, experiment, fitting, training
from foldwright.models.binning import Binning, merge_sketches, build_sketches
from foldwright.models.boosting import Boosting
from foldwright.models.catalog import standard_candidates
from foldwright.models.experiment import Experiment
from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.preprocessing import Inputs
from foldwright.models.trees import Sapling, TreeParams
from foldwright.models.vectors import Packer
from foldwright.operators import blocks
from foldwright.operators.blocks import Blocks
from foldwright.schema import FOLD, LABEL, SPLIT
from tests.brute_force import ordinal_design
from tests.support import collect_ordered, read_rows, table
from tests.test_models import load_bookings


def exhaustive_tree(features, gradient, hessian, train_mask, params):
    """Fit a tree leaf-wise on the ``train_mask`` rows by exhaustive split search and return predictions for all rows."""

    def compute_leaf_value(mask):
        return -gradient[mask & train_mask].sum() / (
            hessian[mask & train_mask].sum() + params.leaf_penalty
        )

    def score_node(mask):
        return -compute_leaf_value(mask) * gradient[mask & train_mask].sum()

    def find_best_split(mask, depth):
        splits = [
            (mask & (values <= threshold), mask & (values > threshold))
            for values in features.T
            for threshold in np.unique(values)
        ]
        candidates = [
            (score_node(left) + score_node(right) - score_node(mask), left, right)
            for left, right in splits
            if depth < params.max_depth
            and min((train_mask & left).sum(), (train_mask & right).sum())
            >= params.min_leaf_rows
        ]
        return (
            *max(
                candidates, key=lambda candidate: candidate[0], default=(0, None, None)
            ),
            mask,
            depth,
        )

    leaves = [find_best_split(np.ones(len(features), bool), 0)]
    while len(leaves) < params.max_leaves and leaves[-1][0] > 1e-9:
        _, left, right, _, depth = leaves.pop()
        leaves = sorted(
            [
                *leaves,
                find_best_split(left, depth + 1),
                find_best_split(right, depth + 1),
            ],
            key=lambda leaf: leaf[0],
        )
    return sum(mask * compute_leaf_value(mask) for *_, mask, _ in leaves)


def fit_tree(columns, gradient, params):
    """Fit a tree with squared-error loss and return it with the number of scans required."""
    binning = Binning.of(build_sketches(columns), 255)
    binned = binning.apply(columns)
    builder = Sapling(params, 1.0, binning.bin_counts)
    scan_count = 0
    while builder.nodes:
        builder.grow(
            builder.measure(
                binned, np.zeros(len(gradient), bool), gradient, np.ones(len(gradient))
            )
        )
        scan_count += 1
    assert (
        builder.tree.unbinned(binning).predict(columns) == builder.tree.predict(binned)
    ).all()
    return builder.tree.unbinned(binning), scan_count


@pytest.fixture(params=["one partition", "many partitions"])
def layout(request, monkeypatch):
    if request.param == "many partitions":
        monkeypatch.setattr(experiment, "partition_count", lambda *sizes: 3)
        monkeypatch.setattr(training, "partition_count", lambda *sizes: 3)


def make_training_data(spark, class_count):
    rng = np.random.default_rng(class_count)
    features = rng.integers(0, 8, (900, 3)).astype(float)
    signal = (
        features[:, 0] * (features[:, 1] > 3)
        + features[:, 2] / 2
        + rng.normal(0, 2, 900)
    )
    labels = (
        np.digitize(signal, [2.5, 5][: class_count - 1]).astype(float)
        if class_count
        else signal
    )
    folds = np.arange(900) % 2
    schema = f"a double, b double, c double, {LABEL} double, {FOLD} int, {SPLIT} string"
    return (
        table(spark, schema, zip(*features.T, labels, folds, ["train"] * 900)),
        features,
        labels,
        folds,
    )


def exhaustive_boosting(features, labels, train_mask, class_count, learner):
    log_counts = (
        np.log(np.bincount(labels[train_mask].astype(int))) if class_count else None
    )
    base_margins, targets, inverse_link = {
        0: lambda: ([labels[train_mask].mean()], labels[None], lambda m: m),
        2: lambda: (
            [log_counts[1] - log_counts[0]],
            labels[None],
            lambda m: 1 / (1 + np.exp(-m)),
        ),
        3: lambda: (
            log_counts,
            np.eye(3)[labels.astype(int)].T,
            lambda m: np.exp(m) / np.exp(m).sum(axis=0),
        ),
    }[class_count]()
    margins = np.outer(base_margins, np.ones(len(labels)))
    for _ in range(learner.rounds):
        predictions = inverse_link(margins)
        hessians = (
            predictions * (1 - predictions)
            if class_count
            else np.ones_like(predictions)
        )
        updates = [
            exhaustive_tree(features, g, h, train_mask, learner.shape)
            for g, h in zip(predictions - targets, hessians)
        ]
        margins = margins + learner.rate * np.array(updates)
    return inverse_link(margins).T.squeeze()


@pytest.mark.parametrize("class_count", [0, 2, 3])
@pytest.mark.usefixtures("layout")
def test_boosting_with_shared_scans_matches_exhaustive_search(
    spark, monkeypatch, class_count
):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "HISTOGRAM_BYTES", 4000)
    df, features, labels, folds = make_training_data(spark, class_count)
    learners = [
        Boosting("deep", 0.3, 3, TreeParams(3, leaf_penalty=2.0)),
        Boosting("shallow", 0.1, 4, TreeParams(1)),
    ]
    learners.append(Boosting("leafy", 0.2, 3, TreeParams(30, max_leaves=6)))

    scores = Experiment(Inputs("abc", []).gather(df), class_count, [2]).out_of_fold(
        learners, 2
    )

    for learner in learners:
        actual = np.array(collect_ordered(scores.table, learner.name))
        for fold in (0, 1):
            expected = exhaustive_boosting(
                features, labels, folds != fold, class_count, learner
            )
            assert actual[folds == fold] == pytest.approx(expected[folds == fold])


def test_cache_eviction_between_scans_does_not_change_predictions(spark, monkeypatch):
    rows = [
        (float(n % 11), float(n % 11 > 4) + n % 3, "train" if n % 5 else "test")
        for n in range(300)
    ]
    prepared = Experiment(
        Inputs("x", []).gather(
            table(spark, f"x double, {LABEL} double, {SPLIT} string", rows)
        ),
        0,
    )
    learners = [Boosting("estimate", 0.5, 3, TreeParams(2))]
    expected = collect_ordered(prepared.refit(learners).table, "estimate")

    def clear_cache_and_summarise(*args, **kwargs):
        spark.catalog.clearCache()
        return summarise(*args, **kwargs)

    summarise = Blocks.summarise
    monkeypatch.setattr(Blocks, "summarise", clear_cache_and_summarise)
    assert collect_ordered(prepared.refit(learners).table, "estimate") == expected


def test_tree_respects_max_leaves():
    rng = np.random.default_rng(0)
    columns = np.vstack([np.zeros(5000), rng.normal(size=(3, 5000))])
    tree, scan_count = fit_tree(
        columns,
        columns.sum(axis=0),
        TreeParams(max_depth=30, max_leaves=31, min_leaf_rows=20),
    )
    _, leaf_sizes = np.unique(tree.leaves(columns), return_counts=True)
    assert len(leaf_sizes) == 31
    assert leaf_sizes.min() >= 20
    assert scan_count <= 1 + max(len(path) for path, *_ in tree.nodes()) < 10


@pytest.mark.parametrize(("max_depth", "max_leaves"), [(30, 12), (8, 31), (30, 31)])
def test_leaf_wise_growth_prioritises_deep_high_gain_branch(max_depth, max_leaves):
    rng = np.random.default_rng(max_leaves)
    columns = np.vstack(
        [rng.random((11, 4000)) < 0.85, rng.integers(0, 9, (2, 4000))]
    ).astype(float)
    gradient = columns[:11].cumprod(axis=0).sum(axis=0) ** 2 + rng.normal(size=4000)
    params = TreeParams(max_depth, max_leaves, min_leaf_rows=5, leaf_penalty=0.05)
    tree, scan_count = fit_tree(columns, gradient, params)
    expected = exhaustive_tree(
        columns.T, gradient, np.ones(4000), np.ones(4000, bool), params
    )
    assert tree.predict(columns) == pytest.approx(expected)
    assert 8 <= (depth := max(len(path) for path, *_ in tree.nodes())) <= max_depth
    assert scan_count <= depth + 1


def test_binning_is_exact_for_low_cardinality_and_uses_quantiles_otherwise():
    rng = np.random.default_rng(0)
    sparse_feature = np.append(np.zeros(200_000 - 254), 1 + np.arange(254))
    columns = np.vstack(
        [sparse_feature, np.sort(rng.lognormal(0, 3, 200_000)), np.ones(200_000)]
    )
    merged, *remaining = (
        build_sketches(partition) for partition in np.split(columns, 40, axis=1)
    )
    for sketches in remaining:
        merged = merge_sketches(merged, sketches)
    binning = Binning.of(merged, 255)
    assert (binning.inputs, binning.edges[0].tolist()) == (
        [0, 1],
        (np.arange(254) + 0.5).tolist(),
    )
    assert np.searchsorted(columns[1], binning.edges[1]) / 200_000 == pytest.approx(
        np.arange(1, 255) / 255, abs=0.002
    )


def test_booking_tree_nodes_match_recomputed_values(spark, tiny_dir, tmp_path):
    nodes = sorted(
        models.hist_boost_nodes(
            spark, tiny_dir, str(tmp_path), ModelSizes(rounds=3)
        ).collect()
    )
    train_rows = [row for row in load_bookings(tiny_dir) if row["row_no"] % 7]
    matrix = ordinal_design(
        train_rows, train_rows + read_rows(tiny_dir, "booking_test"), BOOKING.inputs
    )
    labels = np.array([row["label"] for row in train_rows])
    margins = np.full(len(matrix), np.log(labels.mean() / (1 - labels.mean())))
    for node in nodes:
        if not node.node_path:
            node_masks = {"": np.ones(len(matrix), bool)}
            probabilities = 1 / (1 + np.exp(-margins[: len(labels)]))
        mask = node_masks[node.node_path]
        train_mask = mask[: len(labels)]
        value = (
            -0.06
            * (probabilities - labels)[train_mask].sum()
            / ((probabilities * (1 - probabilities))[train_mask].sum() + 0.05)
        )
        assert (node.row_count, node.node_value) == (
            train_mask.sum(),
            pytest.approx(value, abs=1e-9),
        )
        if node.slot is None:
            margins[mask] += value
        else:
            goes_left = matrix[:, node.slot] <= node.threshold
            node_masks |= {
                node.node_path + "L": mask & goes_left,
                node.node_path + "R": mask & ~goes_left,
            }
    output_rows = sorted(spark.read.parquet(f"{tmp_path}/probabilities").collect())
    assert [row.probability for row in output_rows] == pytest.approx(
        1 / (1 + np.exp(-margins[len(labels) :]))
    )
    assert {node.split_no for node in nodes if not node.node_path} == {1}


@pytest.mark.parametrize("class_count", [0, 2, 3])
@pytest.mark.usefixtures("layout")
def test_early_stopping_holds_out_ten_percent_and_monitors_validation_loss(
    spark, monkeypatch, class_count
):
    validation_splits = []
    choose_validation = boosting.choose_validation
    monkeypatch.setattr(
        boosting,
        "choose_validation",
        lambda training_sets: validation_splits.extend(choose_validation(training_sets))
        or validation_splits,
    )
    df, features, labels, _ = make_training_data(spark, class_count)
    learner = Boosting(
        "stopped",
        0.6,
        100,
        TreeParams(2),
        stopping=EarlyStopping(above_rows=899, patience=3),
    )
    no_stopping_learner = replace(
        learner, name="too_small", rounds=2, stopping=EarlyStopping(above_rows=900)
    )
    two_round_learner = replace(learner, name="cut_short", rounds=2)
    prepared = Experiment(Inputs("abc", []).gather(df), class_count, for_new_rows=True)
    predictor = prepared.predictor(learner, no_stopping_learner, two_round_learner)
    model, no_stopping_model, two_round_model = predictor.models.values()

    validation_mask = validation_splits[0].holds(
        {"keys": 3 * np.arange(900), "labels": labels}
    )
    strata = labels * (class_count > 0)
    assert all(
        validation_mask[strata == stratum].sum() == (strata == stratum).sum() // 10
        for stratum in np.unique(strata)
    )
    assert (model.curve.fitted_rows, model.curve.validation_rows) == (
        (~validation_mask).sum(),
        validation_mask.sum(),
    )
    expected = exhaustive_boosting(
        features,
        labels,
        ~validation_mask,
        class_count,
        replace(learner, rounds=len(model.rounds)),
    )
    assert np.array(
        collect_ordered(predictor.transform(df, "output"), "output")
    ) == pytest.approx(expected)

    if class_count:
        probabilities = (
            expected if class_count > 2 else np.column_stack([1 - expected, expected])
        )
        losses = -np.log(probabilities[np.arange(900), labels.astype(int)])
    else:
        losses = (expected - labels) ** 2 / 2
    curve = model.curve.validation_losses
    assert model.curve.fitted_losses[-1] == pytest.approx(
        losses[~validation_mask].mean()
    )
    assert curve[-1] == pytest.approx(losses[validation_mask].mean())
    plateau_rounds = [
        i
        for i in range(3, len(curve))
        if min(curve[i - 2 : i + 1]) >= curve[i - 3] - 1e-7
    ]
    assert plateau_rounds == [len(model.rounds)] == [len(curve) - 1]
    assert (
        no_stopping_model.curve,
        len(two_round_model.rounds),
        two_round_model.curve.validation_losses,
    ) == (None, 2, curve[:3])


def test_ticket_boosting_stops_before_max_rounds(spark, tiny_dir, tmp_path):
    curve = sorted(
        models.hist_boost_early_stop(spark, tiny_dir, str(tmp_path)).collect()
    )
    queues = [
        row["queue_no"]
        for row in read_rows(tiny_dir, "ticket_train")
        if row["queue_no"] is not None
    ]
    class_sizes = np.unique(queues, return_counts=True)[1]
    priors = (class_sizes - class_sizes // 10) / curve[0].fitted_rows
    assert curve[0].validation_rows == sum(class_sizes // 10)
    assert curve[0].fitted_loss == pytest.approx(-priors @ np.log(priors))
    assert (
        10
        <= json.loads((tmp_path / "report.json").read_text())["rounds_used"]
        == len(curve) - 1
        < 320
    )
    assert spark.read.parquet(f"{tmp_path}/predictions").dropna().count() == len(
        read_rows(tiny_dir, "ticket_test")
    )


def test_fit_failure_is_isolated_to_one_learner_and_fold(spark, monkeypatch):
    original_fit = fitting.fit_boosting

    def fit_with_injected_failure(training_sets, learners):
        if "fragile" in [learner.name for learner in learners] and 100 in [
            training_set.labels.row_count for training_set in training_sets
        ]:
            raise MemoryError("made-up failure")
        return original_fit(training_sets, learners)

    monkeypatch.setattr(fitting, "fit_boosting", fit_with_injected_failure)
    folds = [int(n < 100) for n in range(300)]
    rows = [(float(n % 7), float(n % 7), fold, "train") for n, fold in enumerate(folds)]
    model_inputs = Inputs("x", []).gather(
        table(spark, f"x double, {LABEL} double, {FOLD} int, {SPLIT} string", rows)
    )
    learners = [Boosting(name, 0.5, 1, TreeParams(1)) for name in ("sound", "fragile")]
    scores = Experiment(model_inputs, 0, [2]).out_of_fold(learners, 2)
    assert list(scores.errors) == ["fragile"]
    assert None not in collect_ordered(scores.table, "sound")
    assert [
        int(score is not None) for score in collect_ordered(scores.table, "fragile")
    ] == folds


@pytest.mark.parametrize(
    ("class_count", "stopping"),
    [(0, None), (2, None), (3, EarlyStopping(above_rows=0))],
)
def test_multi_partition_scans_do_not_collect_histograms_to_driver(
    spark, monkeypatch, class_count, stopping
):
    rng = np.random.default_rng(class_count)
    features = rng.normal(size=(3, 1500))
    signal = features.sum(axis=0) + rng.normal(size=1500)
    labels = (
        np.digitize(signal, [0, 1][: class_count - 1]).astype(float)
        if class_count
        else signal
    )
    schema = f"a double, b double, c double, {LABEL} double, {SPLIT} string"
    monkeypatch.setattr(experiment, "partition_count", lambda *sizes: 4)
    monkeypatch.setattr(training, "partition_count", lambda *sizes: 4)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    model_inputs = Inputs("abc", []).gather(
        table(spark, schema, zip(*features, labels, ["train"] * 1500))
    )
    prepared = Experiment(model_inputs, class_count, for_new_rows=True)
    collected_tables = []
    scan = boosting._scan
    df_type = type(model_inputs.rows)

    def spy_scan(*args):
        to_arrow = df_type.toArrow
        with monkeypatch.context() as patch:
            patch.setattr(
                df_type,
                "toArrow",
                lambda df: collected_tables.append(to_arrow(df))
                or collected_tables[-1],
            )
            scan(*args)

    monkeypatch.setattr(boosting, "_scan", spy_scan)
    model = prepared.predictor(
        Boosting("trees", 0.1, 1, TreeParams(2), stopping=stopping)
    ).models["trees"]
    assert {len(tree.splits) for tree in model.rounds[0]} == {3}
    histogram_bytes = 3 * 8 * 255 * len(features)
    assert (
        0
        < sum(arrow_table.nbytes for arrow_table in collected_tables)
        < histogram_bytes
    )


def test_wide_rows_are_concatenated_into_larger_blocks_after_binning():
    numeric_features = (
        np.random.default_rng(0).integers(0, 9, (12_000, 400)).astype(float)
    )
    empty_codes = np.zeros((12_000, 0), int)
    arrays = {
        "keys": np.arange(12_000),
        "labels": numeric_features[:, 0],
        "fitted_in": np.ones(12_000, int),
        "numbers": numeric_features,
    }
    arrays |= dict.fromkeys(["ordinals", "slots", "common_in"], empty_codes)
    input_blocks = (
        {name: values[start : start + 500] for name, values in arrays.items()}
        for start in range(0, 12_000, 500)
    )
    reader = SubsetReader.of(0, Packer(*np.ones((3, 400)), np.zeros(0, int)), [])
    (block,) = boosting._bin_blocks(
        0,
        reader,
        Binning.of(build_sketches(numeric_features.T), 255),
        None,
        [0.5],
        input_blocks,
    )
    assert (
        np.array_equal(block["bins"], numeric_features.T)
        and block["bins"].flags.c_contiguous
    )
    assert np.array_equal(block["labels"], numeric_features[:, 0]) and block[
        "margins"
    ].shape == (1, 12_000)
