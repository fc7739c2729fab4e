"""Check that preparing large tables once for repeated training scans does not change the fitted models."""

import numpy as np
import pytest

from foldwright.models import (
    boosting,
    catalog,
    extra_trees,
    forests,
    linear_solver,
    scaling,
    shared_design,
)
from foldwright.models.binning import Binning, build_sketches
from foldwright.models.extra_trees import ExtraTrees
from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.fitting import fit_all
from foldwright.models.levels import Level
from foldwright.models.preprocessing import Inputs, Preprocessor
from foldwright.models.training import LabelSummary, TrainingSet
from foldwright.models.trees import Sapling, TreeParams
from foldwright.models.vectors import NUMBERS, Packer
from foldwright.operators.blocks import Blocks
from tests.support import table

ROWS = 3000


def make_mixed_rows(class_count, numeric_count=7, categorical_count=5):
    """Generate varied numeric columns with missing values, and categorical columns with rare values.

    Some columns are duplicates. Subsets 1 and 2 each exclude a third of the rows.
    """
    rng = np.random.default_rng(class_count)
    keys = np.arange(ROWS)
    gaussian = rng.normal(size=ROWS)
    flags = rng.integers(2, size=ROWS)
    categories = rng.zipf(1.2, ROWS) % 400
    numeric_cols = [
        gaussian,
        flags,
        flags,
        np.full(ROWS, 0.3),
        1e12 + rng.normal(size=ROWS),
        keys * 7,
        keys * 1e9 % 7e10,
    ]
    numbers = np.where(
        rng.random((ROWS, 7)) < [0.1, 0, 0, 0.1, 0.1, 0.1, 0],
        np.nan,
        np.column_stack(numeric_cols),
    )
    slots = np.column_stack(
        [categories, categories, keys % 2, keys // 3 % 5, rng.integers(300, size=ROWS)]
    )[:, :categorical_count]
    signal = gaussian + categories % 2 + rng.normal(size=ROWS)
    labels = (
        np.digitize(signal, [0, 1][: class_count - 1]).astype(float)
        if class_count
        else signal
    )
    rows = {"keys": keys, "labels": labels, "fitted_in": np.array([3, 5, 7])[keys % 3]}
    encodings = {
        "ordinals": np.where(slots == 4, -1, slots),
        "slots": slots,
        "common_in": np.where(slots % 9 == 8, 3, 7),
    }
    return rows | encodings | {"numbers": numbers[:, :numeric_count]}


def make_subset(rows, subset_id, class_count):
    in_subset = rows["fitted_in"] >> subset_id & 1 == 1
    numbers = rows["numbers"][in_subset]
    labels = rows["labels"][in_subset]
    scales = [
        (np.nanmedian(values), np.nanmean(values), round(np.nanstd(values), 9) or 1)
        for values in numbers.T
    ]
    rare_slots = rows["slots"].max(axis=0) + 1
    packer = Packer(*np.array(scales).reshape(-1, 3).T, rare_slots + 1)
    modes = np.ones_like(rare_slots)
    class_sizes = np.bincount(labels.astype(int)).tolist() if class_count else []
    return SubsetReader(subset_id, packer, modes, modes, rare_slots), LabelSummary(
        len(labels), class_sizes, labels.mean(), 1.0
    )


def make_training_sets(spark, rows, class_count):
    def to_block(batch):
        return {name: values[batch["id"].to_numpy()] for name, values in rows.items()}

    blocks = Blocks.pack(
        spark.range(2 * ROWS, numPartitions=3).where(f"id < {ROWS}"), to_block
    )
    return [
        TrainingSet(blocks, *make_subset(rows, subset_id, class_count))
        for subset_id in (1, 2)
    ]


@pytest.mark.parametrize(
    ("class_count", "shape"),
    [(2, (7, 5)), (3, (7, 5)), (0, (7, 5)), (2, (0, 5)), (3, (7, 0))],
)
def test_compact_scan_matches_raw_scan_for_each_fold(
    spark, monkeypatch, class_count, shape
):
    training_sets = make_training_sets(
        spark, make_mixed_rows(class_count, *shape), class_count
    )
    rng = np.random.default_rng(0)
    learner = catalog.LOGISTIC_BALANCED if class_count else catalog.RIDGE
    blocks = training_sets[0].blocks
    objectives = [
        learner.objective(subset.reader, subset.labels)
        for subset in training_sets
        for _ in range(2)
    ]
    slot_stats = linear_solver._count_slots(
        blocks.summarise,
        {subset.reader.number: subset.reader for subset in training_sets},
    )
    requests = {}
    for key, objective in enumerate(objectives):
        slot_counts, checksums = slot_stats[objective.reader.number]
        initial_request = linear_solver._TrainingRun(
            objective, slot_counts, checksums
        ).request()
        weights = initial_request.weights + np.sin(
            np.append(checksums % 997, 0)
            * rng.random((len(initial_request.weights), 1))
        )
        weights[:, : shape[0]] = rng.normal(size=(len(weights), shape[0]))
        requests[key] = initial_request._replace(
            weights=weights, head=initial_request.head if key % 2 else None
        )
    expected = blocks.summarise(
        linear_solver._Scan(requests).measure, linear_solver._add_elementwise
    )

    monkeypatch.setattr(shared_design, "LEAST_CELLS", 0)
    with shared_design.prepare_compact_scans(
        blocks, objectives, slot_stats
    ) as run_scan:
        actual = run_scan(requests, linear_solver._add_elementwise, None)

    for key in requests:
        for actual_sums, expected_sums in zip(actual[key], expected[key], strict=True):
            np.testing.assert_allclose(
                actual_sums, expected_sums, rtol=1e-12, atol=1e-9
            )


def test_solver_scans_raw_rows_of_large_table_only_to_count_slots(spark, monkeypatch):
    def solve_all():
        return [
            fits[learner.name].solution for fits in fit_all(training_sets, [learner])
        ]

    training_sets = make_training_sets(spark, make_mixed_rows(2), 2)
    learner = catalog.LOGISTIC_BINARY
    expected = solve_all()
    scan_calls = []
    original_summarise = Blocks.summarise
    monkeypatch.setattr(shared_design, "LEAST_CELLS", 0)
    monkeypatch.setattr(
        Blocks,
        "summarise",
        lambda *args, **kwargs: scan_calls.append(args)
        or original_summarise(*args, **kwargs),
    )
    for actual, baseline in zip(solve_all(), expected, strict=True):
        assert actual.converged
        np.testing.assert_allclose(actual.weights, baseline.weights, atol=1e-8)
    assert (
        [blocks is training_sets[0].blocks for blocks, *_ in scan_calls].count(True)
        == 1
        < len(scan_calls)
    )


@pytest.mark.parametrize(("mean", "deviation"), [(1e9, 1.0), (0.0, np.inf)])
def test_shared_design_rejects_folds_with_incompatible_scaling(mean, deviation):
    def make_reader(subset_id, *scale):
        return SubsetReader.of(
            subset_id, Packer(*np.array([[0.0, *scale]]).T, np.zeros(0, int)), []
        )

    assert shared_design.SharedDesign(
        {0: make_reader(0, 0.0, 1.0), 1: make_reader(1, 0.1, 1.2)}
    ).is_sound
    assert not shared_design.SharedDesign(
        {0: make_reader(0, 0.0, 1.0), 1: make_reader(1, mean, deviation)}
    ).is_sound


@pytest.mark.parametrize(
    ("class_count", "number_count", "depth"), [(2, 7, 12), (3, 0, 12), (3, 7, 6)]
)
def test_indexed_rows_produce_identical_extra_trees(
    spark, monkeypatch, class_count, number_count, depth
):
    def fit_and_collect_nodes():
        return sorted(
            forests.grow_forest(
                ExtraTrees("trees", 3, depth), training_set
            ).nodes.collect()
        )

    training_set, _ = make_training_sets(
        spark, make_mixed_rows(class_count, number_count), class_count
    )
    single_task_nodes = fit_and_collect_nodes()
    derive_calls = []
    original_derive = Blocks.derive
    monkeypatch.setattr(forests, "TASK_CELLS", 1200 * (6 + number_count))
    monkeypatch.setattr(forests, "MOVED_CELLS", 0)
    monkeypatch.setattr(extra_trees, "_INDEXED_WIDTH", 1)
    monkeypatch.setattr(
        Blocks,
        "derive",
        lambda parts: derive_calls.append(parts) or original_derive(parts),
    )
    assert fit_and_collect_nodes() == single_task_nodes
    assert len(derive_calls) == 1


def test_large_node_split_does_not_unpack_slots_or_unsampled_numeric_features():
    rows = make_mixed_rows(2)
    learner = ExtraTrees("trees", 1)
    grower = forests._IndexedGrower(learner, make_subset(rows, 0, 2)[0], 2)
    (block,), ((_, sums),) = grower.indexed(iter([rows])), grower.root_sums(
        iter([rows])
    )
    root = Level.of_roots(np.arange(1), learner.seed, sums)
    ((_, sample),) = grower.samples(block, root.routes(), np.arange(1), {0: 0})

    learner.split(root, np.arange(1), sample, sample.design.width, 2)

    assert 0 < root.right_sums[0, 0] < ROWS
    assert not sample.design.slots._unpacked
    assert len(sample.design.numbers._unpacked) < 3


def test_features_with_identical_bins_share_one_histogram():
    rows = make_mixed_rows(2, 0, 0)
    rows["numbers"] = np.column_stack(
        [rows["keys"] % 9, rows["keys"] % 4, np.log1p(rows["keys"] % 9)]
    )
    binning = Binning.of(build_sketches(rows["numbers"].T), 255)
    (block,) = boosting._bin_blocks(
        0, make_subset(rows, 0, 2)[0], binning, None, [0.3], iter([rows])
    )
    tree = Sapling(TreeParams(3), 0.1, binning.bin_counts)
    (gradients,), (hessians,) = boosting.compute_derivatives(
        block["margins"], block["labels"], 2
    )
    expected = tree.measure(block["bins"], block["set_aside"], gradients, hessians)

    block["bins"][2] = 0
    ((_, actual),) = boosting._ScanRequest(
        0, slice(0, 1), 2, [], False, False, {0: tree}, False
    ).answer([block])

    assert np.array_equal(actual, expected)


def test_moment_aggregation_reuses_assembled_numeric_array(spark, monkeypatch):
    input_dfs = []
    original_aggregate = scaling.aggregate
    monkeypatch.setattr(
        scaling,
        "aggregate",
        lambda cells_df, *args: input_dfs.append(cells_df)
        or original_aggregate(cells_df, *args),
    )
    df = table(spark, "a double, b double", [(1.0, None), (3.0, 5.0)])
    (scales,) = Preprocessor.fit(Inputs("ab", []).gather(df)).scales
    assert [(scale.mean, scale.deviation) for scale in scales] == [(2, 1), (5, 1)]
    assert (
        f"posexplode({NUMBERS}#"
        in input_dfs[0]._jdf.queryExecution().analyzed().toString()
    )
