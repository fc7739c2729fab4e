import json
import pickle
import re
import time
import timeit
import tracemalloc

import numpy as np
import pytest
from pyspark import cloudpickle

from foldwright.jobs import models
from foldwright.jobs.tables import WIDE_BOOKING
from foldwright.models import linear, linear_solver
from foldwright.models.experiment import Experiment
from foldwright.models.linear import Logistic, Ridge
from foldwright.models.preprocessing import Inputs
from foldwright.models.vectors import Design
from foldwright.operators.blocks import Blocks
from foldwright.schema import FOLD, LABEL, ROW, SPLIT
from tests import brute_force
from tests.brute_force import one_hot_design, one_hot_terms
from tests.support import NO_BROADCAST, collect_ordered, read_rows, settings
from tests.test_models import load_bookings

INPUTS = Inputs(["reading", "twice", "blank"], ["nothing", "town", "street"])
LOGISTIC_LEARNERS = [
    Logistic("plain", 1.2, 2000),
    Logistic("balanced", 0.9, 2000, balanced=True),
]


def make_address_data(spark, class_count, row_count=600):
    """Build data with collinear features: streets are nested within towns and one numeric column is twice another."""
    signal = "id % 5 + id % 7 / 2 + pmod(xxhash64(id), 4)"
    return spark.range(row_count).selectExpr(
        f"id AS {ROW}",
        f"'train' AS {SPLIT}",
        f"double({f'int(({signal}) * {class_count} / 10.1)' if class_count else signal}) AS {LABEL}",
        "if(id % 11 = 0, NULL, double(id % 7)) AS reading",
        "2 * reading AS twice",
        "double(NULL) AS blank",
        "string(NULL) AS nothing",
        "if(id % 13 = 0, NULL, string(id % 5)) AS town",
        f"concat_ws('/', town, int(sqrt(pmod(xxhash64(id, 1), {row_count})))) AS street",
    )


def test_folds_and_learners_share_scans(spark, monkeypatch):
    experiment = Experiment(INPUTS.gather(make_address_data(spark, 2)), 2, [2, 6])
    scans, summarise = [], Blocks.summarise
    monkeypatch.setattr(
        Blocks,
        "summarise",
        lambda *args, **kwargs: scans.append(1) or summarise(*args, **kwargs),
    )
    for learners, fold_count in (LOGISTIC_LEARNERS[:1], 2), (LOGISTIC_LEARNERS, 6):
        scans.clear()
        scores = experiment.out_of_fold(learners, fold_count)
        assert not scores.warnings
        assert len(scans) == 2 + max(max(steps) for steps in scores.steps.values()) < 12

    monkeypatch.setattr(linear_solver, "SOLVER_BYTES", 0)
    sequential_steps = experiment.refit(LOGISTIC_LEARNERS).steps
    monkeypatch.undo()
    assert sequential_steps == experiment.refit(LOGISTIC_LEARNERS).steps


@pytest.mark.parametrize("head_slots", [linear_solver.HEAD_SLOTS, 8])
def test_each_fold_matches_reference_solution_despite_missing_class(
    spark, monkeypatch, head_slots
):
    monkeypatch.setattr(linear_solver, "HEAD_SLOTS", head_slots)
    df = make_address_data(spark, 4).selectExpr(
        "*", f"if({LABEL} = 1, 0, int({ROW} % 2)) AS {FOLD}"
    )
    scores = Experiment(INPUTS.gather(df), 4, [2]).out_of_fold(
        [Logistic("shares", 1.0, 2000)], 2
    )
    rows = np.array([row.asDict() for row in sorted(df.collect())])
    actual = np.array(collect_ordered(scores.table, "shares"))
    for fold, classes in (0, [0, 2, 3]), (1, [0, 1, 2, 3]):
        held_out = np.array([row[FOLD] == fold for row in rows])
        labels = np.array([classes.index(row[LABEL]) for row in rows[~held_out]])
        x_train, x_val = (
            one_hot_design(rows[~held_out], split, INPUTS)
            for split in (rows[~held_out], rows[held_out])
        )
        assert actual[held_out][:, classes] == pytest.approx(
            brute_force.multinomial(x_train, labels, x_val), abs=1e-5
        )


def test_wide_model_weights_are_joined_instead_of_serialised_in_udf(spark, monkeypatch):
    df = spark.range(900_000).selectExpr(
        f"id AS {ROW}",
        f"'train' AS {SPLIT}",
        "string(id DIV 3) AS shop",
        f"double(id DIV 3 % 2) AS {LABEL}",
    )
    predictor = Experiment(
        Inputs([], ["shop"]).gather(df), 0, for_new_rows=True
    ).predictor(Ridge("ridge", 1.0))
    udf_closures, arrow_udf = [], linear.F.arrow_udf
    monkeypatch.setattr(
        linear.F,
        "arrow_udf",
        lambda *args: udf_closures.append(args[0]) or arrow_udf(*args),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        scored_df = predictor.transform(df.where(f"{ROW} < 12"), "output")
        assert collect_ordered(scored_df, "output") == pytest.approx(
            [0.125] * 3 + [0.875] * 3 + [0.125] * 3 + [0.875] * 3
        )
    assert predictor.models["ridge"].indicators.entries.count() == 300_000
    assert len(cloudpickle.dumps(udf_closures)) < 100_000
    assert re.search(
        r"Join[\s\S]*weight_0",
        scored_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_coefficient_tables_and_probabilities_match_reference_solutions(
    spark, odd_dir, tmp_path
):
    coefficients = {
        row[:5]: row[5:]
        for row in models.logistic_coefficients(spark, odd_dir, str(tmp_path)).collect()
    }
    out_of_fold = sorted(spark.read.parquet(f"{tmp_path}/out_of_fold").collect())
    test_predictions = sorted(spark.read.parquet(f"{tmp_path}/probabilities").collect())
    labelled = load_bookings(odd_dir)
    for fold in range(-1, 5):
        train = [row for row in labelled if row["row_no"] % 5 != fold]
        held_out = [row for row in labelled if row["row_no"] % 5 == fold] or read_rows(
            odd_dir, "booking_test"
        )
        terms = one_hot_terms(train, train, WIDE_BOOKING.inputs)
        labels = np.array([row["label"] for row in train])
        design = np.array(list(terms.values()), float).T
        eval_design = np.vstack(
            [np.eye(len(terms)), one_hot_design(train, held_out, WIDE_BOOKING.inputs)]
        )
        balanced_weights = len(labels) / (2 * np.bincount(labels)[labels])
        fold_predictions = (
            test_predictions
            if fold < 0
            else [row for row in out_of_fold if row.row_no % 5 == fold]
        )
        for model, c, weights in ("logistic_binary", 1.2, 1.0), (
            "logistic_balanced",
            0.9,
            balanced_weights,
        ):
            expected_probs = brute_force.logistic(
                design, labels, eval_design, c, weights
            )
            for (term, values), prob in zip(terms.items(), expected_probs):
                count = len(train) if term[0] == "number" else sum(values)
                odds = prob / (1 - prob)
                assert coefficients.pop((model, fold, *term)) == pytest.approx(
                    (count, np.log(odds), odds), abs=1e-3
                )
            actual_probs = [
                row.probability for row in fold_predictions if row.model == model
            ]
            assert actual_probs == pytest.approx(expected_probs[len(terms) :], abs=1e-5)
    assert not coefficients
    assert not any(
        fit["warning"] or fit["error"]
        for fit in json.loads((tmp_path / "report.json").read_text())
    )


def test_single_class_fit_has_no_coefficients(spark):
    df = make_address_data(spark, 2, 100).selectExpr(
        "*", f"if({LABEL} = 1, 0, int({ROW} % 2)) AS {FOLD}"
    )
    tables, fits = Experiment(
        INPUTS.gather(df), 2, [2], for_new_rows=True
    ).coefficients(LOGISTIC_LEARNERS[:1], 2)
    assert {row.fold for row in tables.terms.collect()} == {-1, 1}
    assert {row.column_name for row in tables.terms.collect()} == {
        "",
        "reading",
        "twice",
        "town",
        "street",
    }
    assert "only one class" in fits[0]["plain"].error
    assert tables.score(df).count() == df.where(f"{FOLD} = 1").count()


def test_hessian_of_sparse_rows_is_exact_without_dense_copy():
    rng = np.random.default_rng(0)
    row_count = 10_000
    width = 502
    design = Design(
        rng.normal(size=(row_count, 2)),
        rng.integers(0, 250, (row_count, 2)) + [2, 252],
        width,
    )
    # One numeric feature is outside the dense Hessian block, and slots of both categorical columns share its indices.
    head_indices = np.concatenate([[1, 0], rng.integers(2, 300, width - 2), [300]])
    request = linear_solver.Request(
        None, 0, np.array([0.5]), np.zeros((1, width + 1)), head_indices
    )
    sums = list(map(np.zeros, request.shapes))
    tracemalloc.start()
    try:
        request.add(design, np.zeros(row_count), sums)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    dense = np.eye(301)[head_indices[design.slots]].sum(axis=1)
    dense[:, 1], dense[:, 300] = design.numbers[:, 0], 1
    np.testing.assert_allclose(sums[3][0], 0.5 * dense.T @ dense, atol=1e-9)
    assert peak_bytes < dense.nbytes / 4


def test_gradient_accumulation_stays_fast_for_unpickled_arrays():
    original = np.ones((1, 20_000))
    slots = np.random.default_rng(0).integers(0, 99, (20_000, 40))

    def time_scatter_add(values):
        def run_scatter_add():
            linear_solver._scatter_add(
                values, np.zeros((len(slots), 0)), slots, np.zeros((1, 100))
            )

        return min(
            timeit.repeat(run_scatter_add, timer=time.thread_time, number=2, repeat=7)
        )

    assert time_scatter_add(
        pickle.loads(pickle.dumps(original, pickle.HIGHEST_PROTOCOL))
    ) < 4 * time_scatter_add(original)
