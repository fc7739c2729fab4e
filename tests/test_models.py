"""Compare linear models with exact reference solutions and evaluate tree models on holdout rows."""

from collections import Counter

import numpy as np
import pytest

from foldwright.jobs import models, scoring, streams
from foldwright.jobs.tables import BOOKING, LISTING, RISK_SCORES, TICKET
from foldwright.models import linear_solver
from foldwright.operators.folds import assign_folds
from foldwright.operators.frames import create_local_table
from foldwright.schema import FOLD, LABEL, ROW
from tests import brute_force
from tests.brute_force import finite_or_none, one_hot_design, to_number
from tests.support import collect_ordered, read_rows


def build_design_matrices(train, test, domain):
    labels = np.array([row["label"] for row in train])
    return (
        one_hot_design(train, train, domain.inputs),
        labels,
        one_hot_design(train, test, domain.inputs),
    )


def load_bookings(input_dir):
    return brute_force.labelled_bookings(read_rows(input_dir, "booking_train"))


def load_listings(input_dir):
    return brute_force.labelled_listings(read_rows(input_dir, "listing_train"))


@pytest.mark.parametrize(
    ("job", "tables"),
    [(models.logistic_binary, "data_dir"), (streams.score_stream, "odd_dir")],
)
def test_logistic_regression_matches_reference(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    expected = brute_force.logistic(
        *build_design_matrices(
            load_bookings(input_dir), read_rows(input_dir, "booking_test"), BOOKING
        ),
        c=1.2,
    )
    rows = sorted(job(spark, input_dir).collect())
    assert [row.probability for row in rows] == pytest.approx(expected, rel=1e-5)
    assert [row[-1] in (1, "True") for row in rows] == [
        row.probability >= 0.5 for row in rows
    ]


def test_balanced_logistic_regression_matches_reference(spark, odd_dir):
    x_train, labels, x_test = build_design_matrices(
        load_bookings(odd_dir), read_rows(odd_dir, "booking_test"), BOOKING
    )
    expected = brute_force.logistic(
        x_train, labels, x_test, 0.9, len(labels) / (2 * np.bincount(labels)[labels])
    )
    rows = sorted(models.logistic_balanced(spark, odd_dir).collect())
    assert [row.probability for row in rows] == pytest.approx(expected, rel=1e-5)


def test_multinomial_regression_matches_reference(spark, data_dir):
    tickets = [
        row
        for row in read_rows(data_dir, "ticket_train")
        if row["queue_no"] is not None
    ]
    queues = sorted({row["queue_no"] for row in tickets})
    labelled = [row | {"label": queues.index(row["queue_no"])} for row in tickets]
    expected = brute_force.multinomial(
        *build_design_matrices(labelled, read_rows(data_dir, "ticket_test"), TICKET)
    )
    rows = sorted(models.logistic_multiclass(spark, data_dir).collect())
    assert [row.probability for row in rows] == pytest.approx(
        expected.ravel(), rel=1e-5
    )
    assert [row.queue_no for row in rows if row.is_predicted] == [
        queues[index] for index in expected.argmax(axis=1)
    ]


@pytest.mark.parametrize("head_cells", [linear_solver.HEAD_CELLS, 16])
def test_ridge_regression_matches_reference_regardless_of_head_size(
    spark, odd_dir, monkeypatch, head_cells
):
    monkeypatch.setattr(linear_solver, "HEAD_CELLS", head_cells)
    expected = brute_force.ridge(
        *build_design_matrices(
            load_listings(odd_dir), read_rows(odd_dir, "listing_test"), LISTING
        )
    )
    rows = sorted(models.ridge_regression(spark, odd_dir).collect())
    assert [row.prediction for row in rows] == pytest.approx(expected, rel=1e-6)


def test_cross_validation_refits_preprocessing_and_model_per_fold(spark, odd_dir):
    rows = load_listings(odd_dir)
    expected = []
    for fold in range(3):
        holdout = [row for row in rows if row["row_no"] % 3 == fold]
        predictions = brute_force.ridge(
            *build_design_matrices(
                [row for row in rows if row["row_no"] % 3 != fold], holdout, LISTING
            )
        )
        expected.append(
            (
                fold,
                len(holdout),
                -np.sqrt(
                    np.mean((predictions - [row["label"] for row in holdout]) ** 2)
                ),
            )
        )
    mean_score = np.mean([score for _, _, score in expected])
    assert np.array(
        sorted(models.cross_validate(spark, odd_dir).collect())
    ) == pytest.approx(
        np.array([(*fold_result, mean_score) for fold_result in expected])
    )


def test_out_of_fold_predictions_use_models_trained_on_other_folds(spark, data_dir):
    labelled = load_bookings(data_dir)
    predictions = sorted(models.oof_predictions(spark, data_dir).collect())
    boosted_rows = predictions[::2]
    linear_rows = predictions[1::2]
    assert [(row.row_no, row.label) for row in linear_rows] == [
        (row["row_no"], row["label"]) for row in labelled
    ]
    assert [row.fold for row in boosted_rows] == [row.fold for row in linear_rows]
    for fold in range(5):
        train, holdout = (
            [
                booking
                for booking, row in zip(labelled, linear_rows)
                if (row.fold == fold) == is_holdout
            ]
            for is_holdout in (False, True)
        )
        expected = brute_force.logistic(
            *build_design_matrices(train, holdout, BOOKING), c=1.2
        )
        assert [
            row.probability for row in linear_rows if row.fold == fold
        ] == pytest.approx(expected, rel=1e-3)
    assert (
        accuracy_gain_over_majority(
            [(int(row.probability >= 0.5), row.label) for row in boosted_rows]
        )
        > 0.05
    )


def test_stacking_selects_best_regularization_and_matches_reference(spark, odd_dir):
    def build_design(rows):
        return np.array(
            [[1, *(finite_or_none(row[name]) for name in RISK_SCORES)] for row in rows],
            dtype=float,
        )

    complete_rows = [
        row for row in load_bookings(odd_dir) if not np.isnan(build_design([row])).any()
    ]
    rows = sorted(scoring.stack_models(spark, odd_dir).collect())
    labels = np.array([row["label"] for row in complete_rows])
    x_test = build_design(read_rows(odd_dir, "booking_test"))
    labels_df = create_local_table(
        spark,
        [(row["row_no"], row["label"]) for row in complete_rows],
        f"{ROW} bigint, {LABEL} int",
    )
    folds = np.array(
        collect_ordered(assign_folds(labels_df, 4, seed=43, stratified=True)[0], FOLD)
    )
    x_train = build_design(complete_rows)

    def compute_accuracy(c, is_holdout):
        return np.mean(
            (
                brute_force.logistic(
                    x_train[~is_holdout], labels[~is_holdout], x_train[is_holdout], c
                )
                >= 0.5
            )
            == labels[is_holdout]
        )

    best_c = max(
        (0.5, 1.0, 2.0),
        key=lambda c: np.mean(
            [compute_accuracy(c, folds == fold) for fold in range(4)]
        ),
    )
    assert {row.chosen_c for row in rows} == {best_c}
    expected = brute_force.logistic(x_train, labels, x_test, best_c)
    assert np.array([row.probability for row in rows], dtype=float) == pytest.approx(
        expected, rel=1e-4, nan_ok=True
    )


def accuracy_gain_over_majority(pairs):
    majority_count = Counter(label for _, label in pairs).most_common(1)[0][1]
    return (
        sum(prediction == label for prediction, label in pairs) - majority_count
    ) / len(pairs)


def held_out_pairs(rows, labels_by_row, input_dir, domain):
    """Assert that exactly the expected rows were scored, then return the holdout (prediction, label) pairs."""
    expected_keys = [("holdout", row_no) for row_no in labels_by_row if row_no % 7 == 0]
    expected_keys += [
        ("test", row["row_no"]) for row in read_rows(input_dir, f"{domain.name}_test")
    ]
    assert sorted((row.split, row.row_no) for row in rows) == expected_keys
    return [
        (row.prediction, labels_by_row[row.row_no])
        for row in rows
        if row.split == "holdout"
    ]


@pytest.mark.parametrize(
    "job",
    [
        models.random_forest_binary,
        models.hist_boost_binary,
        models.gradient_boost_binary,
    ],
)
def test_cancellation_tree_models_beat_majority_baseline(spark, data_dir, job):
    labels_by_row = {row["row_no"]: row["label"] for row in load_bookings(data_dir)}
    rows = job(spark, data_dir).collect()
    assert all(row.prediction == (row.probability >= 0.5) for row in rows)
    for setting in {row.asDict().get("setting") for row in rows}:
        setting_rows = [row for row in rows if row.asDict().get("setting") == setting]
        assert (
            accuracy_gain_over_majority(
                held_out_pairs(setting_rows, labels_by_row, data_dir, BOOKING)
            )
            > 0.05
        )


@pytest.mark.parametrize(
    "job",
    [
        models.extra_trees_classifier,
        models.hist_boost_multiclass,
        models.gradient_boost_multiclass,
    ],
)
def test_ticket_routing_tree_models_beat_majority_baseline(spark, data_dir, job):
    labels_by_row = {
        row["row_no"]: row["queue_no"]
        for row in read_rows(data_dir, "ticket_train")
        if row["queue_no"] is not None
    }
    rows = job(spark, data_dir).collect()
    assert all(0 < row.probability <= 1 for row in rows)
    assert (
        accuracy_gain_over_majority(
            held_out_pairs(rows, labels_by_row, data_dir, TICKET)
        )
        > 0.2
    )


@pytest.mark.parametrize(
    "job",
    [
        models.extra_trees_regressor,
        models.hist_boost_regressor,
        models.gradient_boost_regressor,
    ],
)
def test_rent_tree_models_beat_mean_baseline(spark, data_dir, job):
    labels_by_row = {
        row["row_no"]: to_number(row["rent"])
        for row in read_rows(data_dir, "listing_train")
    }
    pairs = held_out_pairs(
        job(spark, data_dir).collect(), labels_by_row, data_dir, LISTING
    )
    predictions, labels = np.array([pair for pair in pairs if pair[1] is not None]).T
    assert np.sqrt(np.mean((predictions - labels) ** 2)) < 0.75 * labels.std()
