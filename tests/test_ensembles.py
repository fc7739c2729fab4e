import json
from dataclasses import dataclass, replace

import numpy as np
import pytest

from foldwright import ModelSizes
from foldwright.errors import ModellingError
from foldwright.jobs import models
from foldwright.models import ensembles
from foldwright.models.catalog import (
    MEDIUM_TABLE_LIMITS,
    fast_candidates,
    safe_candidates,
    standard_candidates,
)
from foldwright.models.experiment import Experiment
from foldwright.models.leaderboard import cross_validate
from foldwright.models.linear import Logistic
from foldwright.models.preprocessing import Inputs
from foldwright.schema import FOLD, LABEL, SPLIT
from tests.support import collect_ordered, table
from tests.test_models import load_bookings

TRAIN_ROWS = 400
MINIMAL_MODEL_SIZES = ModelSizes(
    trees=3, forest_depth=3, extra_depth=3, rounds=2, boost_depth=2
)


@dataclass(frozen=True)
class FailingLearner(Logistic):
    """Test learner that raises ``MemoryError`` on training sets of at least ``breaks_at`` rows."""

    breaks_at: int = 0

    def objective(self, reader, labels):
        if labels.row_count >= self.breaks_at:
            raise MemoryError("made-up failure")
        return super().objective(reader, labels)


WORKING_LEARNER = Logistic("sound", 1.0, 10)
DUPLICATE_LEARNER = replace(WORKING_LEARNER, name="twin")
FAILING_LEARNER = FailingLearner("broken", 1.0, 10)
REFIT_FAILING_LEARNER = FailingLearner(
    "breaks_on_refit", 0.01, 10, breaks_at=TRAIN_ROWS
)


@pytest.fixture(scope="module")
def parties(spark):
    """Return groups of four rows that share a label, with one noisy numeric feature per row."""
    rng = np.random.default_rng(2)
    rows = [
        (f"{n // 4}_{n}", n // 4 % 2 * 3 + rng.normal(), n // 4 % 2, "train")
        for n in range(TRAIN_ROWS + 200)
    ]
    rows[TRAIN_ROWS:] = [
        (code, reading, None, "test") for code, reading, _, _ in rows[TRAIN_ROWS:]
    ]
    return table(
        spark, f"code string, reading double, {LABEL} int, {SPLIT} string", rows
    )


@pytest.fixture(scope="module")
def experiment(parties):
    return Experiment(
        Inputs(["reading"], []).gather(parties), 2, [4, ensembles.TUNING_FOLDS]
    )


@pytest.fixture(scope="module")
def leaderboard(experiment):
    return cross_validate(
        experiment,
        [FAILING_LEARNER, WORKING_LEARNER, DUPLICATE_LEARNER, REFIT_FAILING_LEARNER],
        4,
    )


@pytest.fixture(scope="module")
def blend(experiment, leaderboard, parties):
    return ensembles.fit_full_blend(experiment, leaderboard, parties, policy="stable")


def test_failing_candidate_is_reported_and_skipped(experiment, leaderboard):
    assert (leaderboard.candidates[0].score, leaderboard.candidates[0].error) == (
        None,
        "MemoryError: made-up failure",
    )
    ranked = [candidate.name for candidate in leaderboard.ranked]
    assert "broken" not in ranked
    assert ranked.index("sound") + 1 == ranked.index("twin")
    assert set(
        collect_ordered(experiment.out_of_fold([FAILING_LEARNER], 4).table, "broken")
    ) == {None}
    with pytest.raises(ModellingError, match="every candidate failed"):
        cross_validate(experiment, [FAILING_LEARNER], 4)


def test_warns_when_fit_does_not_converge(experiment):
    learners = [Logistic("hasty", 1.0, 1), Logistic("patient", 1.0, 500)]
    unconverged, converged = cross_validate(experiment, learners, 3).candidates
    assert (unconverged.warning, converged.warning) == (
        "not converged after 1 iterations",
        None,
    )


def test_multi_seed_experiment_matches_standalone_runs(parties):
    features_df = Inputs(["reading"], ["party"]).gather(
        parties.selectExpr("*", "left(code, 2) AS party")
    )
    fold_counts = {7: [4, 3], 8: [2]}
    learner = Logistic("linear", 1.0, 500)
    shared_experiment = Experiment(
        features_df, 2, fold_counts[7], 7, other_seeds={8: fold_counts[8]}
    )
    for seed, counts in fold_counts.items():
        shared_df = (
            shared_experiment.with_seed(seed).out_of_fold([learner], counts[-1]).table
        )
        standalone_df = (
            Experiment(features_df, 2, counts, seed)
            .out_of_fold([learner], counts[-1])
            .table
        )
        assert collect_ordered(shared_df, FOLD) == collect_ordered(standalone_df, FOLD)
        assert collect_ordered(shared_df, "linear") == pytest.approx(
            collect_ordered(standalone_df, "linear"), abs=1e-4
        )


def test_full_blend_compares_all_configs_and_detects_group_column(blend):
    assert list(blend.configs) == ["blend_sq", "blend_cube", "stack", "stack_blend"]
    assert (
        blend.accuracy
        == max(config.accuracy for config in blend.configs.values())
        > 0.9
    )
    assert (blend.threshold, blend.consensus.column) == (0.5, "code")


def test_stack_falls_back_to_blend_when_member_refit_fails(experiment, blend, parties):
    predictions_df, fallback = ensembles.predict(
        experiment, replace(blend, config="stack"), parties
    )
    assert (fallback.config, list(fallback.scores)) == ("blend_sq", ["sound", "twin"])
    assert (
        np.mean(
            collect_ordered(predictions_df, "prediction") == np.arange(200) // 4 % 2
        )
        > 0.9
    )


def test_predict_raises_when_all_member_refits_fail(experiment, blend, parties):
    failing_blend = replace(
        blend,
        members=[
            member
            for member in blend.members
            if member.learner == REFIT_FAILING_LEARNER
        ],
    )
    with pytest.raises(ModellingError, match="refitting failed"):
        ensembles.predict(experiment, failing_blend, parties)


def test_predictor_raises_with_reason_when_all_models_fail(experiment):
    with pytest.raises(
        ModellingError,
        match=r"refitting failed: MemoryError: made-up failure \(broken\)",
    ):
        experiment.predictor(FAILING_LEARNER)


def test_single_candidate_is_not_blended(experiment, leaderboard, parties):
    shortlist = replace(leaderboard, candidates=leaderboard.candidates[:2])
    fast = ensembles.fast_blend(experiment, shortlist)
    full = ensembles.fit_full_blend(experiment, shortlist, parties)
    assert (fast.config, full.config, full.threshold, full.accuracy) == (
        "single",
        "single",
        0.5,
        None,
    )
    assert fast.accuracy > 0.9


def test_candidate_lists_have_expected_sizes_and_hyperparameters():
    shapes = [(50_000, 1200), (50_001, 1), (1, 1201)]
    assert [
        len(standard_candidates("binary", MEDIUM_TABLE_LIMITS.admits(*shape)))
        for shape in shapes
    ] == [7, 5, 5]
    assert [learner.rounds for learner in fast_candidates("multiclass", True)[2:]] == [
        180,
        240,
    ]
    assert [
        (learner.c, learner.max_iterations)
        for learner in safe_candidates("binary", True)
    ] == [(1.0, 1500)]


def test_all_booking_candidates_beat_majority_class_baseline(spark, data_dir, tmp_path):
    rows = models.model_leaderboard(spark, data_dir, str(tmp_path)).collect()
    cancellation_rate = np.mean([row["label"] for row in load_bookings(data_dir)])
    assert all(
        max(cancellation_rate, 1 - cancellation_rate) + 0.05 < row.score < 0.85
        for row in rows
    )
    assert [
        row.rank_no for row in sorted(rows, key=lambda row: (-row.score, row.list_pos))
    ] == [1, 2, 3, 4, 5, 6, 7]
    report_entries = json.loads((tmp_path / "report.json").read_text())["candidates"]
    assert [np.mean(entry["fold_scores"]) for entry in report_entries] == pytest.approx(
        [row.score for row in rows]
    )
