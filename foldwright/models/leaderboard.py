"""Cross-validation and ranking of candidate learners."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from foldwright.errors import ModellingError, summarise
from foldwright.functions.sql import quote
from foldwright.models.catalog import Learner
from foldwright.models.experiment import Experiment, prediction
from foldwright.operators.frames import aggregate
from foldwright.operators.metrics import accuracy, neg_rmse
from foldwright.schema import FOLD


@dataclass(frozen=True)
class Candidate:
    """A learner's cross-validation results.

    ``score`` is the unweighted mean of the fold scores, or None if the learner failed. ``steps`` holds
    the number of solver iterations (linear models) or boosting rounds (boosted models) for each fold.
    """

    learner: Learner
    score: float | None
    fold_scores: list[float | None]
    seconds: float
    error: str | None
    warning: str | None
    steps: list[int | None]

    @property
    def name(self) -> str:
        return self.learner.name


@dataclass(frozen=True)
class Leaderboard:
    """The candidates in input order, and the row count of each non-empty fold."""

    candidates: list[Candidate]
    fold_sizes: dict[int, int]

    @property
    def ranked(self) -> list[Candidate]:
        """The successful candidates, sorted by descending score. Ties keep their input order."""
        return sorted(
            (entry for entry in self.candidates if entry.error is None),
            key=lambda entry: -entry.score,
        )


def cross_validate(
    experiment: Experiment, learners: Sequence[Learner], fold_count: int
) -> Leaderboard:
    """Score learners by accuracy, or negative RMSE for regression. Raise ``ModellingError`` only if all fail."""
    oof_results = experiment.out_of_fold(learners, fold_count)
    if all(learner.name in oof_results.errors for learner in learners):
        raise ModellingError(f"every candidate failed: {summarise(oof_results.errors)}")

    metric = accuracy if experiment.class_count else neg_rmse
    metric_exprs = {
        learner.name: metric(prediction(quote(learner.name), experiment.class_count))
        for learner in learners
    }
    folds = sorted(
        aggregate(
            oof_results.table, [FOLD], {"_size": "count(*)"} | metric_exprs
        ).collect()
    )
    candidates = []
    for learner in learners:
        fold_scores = [fold[learner.name] for fold in folds]
        error = oof_results.errors.get(learner.name)
        score = None if error else fmean(fold_scores)
        seconds = oof_results.seconds[learner.name]
        warning = oof_results.warnings.get(learner.name)
        candidates.append(
            Candidate(
                learner,
                score,
                fold_scores,
                seconds,
                error,
                warning,
                oof_results.steps[learner.name],
            )
        )
    return Leaderboard(candidates, {fold[FOLD]: fold["_size"] for fold in folds})
