"""Fit multiple learners on multiple training sets, isolating failures to the affected fit."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress, cycle

from pyspark.sql import DataFrame

from foldwright.concurrency import map_concurrently, run_concurrently
from foldwright.errors import ModellingError, summarize_error
from foldwright.models.boosting import BoostedModel, Boosting, fit_boosting
from foldwright.models.catalog import Learner
from foldwright.models.extra_trees import ExtraTrees
from foldwright.models.forests import ForestModel, grow_forest
from foldwright.models.linear import (
    LinearModel,
    Logistic,
    Ridge,
    WideLinearModel,
    build_linear_model,
)
from foldwright.models.linear_solver import Solution, solve
from foldwright.models.random_forest import RandomForest
from foldwright.models.sharded_solver import ShardedSolution, solve_sharded
from foldwright.models.shared_design import prepare_compact_scans
from foldwright.models.training import TrainingSet
from foldwright.models.vectors import Packer

logger = logging.getLogger(__name__)

FittedModel = LinearModel | WideLinearModel | ForestModel | BoostedModel


@dataclass(frozen=True)
class FitResult:
    """A fitted model, or the error that prevented it. Fits overlap, so ``seconds`` does not sum to wall-clock time.

    ``steps`` counts a linear model's iterations or a boosted model's rounds.
    """

    model: FittedModel | None
    seconds: float = 0.0
    error: str | None = None
    warning: str | None = None
    steps: int | None = None
    solution: Solution | ShardedSolution | None = None


def fit_all(
    sets: Sequence[TrainingSet], learners: Sequence[Learner]
) -> list[dict[str, FitResult]]:
    """Return each training set's fit results, keyed by learner name. The sets must be views of the same blocks."""
    results: list[dict[str, FitResult]] = [{} for _ in sets]
    trainable = []
    for training, set_results in zip(sets, results):
        try:
            training.labels.require_learnable()
            trainable.append((training, set_results))
        except ModellingError as error:
            set_results |= {
                learner.name: FitResult(None, 0.0, summarize_error(error))
                for learner in learners
            }
    if not trainable:
        return results

    spark = sets[0].spark
    trainable_sets, trainable_results = zip(*trainable)
    boosters = [learner for learner in learners if isinstance(learner, Boosting)]
    linear = [learner for learner in learners if isinstance(learner, Logistic | Ridge)]
    forests = [
        learner
        for learner in learners
        if isinstance(learner, RandomForest | ExtraTrees)
    ]
    with sets[0].blocks.cached():
        results_by_family = run_concurrently(
            spark,
            partial(_fit_with_shared_scans, _fit_boosters, trainable_sets, boosters),
            partial(_fit_with_shared_scans, _fit_linear, trainable_sets, linear),
            *(
                partial(
                    map_concurrently,
                    spark,
                    partial(_fit_forest, learner),
                    trainable_sets,
                )
                for learner in forests
            ),
        )
    for family_results in results_by_family:
        for set_results, new_results in zip(trainable_results, family_results):
            set_results |= new_results
    return results


def _try_fit(name: str, fit: Callable[[], FitResult]) -> FitResult:
    start_time = time.monotonic()
    try:
        result = fit()
    except Exception as error:
        logger.warning("Fitting %s failed", name, exc_info=True)
        result = FitResult(None, error=summarize_error(error))
    return replace(result, seconds=time.monotonic() - start_time)


def _fit_with_shared_scans(
    fit: Callable[..., list[list[FitResult]]],
    sets: Sequence[TrainingSet],
    learners: Sequence[Learner],
) -> list[dict[str, FitResult]]:
    """Fit all models in one batch, apportioning elapsed time by step count. On failure, fit each individually."""
    if not learners:
        return []

    def fit_single(training: TrainingSet, learner: Learner) -> FitResult:
        return _try_fit(learner.name, lambda: fit([training], [learner])[0][0])

    start_time = time.monotonic()
    try:
        results = fit(sets, learners)
    except Exception:
        logger.warning("Fitting in shared scans failed", exc_info=True)
        return map_concurrently(
            sets[0].spark,
            lambda training: {
                learner.name: fit_single(training, learner) for learner in learners
            },
            sets,
        )
    elapsed = time.monotonic() - start_time

    def add_timings(set_results: list[FitResult]) -> dict[str, FitResult]:
        seconds_per_step = elapsed / sum(1 + result.steps for result in set_results)
        return {
            learner.name: replace(result, seconds=seconds_per_step * (1 + result.steps))
            for learner, result in zip(learners, set_results)
        }

    return list(map(add_timings, results))


def _fit_boosters(
    sets: Sequence[TrainingSet], learners: Sequence[Boosting]
) -> list[list[FitResult]]:
    return [
        [FitResult(model, steps=len(model.rounds)) for model in models]
        for models in fit_boosting(sets, learners)
    ]


def _fit_linear(
    sets: Sequence[TrainingSet], learners: Sequence[Logistic | Ridge]
) -> list[list[FitResult]]:
    """Fit models small enough to broadcast in shared scans, and the rest sequentially with the sharded solver."""

    def build_result(
        training: TrainingSet, solution: Solution | ShardedSolution
    ) -> FitResult:
        warning = (
            None
            if solution.converged
            else f"not converged after {solution.iterations} iterations"
        )
        return FitResult(
            build_linear_model(training, solution),
            warning=warning,
            steps=solution.iterations,
            solution=solution,
        )

    blocks = sets[0].blocks
    objectives = [
        learner.objective(training.reader, training.labels)
        for training in sets
        for learner in learners
    ]
    broadcast_mask = [
        objective.size <= learner.max_broadcast
        for objective, learner in zip(objectives, cycle(learners))
    ]
    broadcastable = list(compress(objectives, broadcast_mask))
    shared_solutions = iter(
        solve(blocks.summarise, broadcastable, partial(prepare_compact_scans, blocks))
        if broadcastable
        else ()
    )
    solutions = (
        next(shared_solutions) if can_broadcast else solve_sharded(blocks, objective)
        for objective, can_broadcast in zip(objectives, broadcast_mask)
    )
    return [
        [build_result(training, next(solutions)) for _ in learners] for training in sets
    ]


def _fit_forest(
    learner: RandomForest | ExtraTrees, training: TrainingSet
) -> dict[str, FitResult]:
    return {
        learner.name: _try_fit(
            learner.name, lambda: FitResult(grow_forest(learner, training))
        )
    }


def score_rows(
    encoded: DataFrame, packer: Packer, models: Mapping[str, FittedModel]
) -> DataFrame:
    """Add a prediction column per model: a regression estimate, the probability of label 1, or per-class probabilities.

    All feature packing and booster scoring share one projection, so rows make a single round trip to Python.
    """
    inputs = {}
    for name, model in models.items():
        inputs |= model.inputs(packer, name)
    scored_df = encoded.withColumns(inputs)
    for name, model in models.items():
        scored_df = model.score(scored_df, name)
    return scored_df
