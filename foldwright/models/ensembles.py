"""Three strategies for predicting from a leaderboard: the best single model, a fast blend and a full blend.

Ensemble selection needs only out-of-fold scores. Members are refitted in ``predict``, so a search
incurs the refit cost only once, for the selected ensemble.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from foldwright.errors import ModellingError, summarize_error, summarise
from foldwright.functions.sql import quote
from foldwright.models.catalog import Learner
from foldwright.models.experiment import Experiment, Predictor, prediction
from foldwright.models.leaderboard import Candidate, Leaderboard
from foldwright.models.stacking import StackingModel, fit_stack
from foldwright.operators import blending
from foldwright.operators.consensus import (
    Grouping,
    choose_grouping,
    apply_group_consensus,
    measure_groupings,
)
from foldwright.operators.folds import default_fold_count
from foldwright.operators.frames import project
from foldwright.operators.metrics import predict_class
from foldwright.operators.thresholds import (
    FAST_BLEND_RULE,
    DEFAULT_THRESHOLD,
    SINGLE_MODEL_RULE,
    TuningResult,
    TuningRule,
    apply_policy,
    collect_sweeps,
)
from foldwright.schema import LABEL, ROW, SPLIT, TRAIN
from foldwright.workspace import materialize

SINGLE = "single"
FAST_BLEND = "fast_blend"

TUNING_FOLDS = 3
FAST_BLEND_MEMBERS = 4
FULL_BLEND_MEMBERS = 5

_WEIGHT_POWERS = {SINGLE: 1, FAST_BLEND: 1, blending.BLEND_CUBE: 3}


@dataclass(frozen=True)
class Ensemble:
    """The member models, their blending configuration, and the out-of-fold accuracy if measured.

    The accuracy is slightly optimistic because it is measured on the rows used to select the ensemble.
    """

    members: list[Candidate]
    config: str = SINGLE
    threshold: float = DEFAULT_THRESHOLD
    accuracy: float | None = None
    stack: StackingModel | None = None
    configs: dict[str, TuningResult] = field(default_factory=dict)
    consensus: Grouping | None = None
    notes: list[str] = field(default_factory=list)
    refit_steps: dict[str, int | None] = field(default_factory=dict)

    @property
    def learners(self) -> list[Learner]:
        return [member.learner for member in self.members]

    @property
    def scores(self) -> dict[str, float]:
        return {member.name: member.score for member in self.members}

    @property
    def output(self) -> str:
        """The SQL expression that combines the members' score columns."""
        if self.config == SINGLE:
            return quote(self.members[0].name)
        if self.config == FAST_BLEND:
            return blending.weighted_blend(self.scores, 1)
        return self.full_blend_outputs[self.config]

    @property
    def full_blend_outputs(self) -> dict[str, str]:
        return blending.blend_configs(
            self.scores, self.stack.probability if self.stack else None
        )

    def summary(self) -> dict:
        weights = blending.blend_weights(
            self.scores, _WEIGHT_POWERS.get(self.config, 2)
        )
        return vars(self) | {"members": self.scores, "weights": weights}


@dataclass(frozen=True)
class Decision:
    """The decision rule that converts an ensemble's ``output`` into a ``prediction``."""

    class_count: int
    threshold: float
    consensus: Grouping | None

    def apply(self, output_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        if self.consensus is not None:
            output_df = _with_consensus(output_df, raw_df, self.consensus)
        is_binary = self.class_count == 2
        prediction_expr = (
            predict_class("output", self.threshold)
            if is_binary
            else prediction("output", self.class_count)
        )
        return project(
            output_df, [SPLIT, ROW, "output"], {"prediction": prediction_expr}
        )


def select_best_model(experiment: Experiment, leaderboard: Leaderboard) -> Ensemble:
    """Select the top candidate and tune its threshold on out-of-fold scores."""
    return _tune_ensemble_threshold(
        experiment, Ensemble(leaderboard.ranked[:1]), SINGLE_MODEL_RULE
    )


def fast_blend(experiment: Experiment, leaderboard: Leaderboard) -> Ensemble:
    """Blend the top candidates, weighted by accuracy, and tune the threshold on out-of-fold scores."""
    members = leaderboard.ranked[:FAST_BLEND_MEMBERS]
    if len(members) < 2:
        return select_best_model(experiment, leaderboard)
    return _tune_ensemble_threshold(
        experiment, Ensemble(members, FAST_BLEND), FAST_BLEND_RULE
    )


def _tune_ensemble_threshold(
    experiment: Experiment, ensemble: Ensemble, rule: TuningRule
) -> Ensemble:
    if experiment.labelled_rows < rule.min_labelled:
        return ensemble
    scores = experiment.out_of_fold(ensemble.learners, TUNING_FOLDS)
    (sweep,) = collect_sweeps(scores.table, {ensemble.config: ensemble.output}).values()
    tuning_result = rule.tune_with_evidence(sweep, experiment.labelled_rows)
    return replace(
        ensemble, threshold=tuning_result.threshold, accuracy=tuning_result.accuracy
    )


def fit_full_blend(
    experiment: Experiment,
    leaderboard: Leaderboard,
    raw_df: DataFrame,
    policy: str = "auto",
) -> Ensemble:
    """Select the best of two weighted blends, a stacking model and a stack-blend combination.

    Group consensus is enabled if labels agree within groups. ``raw_df`` holds the experiment's rows
    with their original text columns and ``_label``.
    """
    blend = Ensemble(leaderboard.ranked[:FULL_BLEND_MEMBERS])
    single_model = Ensemble(blend.members[:1])
    if len(blend.members) < 2:
        return replace(single_model, notes=["too few members to blend"])
    member_names = list(blend.scores)
    scores = experiment.out_of_fold(
        blend.learners, default_fold_count(experiment.labelled_rows)
    )
    if not blending.measure_coverage(scores.table, member_names).is_enough_to_blend:
        return replace(
            single_model, notes=["too few complete out-of-fold rows to blend"]
        )

    complete_df = blending.complete_rows(scores.table, member_names)
    try:
        blend = replace(blend, stack=fit_stack(complete_df, member_names))
    except Exception as error:
        blend = replace(blend, notes=[f"no stack: {summarize_error(error)}"])
    tuning_results = blending.tune_configs(complete_df, blend.full_blend_outputs)
    config = blending.select_best_config(tuning_results)
    return replace(
        blend,
        config=config,
        threshold=apply_policy(tuning_results[config].threshold, policy),
        accuracy=tuning_results[config].accuracy,
        configs=tuning_results,
        consensus=choose_grouping(
            measure_groupings(
                raw_df.where(f"{SPLIT} = '{TRAIN}' AND {LABEL} IS NOT NULL")
            )
        ),
    )


def predict(
    experiment: Experiment, ensemble: Ensemble, raw_df: DataFrame
) -> tuple[DataFrame, Ensemble]:
    """Refit the members and return per-row ``output`` and ``prediction``, plus the ensemble actually used."""
    scores = experiment.refit(ensemble.learners)
    if ensemble.config != SINGLE:
        ensemble = _drop_failed_members(
            ensemble,
            blending.measure_coverage(
                scores.table, list(ensemble.scores)
            ).gapless_members,
        )
        if ensemble.config == SINGLE:
            scores = experiment.refit(ensemble.learners)
    if ensemble.config == SINGLE and scores.errors:
        raise ModellingError(f"refitting failed: {summarise(scores.errors)}")

    notes = [*ensemble.notes, *filter(None, [summarise(scores.warnings)])]
    ensemble = replace(
        ensemble,
        notes=notes,
        refit_steps={name: steps for name, (steps,) in scores.steps.items()},
    )
    output_df = project(scores.table, [SPLIT, ROW], {"output": ensemble.output})
    return (
        Decision(experiment.class_count, ensemble.threshold, ensemble.consensus).apply(
            output_df, raw_df
        ),
        ensemble,
    )


def train(experiment: Experiment, ensemble: Ensemble) -> tuple[Predictor, Ensemble]:
    """Refit the members and return a reusable predictor that combines them, plus the ensemble actually used."""
    predictor = experiment.predictor(*ensemble.learners)
    ensemble = _drop_failed_members(ensemble, list(predictor.models))
    return replace(predictor, combined=ensemble.output), ensemble


def _drop_failed_members(
    ensemble: Ensemble, successful_names: Sequence[str]
) -> Ensemble:
    """Return the ensemble without the members that failed to refit or score the prediction rows."""
    if len(successful_names) == len(ensemble.members):
        return ensemble
    notes = [
        *ensemble.notes,
        f"failed when refitted: {[name for name in ensemble.scores if name not in successful_names]}",
    ]
    if not successful_names:
        return Ensemble(ensemble.members[:1], notes=notes)
    requires_all_members = ensemble.config in (blending.STACK, blending.STACK_BLEND)
    members = [member for member in ensemble.members if member.name in successful_names]
    config = blending.BLEND_SQ if requires_all_members else ensemble.config
    return replace(ensemble, members=members, config=config, stack=None, notes=notes)


def _with_consensus(
    output_df: DataFrame, raw_df: DataFrame, grouping: Grouping
) -> DataFrame:
    join_keys = [SPLIT, ROW]
    text_df = project(
        raw_df.where(f"{SPLIT} != '{TRAIN}'"),
        join_keys,
        {"text": quote(grouping.column)},
    )
    adjusted_df = apply_group_consensus(
        materialize(output_df.join(text_df, join_keys)),
        "output",
        "text",
        grouping.separator,
    )
    return project(adjusted_df, join_keys, {"output": "adjusted"})
