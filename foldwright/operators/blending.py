"""Blend the predicted probabilities of multiple binary classifiers (the ensemble *members*)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwright.functions.numbers import finite_or_null
from foldwright.functions.sql import literal, quote, total
from foldwright.operators.metrics import accuracy, predict_class
from foldwright.operators.thresholds import (
    FULL_BLEND_RULE,
    TuningResult,
    collect_sweeps,
)
from foldwright.schema import LABEL

MIN_SCORE = 1e-6
STACK_WEIGHT = 0.65

BLEND_SQ = "blend_sq"
BLEND_CUBE = "blend_cube"
STACK = "stack"
STACK_BLEND = "stack_blend"


@dataclass(frozen=True)
class Coverage:
    """Prediction completeness statistics. ``gaps`` counts each member's null or non-finite probabilities."""

    row_count: int
    complete_rows: int
    gaps: dict[str, int]

    @property
    def gapless_members(self) -> list[str]:
        return [
            member for member, missing_count in self.gaps.items() if missing_count == 0
        ]

    @property
    def is_enough_to_blend(self) -> bool:
        return FULL_BLEND_RULE.has_evidence(self.complete_rows, self.row_count)


def _is_complete(members: Sequence[str]) -> str:
    return (
        " AND ".join(
            f"{finite_or_null(quote(member))} IS NOT NULL" for member in members
        )
        or "true"
    )


def complete_rows(df: DataFrame, members: Sequence[str]) -> DataFrame:
    """Filter to labelled rows where every member has a finite prediction."""
    return df.where(f"{LABEL} IS NOT NULL AND {_is_complete(members)}")


def measure_coverage(df: DataFrame, members: Sequence[str]) -> Coverage:
    exprs = [f"count_if({finite_or_null(quote(member))} IS NULL)" for member in members]
    n_rows, n_complete, *n_missing = df.selectExpr(
        "count(*)", f"count_if({_is_complete(members)})", *exprs
    ).first()
    return Coverage(n_rows, n_complete, dict(zip(members, n_missing)))


def score_members(complete_df: DataFrame, members: Sequence[str]) -> dict[str, float]:
    """Return each member's accuracy at a threshold of 0.5, or 0 if the input is empty."""
    scores = complete_df.selectExpr(
        *(accuracy(predict_class(quote(member))) for member in members)
    ).first()
    return {member: score or 0.0 for member, score in zip(members, scores)}


def blend_weights(scores: Mapping[str, float], power: int) -> dict[str, float]:
    """Convert scores to weights that sum to 1. A higher power gives the best members more weight."""
    weights = {
        name: max(score, MIN_SCORE) ** power if math.isfinite(score) else 0.0
        for name, score in scores.items()
    }
    total_weight = sum(weights.values())
    return {
        name: weight / total_weight if total_weight else 1 / len(weights)
        for name, weight in weights.items()
    }


def weighted_blend(scores: Mapping[str, float], power: int) -> str:
    return total(
        [
            f"{literal(weight)} * {quote(name)}"
            for name, weight in blend_weights(scores, power).items()
        ]
    )


def blend_configs(
    scores: Mapping[str, float], stack_expr: str | None
) -> dict[str, str]:
    """Return candidate blend expressions in order of preference. ``stack_expr`` is a meta-model's output."""
    configs = {
        BLEND_SQ: weighted_blend(scores, 2),
        BLEND_CUBE: weighted_blend(scores, 3),
    }
    if stack_expr is not None:
        blend_expr = f"({literal(STACK_WEIGHT)} * {stack_expr} + {literal(1 - STACK_WEIGHT)} * {configs[BLEND_SQ]})"
        configs |= {STACK: stack_expr, STACK_BLEND: blend_expr}
    return configs


def tune_configs(
    complete_df: DataFrame, configs: Mapping[str, str]
) -> dict[str, TuningResult]:
    """Tune every config's threshold in a single scan. Return an empty dict if there are no rows.

    Blends are rounded to nine decimal places so floating-point error cannot move a row across a threshold.
    """
    sweeps = collect_sweeps(
        complete_df,
        {name: f"rint({expr} * 1e9D) / 1e9D" for name, expr in configs.items()},
    )
    return {
        name: FULL_BLEND_RULE.tune(sweep)
        for name, sweep in sweeps.items()
        if sweep.row_count
    }


def select_best_config(tuning_results: Mapping[str, TuningResult]) -> str:
    return max(tuning_results, key=lambda name: tuning_results[name].accuracy)
