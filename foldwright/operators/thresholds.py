"""Decision threshold tuning for binary classifiers.

Every candidate threshold is a multiple of 1/400 and is represented as an integer number of
*ticks*, so that grid points, accuracy gains and ties are exact.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from foldwright.functions.numbers import finite_or_null
from foldwright.operators.frames import aggregate, create_local_table, melt
from foldwright.schema import LABEL

TICKS_PER_UNIT = 400
DEFAULT_THRESHOLD = 0.5
POLICIES = ("auto", "stable", "aggressive")


def _grid(first: str, last: str, step: str) -> range:
    first_tick, last_tick, step_ticks = (
        int(Fraction(value) * TICKS_PER_UNIT) for value in (first, last, step)
    )
    return range(first_tick, last_tick + 1, step_ticks)


WIDE_GRID = _grid("0.42", "0.58", "0.0025")


@dataclass(frozen=True)
class ThresholdSweep:
    """A member's usable row count and number of correct predictions at each tick of the wide grid."""

    row_count: int
    correct: dict[int, int]


@dataclass(frozen=True)
class TuningResult:
    threshold: float = DEFAULT_THRESHOLD
    accuracy: float | None = None


@dataclass(frozen=True)
class TuningRule:
    """A search grid, the minimum accuracy gain over the 0.5 threshold, and the row counts required for tuning."""

    grid: range
    min_gain: Fraction
    min_labelled: int
    min_usable: int
    min_usable_share: Fraction

    def has_evidence(self, usable_rows: int, labelled_rows: int) -> bool:
        required_rows = max(
            self.min_usable, math.floor(self.min_usable_share * labelled_rows)
        )
        return labelled_rows >= self.min_labelled and usable_rows >= required_rows

    def tune(self, sweep: ThresholdSweep) -> TuningResult:
        """Select the most accurate threshold (the lowest on ties), or 0.5 if the gain is below ``min_gain``."""
        tick = max(self.grid, key=sweep.correct.get)
        if (
            sweep.correct[tick] - sweep.correct[TICKS_PER_UNIT // 2]
            < self.min_gain * sweep.row_count
        ):
            tick = TICKS_PER_UNIT // 2
        return TuningResult(
            tick / TICKS_PER_UNIT, sweep.correct[tick] / sweep.row_count
        )

    def tune_with_evidence(
        self, sweep: ThresholdSweep, labelled_rows: int
    ) -> TuningResult:
        return (
            self.tune(sweep)
            if self.has_evidence(sweep.row_count, labelled_rows)
            else TuningResult()
        )


SINGLE_MODEL_RULE = TuningRule(
    _grid("0.45", "0.55", "0.005"), Fraction("0.0015"), 300, 100, Fraction("0.8")
)
FAST_BLEND_RULE = TuningRule(
    _grid("0.46", "0.54", "0.005"), Fraction("0.001"), 350, 100, Fraction("0.8")
)
FULL_BLEND_RULE = TuningRule(WIDE_GRID, Fraction("0.0015"), 0, 10, Fraction("0.7"))


def apply_policy(threshold: float, policy: str) -> float:
    """Return 0.5 for ``stable``, clamp to [0.46, 0.54] for ``aggressive``, or keep the threshold for ``auto``."""
    if policy == "stable":
        return DEFAULT_THRESHOLD
    return min(max(threshold, 0.46), 0.54) if policy == "aggressive" else threshold


def threshold_sweep(scores_df: DataFrame, members: Mapping[str, str]) -> DataFrame:
    """Compute ``row_count`` and ``correct_count`` per ``member`` and ``tick`` of the wide grid.

    ``members`` maps names to probability expressions. Rows are pre-aggregated by the highest
    threshold they meet, so only that small set of counts is exploded over the grid.
    """
    first_tick = WIDE_GRID[0]
    last_tick = WIDE_GRID[-1]
    groups = {
        name: {"probability": finite_or_null(expr)} for name, expr in members.items()
    }
    long_df = melt(
        scores_df.where(f"{LABEL} IS NOT NULL"),
        [LABEL],
        "member",
        groups,
        "probability double",
    )
    nearest_tick = f"int(rint(least(greatest(probability * {TICKS_PER_UNIT}, {first_tick}), {last_tick})))"
    counts_df = aggregate(
        long_df.where("probability IS NOT NULL"),
        [
            "member",
            f"{nearest_tick} - int(probability < {nearest_tick} / {TICKS_PER_UNIT}) AS reached",
        ],
        {"ones": f"count_if({LABEL} = 1)", "zeros": f"count_if({LABEL} = 0)"},
    )
    zero_counts = [(name, first_tick, 0, 0) for name in members]
    schema = "member string, reached int, ones bigint, zeros bigint"
    grid_df = counts_df.union(
        create_local_table(scores_df.sparkSession, zero_counts, schema)
    ).selectExpr("*", f"explode(sequence({first_tick}, {last_tick})) AS tick")
    return aggregate(
        grid_df,
        ["member", "tick"],
        {
            "row_count": "sum(ones + zeros)",
            "correct_count": "sum(if(reached >= tick, ones, zeros))",
        },
    )


def collect_sweeps(
    scores_df: DataFrame, members: Mapping[str, str]
) -> dict[str, ThresholdSweep]:
    sweeps: dict[str, ThresholdSweep] = {}
    for row in threshold_sweep(scores_df, members).collect():
        sweeps.setdefault(row.member, ThresholdSweep(row.row_count, {})).correct[
            row.tick
        ] = row.correct_count
    return {name: sweeps[name] for name in members}
