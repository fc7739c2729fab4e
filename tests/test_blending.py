import math

import pytest

from foldwright.operators import blending, consensus
from foldwright.operators.metrics import member_accuracy
from foldwright.operators.thresholds import (
    FAST_BLEND_RULE,
    FULL_BLEND_RULE,
    SINGLE_MODEL_RULE,
    WIDE_GRID,
    ThresholdSweep,
    TuningResult,
    apply_policy,
    collect_sweeps,
)
from foldwright.schema import LABEL, SPLIT
from tests.support import collect_ordered, table


def test_sweep_classifies_boundary_values_at_every_threshold(spark):
    thresholds = [tick / 400 for tick in WIDE_GRID]
    values = [
        value
        for threshold in thresholds
        for value in (
            math.nextafter(threshold, 0),
            threshold,
            math.nextafter(threshold, 1),
        )
    ]
    values += [-1e308, 1e308]
    df = table(
        spark,
        f"p double, {LABEL} int",
        [(value, 1) for value in [*values, None, math.nan, math.inf]],
    )
    sweeps = collect_sweeps(df, {"p": "p", "absent": "double(NULL)"})
    assert list(map(sweeps["p"].correct.get, WIDE_GRID)) == [
        sum(value >= threshold for value in values) for threshold in thresholds
    ]
    assert (sweeps["p"].row_count, sweeps["absent"].row_count) == (len(values), 0)


def make_sweep(gains):
    return ThresholdSweep(2000, {tick: 1000 + gains.get(tick, 0) for tick in WIDE_GRID})


def test_threshold_change_requires_minimum_gain():
    assert FULL_BLEND_RULE.tune(make_sweep({181: 3, 230: 3})) == TuningResult(
        0.4525, 0.5015
    )
    assert FULL_BLEND_RULE.tune(make_sweep({190: 2})) == TuningResult(0.5, 0.5)
    assert FAST_BLEND_RULE.tune(make_sweep({190: 2})).threshold == 0.475
    assert SINGLE_MODEL_RULE.tune(make_sweep({170: 50, 181: 50})).threshold == 0.5


def test_tuning_requires_minimum_row_count():
    assert SINGLE_MODEL_RULE.has_evidence(240, 300)
    assert not SINGLE_MODEL_RULE.has_evidence(239, 300)
    assert not SINGLE_MODEL_RULE.has_evidence(299, 299)


def test_threshold_policies():
    assert [
        apply_policy(0.43, policy) for policy in ("auto", "stable", "aggressive")
    ] == [0.43, 0.5, 0.46]


def test_blend_weights():
    assert blending.blend_weights({"a": 0.8, "b": 0.6}, 2) == pytest.approx(
        {"a": 0.64, "b": 0.36}
    )
    assert blending.blend_weights({"a": 0.8, "b": math.nan}, 1) == {"a": 1, "b": 0}
    assert blending.blend_weights({"a": math.nan, "b": math.inf}, 3) == {
        "a": 0.5,
        "b": 0.5,
    }


def test_consensus_adjusts_only_confident_groups_within_each_split(spark):
    groups = {
        "sure": [1.0, 1.0, 1.0, 1.0, 0.4],
        "unsure": [1.0, 0.7],
        "low": [0.0, 0.24],
        "alone": [0.95],
    }
    rows = [
        ("test", f"{name}_{n}", p)
        for name, probabilities in groups.items()
        for n, p in enumerate(probabilities)
    ]
    scored_df = table(
        spark,
        f"{SPLIT} string, code string, p double",
        [*rows, ("holdout", "sure_9", 0.1)],
    )
    adjusted = collect_ordered(
        consensus.apply_group_consensus(scored_df, "p", "code", "_"), "adjusted"
    )
    assert adjusted == pytest.approx([1, 1, 1, 1, 0.88, 1, 0.7, 0, 0.12, 0.95, 0.1])


def test_grouping_skips_separator_with_too_few_groups(spark):
    rows = [(f"shop_{n // 4}/{n}", f"{n % 13}-x", n // 4 % 2) for n in range(48)]
    groupings = consensus.measure_groupings(
        table(spark, f"code string, noise string, {LABEL} int", rows)
    )
    assert consensus.choose_grouping(groupings) == consensus.Grouping(
        "code", "/", 12, 1.0, 0.5
    )
    assert (
        consensus.choose_grouping([consensus.Grouping("code", "/", 12, 0.58, 0.08)])
        is None
    )


def test_reports_ensemble_members_when_no_rows_are_labelled(spark):
    unlabelled_df = table(spark, f"p double, {LABEL} int", [(0.7, None)])
    assert member_accuracy(unlabelled_df, ["p"]).collect() == [("p", 0, 0, None)]
    complete_df = blending.complete_rows(unlabelled_df, ["p"])
    assert blending.measure_coverage(complete_df, ["p"]) == blending.Coverage(
        0, 0, {"p": 0}
    )
    assert (
        blending.tune_configs(
            complete_df,
            blending.blend_configs(blending.score_members(complete_df, ["p"]), None),
        )
        == {}
    )
