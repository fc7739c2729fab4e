import math

import numpy as np
import pytest

from foldwright.jobs import features, profiling
from foldwright.operators import quantiles
from tests.brute_force import finite_or_none, drop_missing
from tests.support import column, read_rows, table


@pytest.mark.parametrize("final_range_size", [quantiles.FINAL_RANGE_SIZE, 2])
def test_quantiles_of_overlapping_subsets_are_exact(
    spark, monkeypatch, final_range_size
):
    monkeypatch.setattr(quantiles, "FINAL_RANGE_SIZE", final_range_size)
    rng = np.random.default_rng(1)
    columns = {
        "heavy_tails": rng.standard_cauchy(3000) * 1e200,
        "narrow": 1e15 + rng.permutation(3000),
        "mostly_zero": rng.normal(size=3000) * (rng.random(3000) < 0.3),
        "tiny": rng.random(3000) * 1e-310,
    }
    group_ids = np.arange(3000) % 3
    df = table(
        spark,
        ", ".join(f"{name} double" for name in columns) + ", part int",
        zip(*columns.values(), group_ids),
    )
    quantile_specs = [
        (name, probability) for name in columns for probability in (0.0, 0.5, 0.95, 1.0)
    ]

    results = quantiles.exact_quantiles_of_subsets(
        df, quantile_specs, ["part"], ["true", "part != 1"]
    )

    for actual, subset_mask in zip(results, (group_ids >= 0, group_ids != 1)):
        expected = [
            np.quantile(columns[name][subset_mask], probability)
            for name, probability in quantile_specs
        ]
        assert actual == pytest.approx(expected, rel=1e-15, abs=1e-322)


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([], None),
        ([None], None),
        ([1.0, 2.0, None, 3.0, 4.0], 2.5),
        ([-math.inf, 7.0, math.inf], 7.0),
        ([1.0, math.inf], math.inf),
    ],
)
def test_median_handles_empty_input_nulls_and_infinities(spark, values, median):
    assert quantiles.exact_quantiles(column(spark, "double", values), [("x", 0.5)]) == [
        median
    ]


def assert_near_rank(estimate, values, probability, tolerance):
    assert np.mean(np.array(values) <= estimate) >= probability - tolerance
    assert np.mean(np.array(values) >= estimate) >= 1 - probability - tolerance


def test_approx_robust_scaling_is_within_rank_tolerance(spark, data_dir):
    bookings = {row["row_no"]: row for row in read_rows(data_dir, "booking_train")}
    scaled_rows = features.robust_scale_approx(spark, data_dir).collect()
    assert len(scaled_rows) == 3 * len(bookings)
    for name, center, spread in {row[1:4] for row in scaled_rows}:
        values = drop_missing(finite_or_none(row[name]) for row in bookings.values())
        assert_near_rank(center, values, 0.5, 0.005)
        assert_near_rank(spread, np.abs(values), 0.95, 0.005)
    for row in scaled_rows:
        value = finite_or_none(bookings[row.row_no][row.column_name])
        assert row.z_like == (
            None if value is None else (value - row.center) / row.spread
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_profiles_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    bookings = read_rows(input_dir, "booking_train")
    for row in profiling.profile_columns_approx(spark, input_dir).collect():
        values = drop_missing(booking[row.column_name] for booking in bookings)
        assert row.non_null == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=1)
        if isinstance(values[0], (str, bool)):
            assert row.median_estimate is None
        else:
            assert_near_rank(row.median_estimate, values, 0.5, 0.01)
