"""Median imputation and standardisation of numeric columns."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from foldwright.functions.sql import array, literal
from foldwright.operators.frames import aggregate
from foldwright.operators.quantiles import exact_quantiles_of_subsets
from foldwright.schema import FOLD


@dataclass(frozen=True)
class NumericScale:
    """A column's fill value for nulls, and its mean and population standard deviation after imputation."""

    fill: float
    mean: float
    deviation: float

    def standardise(self, value: str) -> str:
        return f"(coalesce({value}, {literal(self.fill)}) - {literal(self.mean)}) / {literal(self.deviation)}"


def fit_numeric_scales(
    rows: DataFrame,
    expressions: Sequence[str],
    subsets: Sequence[str] = ("true",),
    *,
    known_gaps_only: bool = False,
    together: str | None = None,
) -> list[list[NumericScale | None]]:
    """Return a scale for each subset and finite double expression, or None if there are no non-null values.

    Subsets are SQL predicates on ``_fold``. Moments are computed once per fold and then combined, so
    the number of scans does not grow with the number of folds. ``known_gaps_only`` skips the median
    for columns without nulls; use it only when ``rows`` contains all the data to be transformed.

    ``together`` names an existing array column that holds the values. Rebuilding a wide array
    generates code that is too large for the JVM to compile, which slows down the whole scan.
    """
    if not expressions:
        return [[] for _ in subsets]
    group_keys = [FOLD] if FOLD in rows.columns else []
    moments_df = aggregate(
        rows.selectExpr(
            *group_keys,
            f"posexplode({together or array(expressions)}) AS (series, value)",
        ),
        ["series", *group_keys],
        {
            "in_subset": array(subsets),
            "gaps": "count_if(value IS NULL)",
            "size": "count(value)",
            "mean": "avg(value)",
            "variance": "var_pop(value)",
            "low": "min(value)",
            "high": "max(value)",
        },
    )
    fold_stats = defaultdict(list)
    for fold in sorted(
        moments_df.collect(),
        key=lambda fold: [key or 0 for key in fold[: 1 + len(group_keys)]],
    ):
        fold_stats[fold.series].append(fold)

    to_impute = [
        series
        for series, folds in fold_stats.items()
        if not known_gaps_only or any(fold.gaps for fold in folds)
    ]
    medians = exact_quantiles_of_subsets(
        rows, [(expressions[series], 0.5) for series in to_impute], group_keys, subsets
    )
    fill_values = [dict(zip(to_impute, subset_medians)) for subset_medians in medians]
    return [
        [
            _combine_fold_moments(
                [fold for fold in fold_stats[series] if fold.in_subset[subset]],
                fill_values[subset].get(series),
            )
            for series in range(len(expressions))
        ]
        for subset in range(len(subsets))
    ]


def _combine_fold_moments(
    folds: Sequence[Row], median: float | None
) -> NumericScale | None:
    non_empty_folds = [fold for fold in folds if fold.size]
    if not non_empty_folds:
        return None
    min_value = min(fold.low for fold in non_empty_folds)
    if min_value == max(fold.high for fold in non_empty_folds):
        return NumericScale(min_value, min_value, 1.0)
    moments = [(fold.size, fold.mean, fold.variance) for fold in non_empty_folds]
    moments += [(fold.gaps, median, 0.0) for fold in folds if fold.gaps]
    row_count = sum(size for size, _, _ in moments)
    mean = sum(size * group_mean for size, group_mean, _ in moments) / row_count
    variance = (
        sum(
            size * (group_var + (group_mean - mean) * (group_mean - mean))
            for size, group_mean, group_var in moments
        )
        / row_count
    )
    return NumericScale(
        mean if median is None else median, mean, math.sqrt(variance) or 1.0
    )
