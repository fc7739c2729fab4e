"""Numeric features: missing indicators, log and square transforms, robust scaling and flag interactions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwright.functions.flags import parse_flag
from foldwright.functions.numbers import NULL_DOUBLE, clipped_log1p, number, square
from foldwright.functions.sql import indicator, literal, quote, total
from foldwright.operators.profiling import ColumnProfile, Profiles
from foldwright.operators.quantiles import approximate_quantiles, exact_quantiles
from foldwright.schema import boolean_columns

MAX_MISSING_FLAGS = 20
MAX_TRANSFORMED_COLUMNS = 12
MIN_DISTINCT_VALUES = 10
SPREAD_QUANTILE = 0.95
MAX_INTERACTION_FLAGS = 4
MAX_INTERACTION_NUMBERS = 6


def missingness_features(
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    max_flags: int = MAX_MISSING_FLAGS,
) -> dict[str, str]:
    """Build missing indicators for the first ``max_flags`` numeric columns, plus a per-row missing count and ratio."""
    is_missing = {
        name: indicator(f"{number(quote(name))} IS NULL") for name in numeric_cols
    }
    flags = {
        f"{name}__is_missing": is_missing[name] for name in numeric_cols[:max_flags]
    }
    missing_count = total(
        [
            *is_missing.values(),
            *(indicator(f"{quote(name)} IS NULL") for name in text_cols),
        ]
    )
    column_count = len(numeric_cols) + len(text_cols) + len(flags) + 1
    return flags | {
        "__row_missing_count": missing_count,
        "__row_missing_ratio": f"{missing_count} / {column_count}",
    }


def power_features(profile: ColumnProfile) -> dict[str, str]:
    """Build a log1p feature if the column is mostly non-negative, and a square if it has enough distinct values."""
    value = number(quote(profile.name))
    features = {}
    if profile.is_non_negative:
        features[f"{profile.name}__log1p"] = clipped_log1p(value)
    if profile.distinct >= MIN_DISTINCT_VALUES:
        features[f"{profile.name}__sq"] = square(value)
    return features


@dataclass(frozen=True)
class RobustScale:
    """A column's median and the 95th percentile of its absolute values. Both are None if it has no values."""

    center: float | None
    spread: float | None

    @property
    def is_usable(self) -> bool:
        return self.spread is not None and self.spread > 0

    def apply(self, value: str) -> str:
        return (
            f"(({value} - {literal(self.center)}) / {literal(self.spread)})"
            if self.is_usable
            else NULL_DOUBLE
        )


def fit_robust_scales(
    df: DataFrame, exprs: Mapping[str, str], *, exact: bool = True
) -> dict[str, RobustScale]:
    """Fit a scale for each named double expression. Approximate quantiles take one scan; exact ones take several."""
    quantile_specs = [
        pair
        for sql in exprs.values()
        for pair in ((sql, 0.5), (f"abs({sql})", SPREAD_QUANTILE))
    ]
    quantiles = (exact_quantiles if exact else approximate_quantiles)(
        df, quantile_specs
    )
    return dict(zip(exprs, map(RobustScale, quantiles[::2], quantiles[1::2])))


def robust_features(
    df: DataFrame, profiles: Profiles, *, exact: bool = True
) -> dict[str, str]:
    """Build a ``__z_like`` feature for each profiled column with enough distinct values and a positive spread."""
    exprs = {
        name: number(quote(name))
        for name, profile in profiles.items()
        if profile.distinct >= MIN_DISTINCT_VALUES
    }
    scales = fit_robust_scales(df, exprs, exact=exact)
    return {
        f"{name}__z_like": scale.apply(exprs[name])
        for name, scale in scales.items()
        if scale.is_usable
    }


def select_flag_features(df: DataFrame, text_profiles: Profiles) -> dict[str, str]:
    """Select the first boolean or boolean-like text columns, encoded as 1 when true and 0 otherwise."""
    candidates = {
        *boolean_columns(df),
        *(name for name, profile in text_profiles.items() if profile.is_flag),
    }
    flag_cols = [name for name in df.columns if name in candidates][
        :MAX_INTERACTION_FLAGS
    ]
    return {name: f"coalesce({parse_flag(quote(name))}, 0)" for name in flag_cols}


def flag_interactions(
    flag_exprs: Mapping[str, str], numeric_exprs: Mapping[str, str]
) -> dict[str, dict[str, str]]:
    """Pair each flag with the first numeric features, building true-and-zero and true-and-missing indicators."""
    interactions = {}
    for flag, is_set in flag_exprs.items():
        for name in list(numeric_exprs)[:MAX_INTERACTION_NUMBERS]:
            value = number(numeric_exprs[name])
            interactions[f"{flag}__x__{name}"] = {
                "zero": f"{is_set} & int(coalesce({value}, 0D) = 0)",
                "missing": f"{is_set} & int({value} IS NULL)",
            }
    return interactions
