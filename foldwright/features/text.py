"""Text features: first and last tokens, parts of delimited text, and feature crosses."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, islice

from pyspark.sql import DataFrame

from foldwright.features.steps import CountOf, Features
from foldwright.functions.numbers import parse_number
from foldwright.functions.sql import literal, quote
from foldwright.functions.text import cross_categories, edge_tokens, pieces, split_parts
from foldwright.operators.frames import aggregate, melt
from foldwright.operators.profiling import ColumnProfile, Profiles
from foldwright.operators.sampling import TextSample

MAX_SPLIT_COLUMNS = 5
MIN_NUMERIC_PART_RATIO = 0.5
MIN_WIDTH_FOR_LAST = 3

MAX_CROSS_COLUMNS = 5
MAX_CROSS_PAIRS = 6
# The cardinality limit for crossed columns is the larger of this count and this fraction of the row count.
MAX_CROSS_CATEGORIES = 120
MAX_CARDINALITY_RATIO = Fraction("0.45")


def edge_token_fields(text: str) -> Features:
    """Build features for the first and last tokens and their frequencies."""
    tokens = edge_tokens(text)
    return tokens | {f"{name}_freq": CountOf(token) for name, token in tokens.items()}


def split_fields(text: str, separator: str, max_parts: str) -> dict[str, Features]:
    """Build all candidate split features, grouped by the case in which they apply."""
    parts = split_parts(text, separator, max_parts)
    return {
        "first": {
            "split_part0": parts["part0"],
            "split_part0_freq": CountOf(parts["part0"]),
        },
        "numeric_second": {"split_part1_num": parse_number(parts["part1"])},
        "text_second": {
            "split_part1": parts["part1"],
            "split_part1_freq": CountOf(parts["part1"]),
        },
        "last": {
            "split_last": parts["last"],
            "split_last_freq": CountOf(parts["last"]),
            "split_part0_last": parts["part0_last"],
        },
        "group": {"split_group_size": CountOf(parts["part0"])},
    }


@dataclass(frozen=True)
class SplitSpec:
    """Specification for splitting a delimited column. ``width`` is the maximum number of parts in any value."""

    column: str
    separator: str
    width: int
    numeric_second: bool

    @property
    def fields(self) -> Features:
        field_groups = split_fields(
            quote(self.column), literal(self.separator), str(self.width)
        )
        second = field_groups[
            "numeric_second" if self.numeric_second else "text_second"
        ]
        last = field_groups["last"] if self.width >= MIN_WIDTH_FOR_LAST else {}
        return field_groups["first"] | second | last | field_groups["group"]


def fit_splits(
    df: DataFrame, samples: Mapping[str, TextSample], limit: int = MAX_SPLIT_COLUMNS
) -> list[SplitSpec]:
    """Fit split specs for the first ``limit`` delimited columns.

    Columns with too many nulls are skipped but still count toward the limit.
    """
    delimited_cols = [
        name for name, sample in samples.items() if sample.value_separators
    ][:limit]
    separators = {
        name: samples[name].split_separators[0]
        for name in delimited_cols
        if samples[name].split_separators
    }
    if not separators:
        return []
    split_exprs = {
        name: {"pieces": pieces(quote(name), literal(separator))}
        for name, separator in separators.items()
    }
    stats_df = aggregate(
        melt(df, [], "column", split_exprs, "pieces array<string>"),
        ["column"],
        {
            "width": "max(size(pieces))",
            "numeric_second": f"count({parse_number('get(pieces, 1)')}) >= {MIN_NUMERIC_PART_RATIO} * count(*)",
        },
    )
    stats_by_column = {column: stats for column, *stats in stats_df.collect()}
    return [
        SplitSpec(name, separator, *stats_by_column[name])
        for name, separator in separators.items()
    ]


def is_cardinality_in_range(
    profile: ColumnProfile, min_categories: int, max_categories: int
) -> bool:
    """Check whether a column's cardinality is within the inclusive bounds. The upper bound grows for large tables."""
    return (
        min_categories
        <= profile.category_count
        <= max(max_categories, math.floor(MAX_CARDINALITY_RATIO * profile.rows))
    )


def duplicate_ratio(profile: ColumnProfile) -> Fraction:
    return 1 - Fraction(profile.category_count, profile.rows)


def rank_cross_columns(text_profiles: Profiles) -> list[ColumnProfile]:
    """Rank text columns eligible for feature crosses by ascending cardinality."""
    eligible = [
        profile
        for profile in text_profiles.values()
        if is_cardinality_in_range(profile, 2, MAX_CROSS_CATEGORIES)
    ]
    return sorted(eligible, key=lambda profile: profile.category_count)


def cross_pairs(columns: Sequence[str], limit: int = MAX_CROSS_PAIRS) -> dict[str, str]:
    """Build feature crosses for the first ``limit`` column pairs."""
    pairs = islice(combinations(columns, 2), limit)
    return {
        f"{first}__x__{second}": cross_categories(quote(first), quote(second))
        for first, second in pairs
    }
