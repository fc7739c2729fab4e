"""Sample the first values of text columns to detect numeric and delimited columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from foldwright.functions.numbers import looks_numeric
from foldwright.functions.sql import to_columns, literal, quote, total
from foldwright.functions.text import SEPARATORS
from foldwright.operators.frames import melt, project
from foldwright.schema import row_key, row_order

SMALL_SAMPLE_SIZE = 200
LARGE_SAMPLE_SIZE = 500
MIN_NUMERIC_RATIO = Fraction("0.8")
MIN_SEPARATOR_RATIO = Fraction("0.6")

# Enough leading rows to fill the sample of all but the sparsest columns.
_PROBE_ROWS = 4 * LARGE_SAMPLE_SIZE
_NUMERIC_BIT = len(SEPARATORS)


def meets_ratio(count: int, min_ratio: Fraction, size: int) -> bool:
    """Return whether ``size`` is positive and ``count / size`` is at least ``min_ratio``, using exact arithmetic."""
    return size > 0 and count >= min_ratio * size


def meets_ratio_sql(count: str, min_ratio: Fraction, size: str) -> str:
    """Build the SQL predicate equivalent to ``meets_ratio``."""
    return f"({size} > 0 AND {min_ratio.denominator} * bigint({count}) >= {min_ratio.numerator} * {size})"


def take_first_rows(df: DataFrame, size: int) -> DataFrame:
    """Return the first ``size`` rows in source order. Each task keeps a small heap, avoiding a full sort."""
    return df.orderBy(*to_columns(row_order(df))).limit(size)


def take_first_values(
    df: DataFrame, columns: Sequence[str], size: int, *, skip_nulls: bool
) -> DataFrame:
    """Return each text column's first values in long format: row key, ``column_name``, ``cell`` and ``sample_no``."""

    def melt_first_rows(source_df: DataFrame, names: Sequence[str]) -> DataFrame:
        groups = {name: {"cell": quote(name)} for name in names}
        return melt(
            take_first_rows(source_df, size),
            row_key(df),
            "column_name",
            groups,
            "cell string",
        )

    if skip_nulls and columns:
        non_null_dfs = [
            melt_first_rows(df.where(f"{quote(name)} IS NOT NULL"), [name])
            for name in columns
        ]
        sample_df = reduce(DataFrame.union, non_null_dfs)
    else:
        sample_df = melt_first_rows(df, columns)
    order_by = ", ".join(row_order(df))
    return sample_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY column_name ORDER BY {order_by}) AS sample_no",
    )


@dataclass(frozen=True)
class TextSample:
    """A sample of a text column, stored as one bitmask of separator and numeric flags per value.

    ``rows`` covers the table's first rows, with None for null. ``values`` covers the first non-null values.
    """

    rows: list[int | None]
    values: list[int]

    @property
    def numeric_sample_size(self) -> int:
        return min(len(self.values), SMALL_SAMPLE_SIZE)

    @property
    def numeric_matches(self) -> int:
        return _count_bit(self.values[:SMALL_SAMPLE_SIZE], _NUMERIC_BIT)

    @property
    def is_numeric_like(self) -> bool:
        return meets_ratio(
            self.numeric_matches, MIN_NUMERIC_RATIO, self.numeric_sample_size
        )

    def separator_hits(self, separator: str) -> int:
        return _count_bit(self.values, SEPARATORS.index(separator))

    @property
    def value_separators(self) -> list[str]:
        """The separators found in most non-null values. A column with any is considered *structured*."""
        return _common_separators(self.values)

    @property
    def split_separators(self) -> list[str]:
        """The separators to split a structured column on. Here nulls count as non-matches."""
        return _common_separators(self.rows) if self.value_separators else []


def sample_text(df: DataFrame, columns: Sequence[str]) -> dict[str, TextSample]:
    """Sample all the given text columns in one scan, rescanning only the very sparse ones."""
    if not columns:
        return {}
    probe_rows = project(
        take_first_rows(df, _PROBE_ROWS),
        [],
        {name: _text_bitmask_sql(quote(name)) for name in columns},
    ).collect()
    row_masks = {
        name: [row[index] for row in probe_rows] for index, name in enumerate(columns)
    }
    value_masks = {
        name: [mask for mask in masks if mask is not None]
        for name, masks in row_masks.items()
    }

    sparse_columns = [
        name for name in columns if len(value_masks[name]) < LARGE_SAMPLE_SIZE
    ]
    if sparse_columns and len(probe_rows) == _PROBE_ROWS:
        resampled_df = take_first_values(
            df, sparse_columns, LARGE_SAMPLE_SIZE, skip_nulls=True
        )
        value_masks |= {name: [] for name in sparse_columns}
        for name, _, mask in sorted(
            resampled_df.selectExpr(
                "column_name", "sample_no", _text_bitmask_sql("cell")
            ).collect()
        ):
            value_masks[name].append(mask)
    return {
        name: TextSample(
            row_masks[name][:LARGE_SAMPLE_SIZE], value_masks[name][:LARGE_SAMPLE_SIZE]
        )
        for name in columns
    }


def _text_bitmask_sql(text: str) -> str:
    """Build a SQL bitmask with one bit per separator, then one for numeric-like text. Null input gives null."""
    predicates = [
        f"contains({text}, {literal(separator)})" for separator in SEPARATORS
    ] + [looks_numeric(text)]
    return total(
        [
            f"shiftleft(int({predicate}), {bit})"
            for bit, predicate in enumerate(predicates)
        ]
    )


def _count_bit(masks: Sequence[int | None], bit: int) -> int:
    return sum((mask or 0) >> bit & 1 for mask in masks)


def _common_separators(masks: Sequence[int | None]) -> list[str]:
    return [
        separator
        for bit, separator in enumerate(SEPARATORS)
        if meets_ratio(_count_bit(masks, bit), MIN_SEPARATOR_RATIO, len(masks))
    ]
