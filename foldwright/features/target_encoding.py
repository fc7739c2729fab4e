"""Smoothed mean target encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from foldwright.concurrency import run_concurrently
from foldwright.features.text import is_cardinality_in_range, duplicate_ratio
from foldwright.functions.sql import array, literal, quote
from foldwright.functions.text import SEPARATORS, category
from foldwright.operators.frames import project
from foldwright.operators.lookup import LookupTable, lookup_field, keyed_cells
from foldwright.operators.profiling import ProfileMetric, profile_columns
from foldwright.operators.sampling import SMALL_SAMPLE_SIZE, take_first_rows
from foldwright.schema import FOLD, LABEL, text_columns

SMOOTHING = 20.0
MAX_ENCODED_COLUMNS = 8
MAX_ENCODED_CATEGORIES = 50
SEPARATOR_BONUS = Fraction("0.1")


def smoothed_mean(
    label_sum: str, row_count: str, prior: float | None, smoothing: float = SMOOTHING
) -> str:
    """Compute a category's mean label, shrunk toward ``prior`` with a weight of ``smoothing`` rows."""
    return f"try_divide({label_sum} + {literal(smoothing)} * {literal(prior)}, {row_count} + {literal(smoothing)})"


@dataclass(frozen=True)
class EncodingCandidate:
    column: str
    category_count: int
    has_separator: bool
    score: Fraction


def rank_encoding_columns(train_df: DataFrame) -> list[EncodingCandidate]:
    """Rank text columns eligible for target encoding by descending duplicate ratio, with a bonus for delimited text."""
    columns = text_columns(train_df)
    if not columns:
        return []
    separator_pattern = literal(
        "[" + "".join("\\" + separator for separator in SEPARATORS) + "]"
    )
    has_separator_df = take_first_rows(train_df, SMALL_SAMPLE_SIZE).selectExpr(
        *(f"{category(quote(name))} RLIKE {separator_pattern}" for name in columns)
    )
    profiles, has_separator_rows = run_concurrently(
        train_df.sparkSession,
        lambda: profile_columns(train_df, columns, ProfileMetric.DISTINCT),
        has_separator_df.collect,
    )
    candidates = [
        EncodingCandidate(
            profile.name,
            profile.category_count,
            has_separator,
            duplicate_ratio(profile) + has_separator * SEPARATOR_BONUS,
        )
        for profile, has_separator in zip(
            profiles.values(), map(any, zip(*has_separator_rows))
        )
        if is_cardinality_in_range(profile, 3, MAX_ENCODED_CATEGORIES)
    ]
    return sorted(candidates, key=lambda candidate: -candidate.score)


@dataclass(frozen=True)
class TargetEncoder:
    """A fitted target encoder that adds ``<column>__te`` for each encoded column.

    Rows with a ``_fold`` are encoded out-of-fold to prevent target leakage; all other rows are
    encoded using every fold. Both cases share one aggregation and one lookup.
    """

    table: LookupTable
    columns: list[str]
    prior: float | None
    fold_count: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        fold_count: int = 0,
        smoothing: float = SMOOTHING,
    ) -> "TargetEncoder":
        (prior,) = train_df.selectExpr(f"avg({LABEL})").first()

        def build_encoding_expr(condition: str) -> str:
            return smoothed_mean(
                f"sum(if({condition}, {LABEL}, 0))",
                f"count_if({condition})",
                prior,
                smoothing,
            )

        agg_exprs = {"all_folds": build_encoding_expr("true")}
        agg_exprs |= {
            f"without_{fold}": build_encoding_expr(f"{FOLD} != {fold}")
            for fold in range(fold_count)
        }
        passthrough_cols = [LABEL, FOLD] if fold_count else [LABEL]
        unpivoted_df = keyed_cells(
            train_df, [category(quote(name)) for name in columns], *passthrough_cols
        )
        return cls(
            LookupTable.summarising(unpivoted_df, agg_exprs),
            list(columns),
            prior,
            fold_count,
        )

    @property
    def outputs(self) -> list[str]:
        return [f"{name}__te" for name in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        keys = [
            category(quote(name) if name in df.columns else "NULL")
            for name in self.columns
        ]
        encoding_exprs = {}
        for key_index, name in enumerate(self.outputs):
            value = lookup_field(key_index, "all_folds")
            if self.fold_count and FOLD in df.columns:
                oof_encodings = array(
                    lookup_field(key_index, f"without_{fold}")
                    for fold in range(self.fold_count)
                )
                value = f"if({FOLD} IS NULL, {value}, {oof_encodings}[{FOLD}])"
            encoding_exprs[name] = f"coalesce({value}, {literal(self.prior)})"
        return project(self.table.attach(df, keys), df.columns, encoding_exprs)
