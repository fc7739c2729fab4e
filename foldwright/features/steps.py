"""Fitted feature steps: SQL expressions, plus lookup tables for features that depend on other rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from foldwright.functions.sql import literal, quote
from foldwright.operators.frames import project, with_columns
from foldwright.operators.lookup import FOUND, LookupTable, lookup_field, keyed_cells
from foldwright.operators.profiling import ValueCounts
from foldwright.schema import metadata_columns

_COUNTS = "_counts"


@dataclass(frozen=True)
class CountOf:
    """A frequency feature: the row count for each value of a string expression, including null."""

    key: str


Features = dict[str, str | CountOf]


def named(prefix: str, fields: Mapping[str, str | CountOf]) -> Features:
    """Prefix each field name with the name of its source column."""
    return {f"{prefix}__{name}": feature for name, feature in fields.items()}


def get_row_local_features(features: Features) -> dict[str, str]:
    return {
        name: feature for name, feature in features.items() if isinstance(feature, str)
    }


@dataclass(frozen=True)
class Derive:
    """A step that adds or replaces columns."""

    columns: dict[str, str]

    def transform(self, df: DataFrame) -> DataFrame:
        return with_columns(df, self.columns)


@dataclass(frozen=True)
class LookUp:
    """A step that adds an array column of the lookup entries matching each row's keys, for use by later steps."""

    table: LookupTable
    keys: list[str]
    column: str

    def transform(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        return self.table.attach(df, self.keys, source).withColumnRenamed(
            FOUND, self.column
        )


Step = Derive | LookUp


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order. Consecutive lookups read keys from the first lookup's input to avoid repeating joins."""
    source = df
    for step in steps:
        if isinstance(step, LookUp):
            df = step.transform(df, source)
        else:
            df = source = step.transform(df)
    return df


@dataclass(frozen=True)
class FeatureModel:
    """Fitted steps and the feature expressions evaluated on their output.

    The model does not need the training rows and can be saved with ``save_artifact``. ``expensive``
    lists the group and interaction features, which lean recipes exclude.
    """

    steps: list[Step]
    features: dict[str, str]
    expensive: list[str] = field(default_factory=list)

    def transform(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the metadata columns, passthrough columns and computed features."""
        return project(
            apply_steps(df, self.steps),
            [*metadata_columns(df), *passthrough_cols],
            self.features,
        )


def fit_frequency_encoding(
    df: DataFrame, features: Features, known: ValueCounts | None = None
) -> tuple[Step, dict[str, str]]:
    """Return a step that looks up every ``CountOf`` key, and the feature expressions over its output.

    All keys are counted in one aggregation, except for columns with precomputed counts in ``known``.
    Values not seen during fitting get a count of 0.
    """
    required_keys = dict.fromkeys(
        feature.key for feature in features.values() if isinstance(feature, CountOf)
    )
    known_keys = list(map(quote, known.columns)) if known else []
    new_keys = [key for key in required_keys if key not in known_keys]
    keys = new_keys + [key for key in required_keys if key in known_keys]
    count_exprs = {
        CountOf(key): f"coalesce({lookup_field(key_index, 'size', _COUNTS)}, 0)"
        for key_index, key in enumerate(keys)
    }
    feature_exprs = {
        name: count_exprs.get(feature, feature) for name, feature in features.items()
    }
    if not keys:
        return Derive({}), feature_exprs
    precomputed_df = None
    if keys != new_keys:
        key_indices = literal(
            [keys.index(key) if key in required_keys else None for key in known_keys]
        )
        entry_exprs = {
            "key_no": f"{key_indices}[column_no]",
            "key": "value",
            "size": "repeats",
        }
        precomputed_df = project(known.table, [], entry_exprs).where(
            "key_no IS NOT NULL"
        )
    lookup_table = LookupTable.summarising(
        keyed_cells(df, new_keys), {"size": "count(*)"}, precomputed_df
    )
    return LookUp(lookup_table, keys, _COUNTS), feature_exprs
