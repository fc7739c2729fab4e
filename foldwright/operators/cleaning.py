"""Type normalization, feature pruning and schema alignment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
    UserDefinedType,
)

from foldwright.functions.flags import parse_flag
from foldwright.functions.numbers import finite_or_null, parse_number
from foldwright.functions.sql import literal, quote
from foldwright.operators.frames import project
from foldwright.operators.profiling import Profiles
from foldwright.operators.sampling import TextSample
from foldwright.schema import SPLIT, TEST, TRAIN

_NUMERIC_TYPES = {"boolean", "int", "bigint", "double"}


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast columns to bigint, double, boolean or string.

    Dates and timestamps become ISO strings. Binary and nested columns are dropped.
    """
    cast_exprs = {}
    for field in df.schema:
        match field.dataType:
            case (
                ArrayType()
                | MapType()
                | StructType()
                | BinaryType()
                | UserDefinedType()
            ):
                continue
            case IntegralType():
                target_type = "bigint"
            case FractionalType():
                target_type = "double"
            case BooleanType():
                target_type = "boolean"
            case _:
                target_type = "string"
        cast_exprs[field.name] = f"CAST({quote(field.name)} AS {target_type})"
    return project(df, [], cast_exprs)


def common_type(left_type: str, right_type: str) -> str:
    """Return a type that both types can be cast to without failing."""
    if left_type == right_type:
        return left_type
    return "double" if {left_type, right_type} <= _NUMERIC_TYPES else "string"


def coerce_numeric(samples: Mapping[str, TextSample]) -> dict[str, str]:
    """Return SQL expressions that parse mostly numeric string columns as numbers."""
    return {
        name: parse_number(quote(name))
        for name, sample in samples.items()
        if sample.is_numeric_like
    }


def normalize_booleans(profiles: Profiles) -> dict[str, str]:
    """Return SQL expressions that normalize well-populated boolean-like columns to 0 and 1."""
    return {
        name: parse_flag(quote(name))
        for name, profile in profiles.items()
        if profile.is_filled_flag
    }


def prune_features(
    df: DataFrame, features: Mapping[str, str], profiles: Profiles
) -> dict[str, str]:
    """Return feature expressions with profiled ID columns dropped and non-finite values replaced by null."""
    return {
        name: (
            finite_or_null(features[name]) if data_type == "double" else features[name]
        )
        for name, data_type in project(df, [], features).dtypes
        if not (name in profiles and profiles[name].is_id)
    }


def align_columns(df: DataFrame, target_schema: Mapping[str, str]) -> DataFrame:
    """Select, order and cast columns to match the target schema. Missing columns are filled with null."""
    existing_cols = set(df.columns)
    cast_exprs = {
        name: f"try_cast({quote(name) if name in existing_cols else 'NULL'} AS {data_type})"
        for name, data_type in target_schema.items()
    }
    return project(df, [], cast_exprs)


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets, adding a ``_split`` column. Missing columns are filled with null."""
    merged_schema = dict(train_df.dtypes)
    for name, data_type in test_df.dtypes:
        merged_schema[name] = common_type(merged_schema.get(name, data_type), data_type)

    def align_and_tag(df: DataFrame, split: str) -> DataFrame:
        return align_columns(df, merged_schema).selectExpr(
            f"{literal(split)} AS {SPLIT}", "*"
        )

    return align_and_tag(train_df, TRAIN).union(align_and_tag(test_df, TEST))
