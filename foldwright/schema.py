"""Metadata column names and helpers for selecting columns by type.

Spark DataFrames are unordered, so every table has ``_row``: a unique number that preserves the
source row order. A table that combines several sources also has ``_split``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

ROW = "_row"
SPLIT = "_split"
LABEL = "_label"
FOLD = "_fold"
POSITION = "_position"
METADATA_COLUMNS = (ROW, SPLIT, LABEL, FOLD, POSITION)
# In a saved model, tables with this column are partitioned by it, so each partition can be read separately.
PART = "_part"

TRAIN = "train"
TEST = "test"
HOLDOUT = "holdout"


def row_key(df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a row."""
    return [SPLIT, ROW] if SPLIT in df.columns else [ROW]


def row_order(df: DataFrame) -> list[str]:
    """Return sort expressions for source order, with training rows first."""
    return [f"{SPLIT} != '{TRAIN}'", ROW] if SPLIT in df.columns else [ROW]


def metadata_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in METADATA_COLUMNS]


def data_columns(df: DataFrame) -> list[str]:
    """Return all non-metadata columns in schema order."""
    return [name for name in df.columns if name not in METADATA_COLUMNS]


def text_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, StringType)


def boolean_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, BooleanType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return numeric and boolean columns. Booleans are treated as 0 and 1."""
    return _columns_of_type(df, NumericType, BooleanType)


def _columns_of_type(df: DataFrame, *data_types: type) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types) and field.name not in METADATA_COLUMNS
    ]
