"""DataFrame reshaping helpers that take SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwright.functions.sql import (
    alias_expressions,
    array,
    to_columns,
    literal,
    quote,
    struct,
    identity_projection,
)
from foldwright.sources.files import HadoopFileSystem
from foldwright.workspace import materialize

_SMALLEST_SPLIT_BYTES = 4 * 2**20


def project(
    table: DataFrame, keep: Iterable[str], columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the ``keep`` columns followed by the aliased expressions in ``columns``."""
    return table.selectExpr(*map(quote, keep), *alias_expressions(columns or {}))


def with_columns(table: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace existing columns, preserving their order, and append new ones in a single projection."""
    if columns.keys().isdisjoint(table.columns):
        return table.selectExpr("*", *alias_expressions(columns)) if columns else table
    return table.selectExpr(
        *alias_expressions(identity_projection(table.columns) | dict(columns))
    )


def aggregate(
    table: DataFrame, keys: Iterable[str], measures: Mapping[str, str]
) -> DataFrame:
    """Group by SQL expressions and compute the named SQL aggregates."""
    return table.groupBy(*to_columns(keys)).agg(
        *to_columns(alias_expressions(measures))
    )


def melt(
    table: DataFrame,
    keep: Iterable[str],
    name_column: str,
    groups: Mapping[str, Mapping[str, str]],
    schema: str,
) -> DataFrame:
    """Reshape to long format: one row per input row and group, with the group's name and expression values.

    ``schema`` defines the value columns. Any column that a group omits is null in that group's rows.
    """
    fields = StructType.fromDDL(schema)

    def build_struct(name: str, values: Mapping[str, str]) -> str:
        casts = {
            f.name: f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()})"
            for f in fields
        }
        return struct({name_column: literal(name)} | casts)

    structs = [build_struct(name, values) for name, values in groups.items()]
    melted = table.selectExpr(
        *map(quote, keep), f"inline({array(structs or [build_struct('', {})])})"
    )
    return melted if structs else melted.where("false")


def unpivot(
    table: DataFrame,
    keep: Sequence[str],
    name_column: str,
    value_column: str,
    values: Mapping[str, str],
    data_type: str,
) -> DataFrame:
    """Reshape like ``melt``, but with one value per name. The query plan stays small for hundreds of columns."""
    value_array = array(
        (f"CAST({sql} AS {data_type})" for sql in values.values()), data_type
    )
    exploded = table.selectExpr(
        *map(quote, keep), f"posexplode({value_array}) AS (_place, _value)"
    )
    name_expr = f"string({literal(list(values))}[_place])"
    return project(exploded, keep, {name_column: name_expr, value_column: "_value"})


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def empty_like(table: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema, for inferring a transformation's output types."""
    return table.limit(0)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(table: DataFrame, *keys: str, store: bool = False) -> DataFrame:
    """Repartition to the default parallelism if the input files are too few and too small for Spark to split.

    Call this before expensive per-row work. Set ``store`` to materialize the repartitioned table if it
    is read repeatedly. Larger tables are returned unchanged.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    uris = table.inputFiles()
    file_sizes = map(HadoopFileSystem(table.sparkSession).size_of, uris)
    if not 0 < len(uris) < cores or any(
        total > cores * _SMALLEST_SPLIT_BYTES for total in accumulate(file_sizes)
    ):
        return table
    repartitioned = table.repartition(cores, *keys)
    return materialize(repartitioned) if store else repartitioned
