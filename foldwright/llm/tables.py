"""DataFrame helpers for document keys, scratch tables and skew-tolerant aggregation."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, nullif, pmod, struct, xxhash64

from foldwright.functions.sql import quote
from foldwright.operators.frames import shuffle_partitions
from foldwright.sources.files import HadoopFileSystem, escape_glob
from foldwright.workspace import get_checkpoint_dir

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NULL_ID_SENTINEL = 2**63 - 1


def column(name: str) -> Column:
    return col(quote(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def unused_column_name(df: DataFrame) -> str:
    existing = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in range(len(existing) + 1)
        if (name := f"_held{suffix}") not in existing
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build the key that identifies and sorts documents: the integer id (nulls last), then a hash of the text.

    Rows are treated as the same document only if both the id and the text match.
    """
    rank = coalesce(column(id_column).cast("long"), lit(_NULL_ID_SENTINEL))
    return struct(
        rank.alias("rank"), xxhash64(text_or_empty(text_column)).alias("version")
    )


def document_id(key: Column) -> Column:
    return nullif(key["rank"], lit(_NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        document_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching lookup row as a struct, which is null if there is no match.
    """
    temp_column = unused_column_name(df)
    joined = df.join(
        lookup_df.select(struct("*").alias(temp_column)),
        join_key == col(temp_column)["key"],
        "left",
    )
    return joined.withColumns(dict(build_columns(col(temp_column)))).drop(temp_column)


def add_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add per-group aggregates to each row, such as ``{"first": (F.min, F.col("id"))}``.

    Groups are salted by ``salt_by``, so a hot key is spread across tasks and only its partial aggregates
    are merged in one task. Each function must be able to merge its own results, as min, max and sum can.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(shuffle_partitions(df.sparkSession)))
    )
    partial = salted.groupBy(key, "_salt").agg(
        *(agg(value).alias(name) for name, (agg, value) in aggregates.items())
    )
    window = Window.partitionBy(key)
    merged = partial.withColumns(
        {name: agg(col(name)).over(window) for name, (agg, _) in aggregates.items()}
    )
    return salted.join(merged, [key, "_salt"]).drop("_salt")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage and cleaning up its shuffle files."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in a new checkpoint subdirectory, which is deleted on exit."""
    with HadoopFileSystem(spark).staging(get_checkpoint_dir(spark)) as staging_dir:
        yield lambda df: write_table(df, f"{staging_dir}/{uuid.uuid4().hex}")
