"""Salted joins for skewed data, where one key, such as a boilerplate line or duplicate group, may dominate a table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from foldwright.llm.tables import unused_column_name
from foldwright.operators.frames import shuffle_partitions
from foldwright.workspace import materialize

ROWS_PER_SALT = 10_000
SAMPLED_SHARE = 0.01


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run ``rows.join(other, keys, how)`` as an inner, left or semi join, salting the hot keys of ``rows``.

    Rows with a hot key are distributed across tasks by a hash of ``salt_by``, and the few matching rows of
    ``other`` are replicated for each salt. The choice of hot keys affects only the plan, never the result.
    The keys of ``rows`` are scanned twice, so it should be materialized. No Python runs in the tasks.
    """
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(other, list(keys), how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
        joined = df.join(broadcast(hot_keys), join_condition, "left")
        return joined.select(*df.columns, coalesce("_salts", lit(1)).alias("_salts"))

    salted = with_salt_count(rows).withColumn(
        "_salt", pmod(xxhash64(salt_by), "_salts").cast("int")
    )
    replicated = with_salt_count(other).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookup_salted(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Join a lookup table like ``tables.join_lookup``, salting keys that many distinct rows share."""
    temp_column = unused_column_name(df)
    keyed = df.select(key.alias("key"), struct("*").alias("row"))
    keyed_lookup = lookup.select("key", struct("*").alias(temp_column))
    # Spark cannot hash maps, so cast the row to a string, which works for any schema.
    joined = join_salted(
        keyed, keyed_lookup, ["key"], col("row").cast("string"), "left"
    ).select("row.*", temp_column)
    return joined.withColumns(dict(columns(col(temp_column)))).drop(temp_column)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the most frequent keys with their salt counts in ``_salts``, or None if no key needs salting.

    The key count is capped at the shuffle partition count, since any further key has less than one partition's share of rows.
    """
    spark = rows.sparkSession
    num_partitions = shuffle_partitions(spark)
    counts = (
        rows.select(*keys)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_seen"))
    )
    num_salts = least(
        ceil(col("_seen") / (SAMPLED_SHARE * ROWS_PER_SALT)), lit(num_partitions)
    ).cast("int")
    top_keys = counts.where(num_salts > 1).orderBy(desc("_seen")).limit(num_partitions)
    hot_keys = materialize(
        top_keys.select(
            *(col(key).alias(f"_hot_{key}") for key in keys), num_salts.alias("_salts")
        )
    )
    return None if hot_keys.isEmpty() else hot_keys
