import re
from collections import Counter

import pytest
from pyspark.sql.functions import udf

from foldwright.features.groups import fit_group_features
from foldwright.features.steps import CountOf, FeatureModel, fit_frequency_encoding
from foldwright.operators.frames import create_local_table
from foldwright.operators.lookup import (
    FOUND,
    LookupTable,
    get_broadcast_threshold,
    keyed_cells,
    salted_left_join,
)
from foldwright.schema import ROW
from foldwright.streaming.files import run_available_now
from tests.support import NO_BROADCAST, column, collect_ordered, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
VALUES = [None, "", "1:a", "a"] * 10 + ["hot"] * 300 + [f"tail-{i}" for i in range(600)]


@pytest.mark.parametrize(
    ("threshold", "key_count", "large_count"),
    [("10m", 2, 0), ("10m", 10, 0), ("8k", 2, 1), ("8k", 10, 4), ("-1", 2, 2)],
)
def test_all_join_strategies_return_same_entries(
    spark, threshold, key_count, large_count
):
    lengths = [20, *range(1, key_count)]
    keys = [f"left(x, {length})" for length in lengths]
    probe_values = [*VALUES, "unseen"]
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        lookup = LookupTable.summarising(
            keyed_cells(column(spark, "string", VALUES), keys), {"size": "count(*)"}
        )
        sizes = collect_ordered(
            lookup.attach(column(spark, "string", probe_values), keys), f"{FOUND}.size"
        )

    expected = {
        length: Counter(value and value[:length] for value in VALUES)
        for length in lengths
    }
    assert len(lookup.large_keys) == large_count
    assert sizes == [
        [expected[length].get(value and value[:length]) for length in lengths]
        for value in probe_values
    ]


def test_small_lookups_reuse_one_broadcast_without_shuffle_or_python_udf(spark):
    df = column(spark, "string", VALUES)
    keys = [f"left(x, {length})" for length in range(20)]
    joined_df = LookupTable.summarising(
        keyed_cells(df, keys), {"size": "count(*)"}
    ).attach(df, keys)
    joined_df.collect()
    plan = (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert Counter(re.findall(r"- (\w*Exchange|\w*Python)", plan)) == {
        "BroadcastExchange": 1,
        "ReusedExchange": 19,
    }


def test_streaming_join_salts_hot_keys_detected_at_fit_time(spark, tmp_path):
    df = column(spark, "string", VALUES)
    df.write.parquet(f"{tmp_path}/in")
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "16"}):
        lookup = LookupTable.summarising(
            keyed_cells(df, ["x"]), {"size": "count(*)"}
        ).with_hot_entries("size")
        joined_df = lookup.attach(
            spark.readStream.schema(df.schema).parquet(f"{tmp_path}/in"), ["x"]
        )
        output_df = joined_df.selectExpr(
            "x", f"{FOUND}[0].size AS size", "spark_partition_id() AS task"
        )
        run_available_now(
            output_df.writeStream.options(
                path=f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
            )
        )
    hot_rows = spark.read.parquet(f"{tmp_path}/out").where("x = 'hot'").collect()
    assert [row.size for row in hot_rows] == [300] * 300
    assert max(Counter(row.task for row in hot_rows).values()) < 150


@pytest.mark.parametrize("hot_key", ["'7'", "'absent from the entries'"])
def test_salted_join_spreads_skewed_key_across_partitions(spark, hot_key):
    probe_df = spark.range(300_000).selectExpr(
        f"id AS {ROW}", f"if(id % 3 = 0, {hot_key}, string(id % 5000)) AS key"
    )
    lookup_df = spark.range(5000).selectExpr("string(id) AS key", "id AS value")
    with settings(spark, NO_BROADCAST | {"spark.sql.shuffle.partitions": "32"}):
        joined_df = salted_left_join(probe_df, lookup_df, "key")
        partition_sizes = dict(
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        assert joined_df.where("NOT value <=> try_cast(key AS BIGINT)").count() == 0
    assert sum(partition_sizes.values()) == 300_000
    assert max(partition_sizes.values()) < 3 * 300_000 / 32


@pytest.mark.parametrize(
    ("setting", "size"), [("10485760b", 10 * 2**20), ("64MB", 64 * 2**20), ("-1", -1)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, size):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert get_broadcast_threshold(spark) == size


def test_chained_large_lookups_do_not_recompute_earlier_joins(spark):
    df = column(spark, "string", VALUES)
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(value):
        udf_calls.add(1)
        return value

    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        count_step, count_exprs = fit_frequency_encoding(
            df, {"same": CountOf("x"), "same_start": CountOf("left(x, 1)")}
        )
        group_step, group_exprs = fit_group_features(
            df, {"end": "right(x, 1)", "ending": "right(x, 2)"}, {}
        )
        model = FeatureModel([count_step, group_step], count_exprs | group_exprs)
        features_df = model.transform(df.withColumn("x", count_calls("x")))
        actual = collect_ordered(
            features_df, "array(same, same_start, end__size, ending__size)"
        )

    key_slices = slice(None), slice(1), slice(-1, None), slice(-2, None)
    key_columns = [
        [value and value[key_slice] for value in VALUES] for key_slice in key_slices
    ]
    assert actual == [
        [keys.count(keys[i]) for keys in key_columns] for i in range(len(VALUES))
    ]
    assert (
        features_df._jdf.queryExecution().analyzed().toString().count("- Aggregate ")
        == 2
    )
    assert udf_calls.value <= 5 * len(VALUES)


def test_large_lookup_preserves_duplicate_rows_and_avoids_object_hash_aggregate(spark):
    df = column(spark, "string", ["ab", "ab", "ac", None])
    keys = ["x", "left(x, 1)"]
    probe_df = column(spark, "string", ["ab", "az", "zz", None])
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        lookup = LookupTable.summarising(
            keyed_cells(df, keys), {"size": "count(*)", "no value": "max(double(NULL))"}
        )
        joined_df = lookup.attach(probe_df.union(probe_df), keys)
        entries = collect_ordered(joined_df, FOUND)
    expected = [
        [(2, None), (3, None)],
        [None, (3, None)],
        [None, None],
        [(1, None), (1, None)],
    ]
    assert entries[::2] == entries[1::2] == expected
    assert (
        "ObjectHashAggregate"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_unused_large_lookup_joins_are_pruned(spark):
    df = column(spark, "string", VALUES)
    count_specs = {
        "same": CountOf("x"),
        "same_reversed": CountOf("reverse(x)"),
        "same_start": CountOf("left(x, 1)"),
    }
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "8k"}):
        count_step, count_exprs = fit_frequency_encoding(df, count_specs)
        lengths_df = (
            FeatureModel([count_step], count_exprs | {"length": "length(x)"})
            .transform(df)
            .select(ROW, "length")
        )
        assert len(count_step.table.large_keys) == 2
        assert (
            "hashpartitioning"
            not in lengths_df._jdf.queryExecution().executedPlan().toString()
        )
        assert collect_ordered(lengths_df, "length") == [
            None if value is None else len(value) for value in VALUES
        ]


def test_multiple_large_lookups_return_same_rows_with_or_without_join_pruning(spark):
    df = create_local_table(
        spark,
        [(1, "ab"), (1, "ab"), (2, None), (3, ""), (None, "ac")],
        f"{ROW} bigint, x string",
    )
    keys = ["x", "left(x, 1)"]
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        lookup = LookupTable.summarising(keyed_cells(df, keys), {"size": "count(*)"})
        joined_df = lookup.attach(df, keys)
        assert collect_ordered(joined_df, "x") == ["ab", "ab", None, ""]
        assert collect_ordered(joined_df, f"{FOUND}.size") == [
            [2, 3],
            [2, 3],
            [1, 1],
            [1, 1],
        ]
        assert lookup.attach(df.limit(0), keys).collect() == []
