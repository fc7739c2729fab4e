import datetime
import re
from decimal import Decimal

import pytest
from foldwright.operators import profiling
from foldwright.operators.cleaning import normalize_types, union_train_test
from foldwright.operators.profiling import (
    LOW_CARDINALITY_THRESHOLD,
    ProfileMetric,
    is_id_name,
    profile_columns,
    profile_numeric_columns,
)
from foldwright.operators.sampling import sample_text
from foldwright.schema import ROW
from tests.support import column, table


def texts(spark, **columns):
    row_count = max(map(len, columns.values()))
    padded = [
        values + [None] * (row_count - len(values)) for values in columns.values()
    ]
    return table(spark, ", ".join(f"{name} string" for name in columns), zip(*padded))


def test_numeric_and_separator_detection_at_thresholds(spark):
    columns = {
        "at_80": ["1", "-2", "3.5", "4", "1e3"],
        "below_80": ["1", "2", "3", "x"],
        "at_60": ["a/b-c", "a/b-c", "a/b-c", "a", "b"],
        "too_often_null": ["a:b", "c:d"],
        "all_null": [None],
    }
    samples = sample_text(texts(spark, **columns), list(columns))
    assert [name for name, sample in samples.items() if sample.is_numeric_like] == [
        "at_80"
    ]
    assert samples["at_60"].split_separators == ["/", "-"]
    assert (
        samples["too_often_null"].value_separators,
        samples["too_often_null"].split_separators,
    ) == ([":"], [])
    assert samples["all_null"].value_separators == []


def test_sampling_skips_leading_nulls_in_sparse_column(spark):
    df = spark.range(50_000).selectExpr(
        f"id AS {ROW}",
        "CASE WHEN id >= 40200 THEN 'text' WHEN id >= 40000 THEN '12' END AS x",
    )
    sample = sample_text(df.repartition(4), ["x"])["x"]
    assert (len(sample.values), sample.numeric_matches, sample.is_numeric_like) == (
        500,
        200,
        True,
    )


def test_flag_and_id_detection_at_thresholds(spark):
    columns = {
        "five_spellings": ["y", "N", " t", "f", "yes", "YES", "y", "y"],
        "six_spellings": ["y", "n", "t", "f", "yes", "no"],
        "sparse_flag": ["y"] * 7,
        "with_blank": ["y", ""],
        "codes": [f"code-{min(i, 8)}" for i in range(10)],
        "repeated_codes": [f"code-{min(i, 7)}" for i in range(10)],
        "short_codes": [f"cod-{i}" for i in range(10)],
        "null_category": ["__NA__", "__NA__", "a"],
    }
    profiles = profile_columns(
        texts(spark, **columns),
        list(columns),
        ProfileMetric.DISTINCT,
        ProfileMetric.FLAG_TOKENS,
    )
    assert [name for name, profile in profiles.items() if profile.is_flag] == [
        "five_spellings",
        "sparse_flag",
    ]
    assert [name for name, profile in profiles.items() if profile.is_filled_flag] == [
        "five_spellings"
    ]
    assert [name for name, profile in profiles.items() if profile.is_id] == ["codes"]
    assert (
        profiles["null_category"].category_count,
        profiles["sparse_flag"].category_count,
    ) == (2, 2)


def test_numeric_distinct_count_compares_exact_values(spark):
    df = table(
        spark,
        "whole bigint, real double",
        [(2**60, 0.0), (2**60 + 1, -0.0), (None, float("nan"))],
    )
    bigint_profile, double_profile = profile_columns(
        df, ["whole", "real"], ProfileMetric.DISTINCT
    ).values()
    assert (
        bigint_profile.distinct,
        double_profile.distinct,
        double_profile.non_null,
    ) == (2, 1, 2)


@pytest.mark.parametrize(
    "value",
    ["id % {}", "string(id % {})", "if(id % 97 = 0, NULL, (id % {} - 1) * -0.5D)"],
)
def test_capped_distinct_count_is_exact_up_to_threshold(spark, value):
    cardinalities = [1, 9, 10, 20, 21, 31, 32, 33, 65, 20_000]
    df = spark.range(20_000, numPartitions=7).selectExpr(
        *(f"{value.format(n)} AS c{n}" for n in cardinalities)
    )
    profiles = profile_columns(df, df.columns, ProfileMetric.FEW_DISTINCT)
    assert [profile.distinct for profile in profiles.values()] == [
        min(n, LOW_CARDINALITY_THRESHOLD) for n in cardinalities
    ]


def test_capped_distinct_count_shuffle_size_is_independent_of_cardinality(
    spark, monkeypatch
):
    shuffle_stats = []
    original_collect = type(spark.range(0)).collect

    def spy_collect(df):
        rows = original_collect(df)
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffle_stats.extend(
            re.findall(
                r"ShuffleQueryStage.*sizeInBytes=[\d.]+ (\w+), rowCount=([^)]+)", plan
            )
        )
        return rows

    monkeypatch.setattr(type(spark.range(0)), "collect", spy_collect)
    for row_count in 10_000, 1_000_000:
        profile_columns(
            spark.range(row_count, numPartitions=2), ["id"], ProfileMetric.FEW_DISTINCT
        )
    assert shuffle_stats == [("B", "2")] * 2


def test_exact_distinct_count_runs_only_for_numeric_columns_near_id_threshold(
    spark, monkeypatch
):
    exact_count_columns = []

    def spy_profile_columns(df, columns, *metrics):
        exact_count_columns.extend(columns if ProfileMetric.DISTINCT in metrics else [])
        return profile_columns(df, columns, *metrics)

    monkeypatch.setattr(profiling, "profile_columns", spy_profile_columns)
    numeric_df = spark.range(100_000).selectExpr(
        *(f"id % {n} AS c{n}" for n in (9, 50_000, 89_999, 90_000, 100_000))
    )
    profiles = profile_numeric_columns(numeric_df, numeric_df.columns)
    assert [profile.is_id for profile in profiles.values()] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert (exact_count_columns, profiles["c9"].distinct) == (["c89999", "c90000"], 9)


def test_empty_table_has_empty_profiles(spark):
    profile = profile_columns(
        column(spark, "string", []),
        ["x"],
        *set(ProfileMetric) - {ProfileMetric.DISTINCT_ESTIMATE},
    )["x"]
    assert not (profile.rows or profile.is_id or profile.is_flag)


def test_detects_id_column_names():
    assert all(
        map(is_id_name, ["id", " Case_ID ", "paid", "RowIdentifier", "old_recordid_2"])
    )
    assert not any(map(is_id_name, ["identity", "width", "id_card"]))


def test_union_train_test_reconciles_mismatched_schemas(spark):
    train_df = table(spark, "a bigint, b bigint, c boolean", [(1, 2, True)])
    test_df = table(spark, "b double, a string, d string", [(0.5, "n/a", "new")])
    assert sorted(union_train_test(train_df, test_df).collect()) == [
        ("test", 0, "n/a", 0.5, None, "new"),
        ("train", 0, "1", 2.0, True, None),
    ]


def test_normalize_types_casts_scalars_and_drops_arrays(spark):
    df = table(
        spark,
        "a date, b decimal(5,2), c array<int>, d smallint",
        [(datetime.date(2024, 3, 9), Decimal("1.25"), [1], 4)],
    )
    assert normalize_types(df).first().asDict() == {
        ROW: 0,
        "a": "2024-03-09",
        "b": 1.25,
        "d": 4,
    }


def test_exact_profile_evaluates_each_distinct_value_once(spark, monkeypatch):
    udf_calls = spark.sparkContext.accumulator(0)
    original_flag_token = profiling.flag_token
    spark.udf.register("examined", lambda value: udf_calls.add(1) or value, "string")
    monkeypatch.setattr(
        profiling, "flag_token", lambda value: original_flag_token(f"examined({value})")
    )
    df = column(spark, "string", ["Yes", "no", "12", "a/b", None] * 100 + ["12"] * 50)
    metrics = (
        ProfileMetric.DISTINCT,
        ProfileMetric.FLAG_TOKENS,
        ProfileMetric.NUMERIC_TEXT,
        ProfileMetric.SEPARATORS,
    )
    profile = profile_columns(df, ["x"], *metrics)["x"]
    assert (profile.rows, profile.non_null, profile.distinct, profile.mean_length) == (
        550,
        450,
        4,
        1100 / 450,
    )
    assert (profile.flag_spellings, profile.non_flags, profile.numeric_matches) == (
        2,
        250,
        150,
    )
    assert profile.separator_hits == [0, 100, 0, 0, 0]
    assert udf_calls.value == 5
