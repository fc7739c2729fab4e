import statistics
from collections import Counter
from dataclasses import replace

import pytest

from foldwright.errors import DatasetError
from foldwright.features.synthesis import ALL_FEATURES, fit_features
from foldwright.features.target_encoding import TargetEncoder
from foldwright.jobs import encoding, features
from foldwright.schema import LABEL, ROW, data_columns, text_columns
from tests.brute_force import labelled_bookings, drop_missing
from tests.brute_force_features import TextColumn, synthesize
from tests.support import assert_same_rows, column, collect_ordered, read_rows, table


def as_columns(df):
    ordered = df.toArrow().sort_by(ROW).to_pydict()
    return {
        name: TextColumn(ordered[name]) if name in text_columns(df) else ordered[name]
        for name in data_columns(df)
    }


def assert_same_columns(actual, expected):
    assert list(actual) == list(expected)
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values), name


@pytest.fixture(scope="module")
def orders(spark):
    """Orders with column names that need quoting and so few numeric columns that row statistics use derived ones."""
    rows = [
        (
            f"party{n // 3:03}_{n}",
            [0.0, 0.0, 0.0, n * 1.5, None, float("inf") if n == 5 else 0.0][n % 6],
            f"-{n % 17}",
            ["a/1/x", "a/2", "b//y", None][n % 4],
            [" Yes", None, "n"][n % 3],
            None,
        )
        for n in range(120)
    ]
    return table(
        spark,
        "`order id` string, `net.fee` double, debt string, slot string, `it's` string, gone string",
        rows,
    )


@pytest.fixture(scope="module")
def order_features(orders):
    return fit_features(orders)


def test_all_features_match_reference_implementation(orders, order_features):
    assert_same_columns(
        as_columns(order_features.transform(orders)),
        synthesize(as_columns(orders), ALL_FEATURES),
    )


def test_group_statistics_and_interactions_use_derived_numerics_up_to_six_columns(
    spark,
):
    rows = [
        ("a_1", 2.0, 0.0, "y"),
        ("a_2", None, 4.0, "y"),
        ("b_1", 2.0, 4.0, None),
        ("b_2", 2.0, 4.0, None),
    ]
    df = table(spark, "code string, x double, y double, flag string", rows)
    actual = as_columns(fit_features(df).transform(df))
    numeric_columns = [
        "x",
        "y",
        "x__is_missing",
        "y__is_missing",
        "__row_missing_count",
        "__row_missing_ratio",
    ]
    assert [name for name in actual if name.endswith("__mean")] == [
        f"code__groupkey__{name}__mean" for name in numeric_columns
    ]
    assert [
        name
        for name in actual
        if name.startswith("flag__x__") and name.endswith("__zero")
    ] == [f"flag__x__{name}__zero" for name in numeric_columns]
    assert actual["code__groupkey__x__is_missing__mean"] == [0.5, 0.5, 0, 0]
    assert actual["code__groupkey____row_missing_ratio__max"] == [1 / 7] * 4
    assert actual["flag__x____row_missing_count__zero"] == [1, 0, 0, 0]


def test_group_statistics_aggregate_frequencies_when_input_has_no_numeric_columns(
    spark,
):
    codes_df = table(spark, "code string", zip(["a_1", "a_2", "a_2", "b_x"]))
    settings = replace(ALL_FEATURES, profiled_columns=0)
    actual = as_columns(fit_features(codes_df, settings).transform(codes_df))
    assert actual["code__groupkey__code__split_part0_freq__mean"] == [3, 3, 3, 1]
    assert_same_columns(actual, synthesize(as_columns(codes_df), settings))


def test_booking_features_with_two_numeric_columns_match_reference(spark, odd_dir):
    rows = read_rows(odd_dir, "booking_train") + read_rows(odd_dir, "booking_test")
    column_types = {
        "booking_id": TextColumn,
        "age": list,
        "meal_spend": list,
        "insured": TextColumn,
    }
    expected = synthesize(
        {
            name: column_type(row[name] for row in rows)
            for name, column_type in column_types.items()
        },
        ALL_FEATURES,
    )
    result = features.derived_number_features(spark, odd_dir).toArrow()
    actual = result.sort_by(
        [("split", "descending"), ("row_no", "ascending")]
    ).drop_columns(["split", "row_no"])
    assert actual.num_columns == 32
    nulls = [None] * len(rows)
    assert_same_columns(
        actual.to_pydict(),
        {name: expected.get(name, nulls) for name in actual.column_names},
    )


def test_saved_feature_model_applies_training_statistics_to_test_rows(
    spark, tiny_dir, tmp_path
):
    summaries = {
        row.feature: row
        for row in features.apply_saved_synthesis(
            spark, tiny_dir, str(tmp_path)
        ).collect()
    }
    party_counts = Counter(
        row["booking_id"].split("_")[0] for row in read_rows(tiny_dir, "booking_train")
    )
    sizes = [
        party_counts[row["booking_id"].split("_")[0]]
        for row in read_rows(tiny_dir, "booking_test")
    ]
    assert 0 in sizes
    mean = pytest.approx(statistics.fmean(sizes))
    assert summaries["booking_id__groupkey__size"][1:] == (True, len(sizes), mean, None)
    assert set(spark.read.parquet(f"{tmp_path}/features").columns) == {
        "row_no",
        *summaries,
    }


def test_excluding_expensive_features_matches_lean_feature_set(orders, order_features):
    lean_columns = [
        name
        for name in data_columns(order_features.transform(orders))
        if name not in order_features.expensive
    ]
    assert lean_columns == list(synthesize(as_columns(orders), ALL_FEATURES.lean()))


def test_keep_columns_are_exempt_from_id_pruning(spark):
    prices_df = table(
        spark, "price double, paid bigint", [(n * 1.1, n % 3) for n in range(40)]
    )
    settings = replace(ALL_FEATURES, keep_columns=("price",), exact=False)
    output_columns = fit_features(prices_df, settings).transform(prices_df).columns
    assert {"price", "price__z_like", "paid__log1p"} <= set(output_columns)
    assert "paid" not in output_columns


def test_column_name_collision_raises(spark):
    with pytest.raises(DatasetError, match="a__is_missing"):
        fit_features(table(spark, "a double, A__is_missing double", [(1.0, 2.0)]))


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_listing_feature_tables_match_reference(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    train = read_rows(input_dir, "listing_train")
    test = read_rows(input_dir, "listing_test")
    string_columns = text_columns(
        spark.read.parquet(f"{input_dir}/listing_test.parquet")
    )
    raw_columns = {
        name: (TextColumn if name in string_columns else list)(
            row[name] for row in train + test
        )
        for name in list(test[0])[1:]
    }
    expected = synthesize(raw_columns, ALL_FEATURES)

    summaries = []
    for name, values in expected.items():
        for split, non_missing in ("train", drop_missing(values[: len(train)])), (
            "test",
            drop_missing(values[len(train) :]),
        ):
            if isinstance(values, TextColumn):
                summaries.append(
                    (split, name, False, len(non_missing), None, len(set(non_missing)))
                )
            else:
                summaries.append(
                    (
                        split,
                        name,
                        True,
                        len(non_missing),
                        statistics.fmean(non_missing) if non_missing else None,
                        None,
                    )
                )
    output_dir = f"{tmp_path}/features"
    assert_same_rows(
        features.synthesize_features(spark, input_dir, output_dir).collect(), summaries
    )
    for split, rows in ("train", train), ("test", test):
        output_df = spark.read.parquet(f"{output_dir}/split={split}")
        assert (output_df.columns, output_df.count()) == (
            ["row_no", *expected],
            len(rows),
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_target_encoding_is_out_of_fold(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    labelled = labelled_bookings(read_rows(input_dir, "booking_train"))
    encoded = sorted(encoding.target_encode_oof(spark, input_dir).collect())
    assert [row[:2] for row in encoded] == [
        (row["row_no"], row["label"]) for row in labelled
    ]
    prior = statistics.fmean(row.label for row in encoded)
    for name in encoding.BOOKING_CATEGORIES:
        keys = ["__NA__" if row[name] is None else row[name] for row in labelled]
        counts = Counter((key, row.fold, row.label) for key, row in zip(keys, encoded))
        for key, row in zip(keys, encoded):
            negatives, positives = (
                sum(counts[key, fold, label] for fold in range(5) if fold != row.fold)
                for label in (0, 1)
            )
            assert (
                abs(
                    row[f"{name}__te"]
                    - (positives + 20 * prior) / (negatives + positives + 20)
                )
                < 1e-12
            )


def test_missing_column_is_encoded_as_null_category(spark):
    encoder = TargetEncoder.fit(
        table(spark, f"kind string, {LABEL} int", [(None, 1), ("a", 0)]), ["kind"]
    )
    assert collect_ordered(
        encoder.transform(column(spark, "int", [1])), "kind__te"
    ) == [11 / 21]
