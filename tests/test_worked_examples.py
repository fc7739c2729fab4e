"""Tests that run jobs on small tables and compare the output with hand-computed results."""

import pytest

from foldwright.features.target_encoding import rank_encoding_columns
from foldwright.jobs import encoding, features, scoring
from foldwright.operators.frames import create_local_table
from tests.support import assert_same_rows, table

BOOKINGS = "row_no bigint, booking_id string, port string, risk_a double, risk_b double, risk_c double"
TABLES = {
    "booking_train": (
        f"{BOOKINGS}, cancelled string",
        [
            (1, "1_1", "b", 0.9, 0.9, 0.9, "True"),
            (2, "1_2", "a", 0.1, 0.1, 0.8, "True"),
            (3, "2_1", "b", 0.1, 0.1, 0.2, "False"),
            (4, "3_1", "a", 0.1, 0.9, 0.1, "False"),
        ],
    ),
    "booking_test": (
        BOOKINGS,
        [
            (1, "1_3", None, 1.0, 1.0, None),
            (2, "1_4", "c", 0.8, 0.8, 0.5),
            (3, "4_1", "b", 0.0, 0.65, 0.5),
        ],
    ),
    "booking_template": (
        "row_no bigint, booking_id string, cancelled string",
        [(n, "x", "false") for n in range(4)],
    ),
    "listing_train": (
        "row_no bigint, district string, rent string",
        [(0, "n", "100"), (1, "n", "310"), (2, "s", "200"), (3, "e", "190")],
    ),
    "listing_test": ("row_no bigint, district string", [(0, "n"), (1, "unseen")]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("worked")
    null_columns = [
        f"string(NULL) AS {name}"
        for name in ("seller_code", "berth", "fare_class", "insured")
    ]
    for name, (schema, rows) in TABLES.items():
        extra_columns = null_columns if "port" in schema else []
        create_local_table(spark, rows, schema).selectExpr(
            "*", *extra_columns
        ).write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_mode_imputation_breaks_ties_by_lowest_value(spark, folder):
    assert [
        row.port for row in sorted(encoding.impute_mode(spark, folder).collect())
    ] == ["a", "c", "b"]


def test_group_size_counts_train_and_test_rows(spark, folder):
    sizes_df = features.group_size(spark, folder).select("groupkey", "groupkey__size")
    assert sorted(sizes_df.collect()) == [("1", 4)] * 4 + [("2", 1), ("3", 1), ("4", 1)]


def test_regression_target_encoding_smooths_toward_global_mean(spark, folder):
    expected_train = [(310 + 20 * 200) / 21, (100 + 20 * 200) / 21, 200.0, 200.0]
    expected_test = [(410 + 20 * 200) / 22, 200.0]
    actual = [
        row.encoded
        for row in sorted(encoding.target_encode_regression(spark, folder).collect())
    ]
    assert actual == pytest.approx(expected_test + expected_train)


def test_selects_first_blend_with_perfect_accuracy(spark, folder):
    expected = [("blend_sq", 0.5, 0.75, False), ("blend_cube", 0.5, 0.75, False)]
    expected += [("stack", 0.5, 1.0, True), ("stack_blend", 0.5, 1.0, False)]
    assert_same_rows(scoring.select_blend(spark, folder).collect(), expected)


def test_submission_blends_scores_nine_to_four_and_boosts_high_confidence_groups(
    spark, folder
):
    expected = [
        (1, "1_3", 1.0, "True"),
        (2, "1_4", 0.9, "True"),
        (3, "4_1", 0.2, "False"),
        (4, "x", None, "False"),
    ]
    assert_same_rows(scoring.scores_to_submission(spark, folder).collect(), expected)


def test_delimited_column_ranks_above_lower_cardinality_column(spark):
    rows = [("abc"[n % 3], f"x/{n % 4}", "yn"[n % 2]) for n in range(20)]
    ranked = rank_encoding_columns(
        table(spark, "plain string, delimited string, two_valued string", rows)
    )
    assert [(entry.column, float(entry.score)) for entry in ranked] == [
        ("delimited", 0.9),
        ("plain", 0.85),
    ]
