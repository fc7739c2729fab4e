import pytest
from foldwright.operators.labels import ClassTarget, NumericTarget
from foldwright.schema import LABEL, ROW
from tests.support import column, collect_ordered, table


def test_classes_are_indexed_lexicographically_and_decoded_to_original_values(spark):
    df = column(spark, "bigint", [1, 2, 10, None])
    target = ClassTarget.fit(df, "x")
    assert collect_ordered(target.with_labels(df), LABEL) == [0, 2, 1, None]
    assert (target.task, target.unlabelled_rows) == ("multiclass", 1)
    decoded = {
        label_format: collect_ordered(
            target.with_classes(
                column(spark, "int", [1, 2, 3]), "x", "class", label_format
            ),
            "class",
        )
        for label_format in ("other", "true_false", "zero_one")
    }
    assert decoded == {
        "other": [10, 2, None],
        "true_false": ["True", "False", "False"],
        "zero_one": [1, 2, 3],
    }


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("string", [" TRUE", "false", None]),
        ("boolean", [True, False, None]),
        ("double", [2.5, 1e-9, float("nan")]),
    ],
)
def test_encodes_binary_target_across_data_types(spark, data_type, values):
    df = column(spark, data_type, values)
    target = ClassTarget.fit(df, "x")
    assert (collect_ordered(target.with_labels(df), LABEL), target.task) == (
        [1, 0, None],
        "binary",
    )


def test_high_cardinality_label_encoding_round_trips(spark):
    df = spark.range(30_000).selectExpr(f"id AS {ROW}", "100000 + id AS x")
    target = ClassTarget.fit(df, "x")
    decoded_df = target.with_classes(target.with_labels(df), LABEL, "class")
    assert (
        decoded_df.where(f"{LABEL} = {ROW} AND class = x").count()
        == target.class_count
        == 30_000
    )


def test_unparseable_numeric_target_yields_null_labels(spark):
    df = column(spark, "string", ["soon", None])
    assert collect_ordered(df, NumericTarget.fit(df, "x").label) == [None, None]
