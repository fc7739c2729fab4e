import math

import pytest

from foldwright.functions import flags, numbers, text
from foldwright.functions.sql import array, literal, quote, struct, total
from foldwright.operators.frames import melt, project, unpivot
from foldwright.schema import ROW
from tests.support import column, evaluate, table


def test_literals_and_identifiers_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash\\",
        "line\nbreak",
        "${spark.app.name}",
        "\\u0041",
        "🙂",
        "",
        -1.5e-300,
        math.inf,
        2**40,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    special_char_name = "a.b `c`"
    assert (
        project(spark.range(1), [], {special_char_name: "7"})
        .selectExpr(quote(special_char_name))
        .first()[0]
        == 7
    )


def test_sum_of_thousands_of_terms_can_be_planned(spark):
    assert spark.range(1, 2).selectExpr(total(["id"] * 2000)).first()[0] == 2000


def test_parse_number_is_strict_and_returns_null_for_invalid_input(spark):
    valid = {"+4": 4, ".5": 0.5, "5.": 5, "007": 7, "1e2": 100, "  -3\t\n": -3}
    invalid = [
        "12d",
        "3f",
        "1,5",
        "0x1F",
        "",
        " ",
        ".",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "٣",
        None,
    ]
    parsed = evaluate(spark, numbers.parse_number("x"), "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_looks_numeric_rejects_some_parseable_formats(spark):
    cases = {
        "-12.5": True,
        "٣٤": True,
        "1e2": False,
        "+4": False,
        " 1": False,
        "1\n": False,
        "5.": False,
    }
    assert evaluate(spark, numbers.looks_numeric("x"), "string", cases) == list(
        cases.values()
    )


def test_flag_parsing_ignores_case_and_surrounding_whitespace(spark):
    cases = {
        "TRUE ": 1,
        "　Yes": 1,
        "t": 1,
        "1": 1,
        " n": 0,
        "fAlSe": 0,
        "": None,
        "1.0": None,
        None: None,
    }
    assert evaluate(spark, flags.parse_flag("x"), "string", cases) == list(
        cases.values()
    )
    assert evaluate(
        spark, flags.parse_true_false("x"), "string", ["True", "yes", "0"]
    ) == [1, None, None]


@pytest.mark.parametrize(
    ("data_type", "examples", "wanted"),
    [
        ("string", [" TRUE", "false", None], "true_false"),
        ("string", [None], "true_false"),
        ("bigint", [0, 0], "zero_one"),
        ("double", [0.0, 1.0], "other"),
        ("string", ["true", "0"], "other"),
    ],
)
def test_detects_template_format(spark, data_type, examples, wanted):
    format_exprs = flags.detect_format("x"), flags.detect_array_format(
        "collect_list(x)"
    )
    assert tuple(
        column(spark, data_type, examples).selectExpr(*format_exprs).first()
    ) == (wanted, wanted)


def test_text_profiles_count_code_points(spark):
    fields = struct(text.string_profile("x") | text.edge_tokens("x"))
    assert list(
        map(
            tuple,
            evaluate(spark, fields, "string", ["Ab 12", None, "ABC\n", "ё🙂🙂 Я²٣ "]),
        )
    ) == [
        (5, 2, 2, 2, 1, 0, 5, 0, "Ab", "12"),
        (0, 0, 0, 0, 0, 1, 0, 0, "", ""),
        (4, 1, 0, 3, 0, 0, 4, 0, "ABC", "ABC"),
        (8, 2, 1, 1, 1, 0, 6, 0, "ё🙂🙂", "Я²٣"),
    ]


def test_row_statistics_skip_nulls(spark):
    df = table(
        spark, "a double, b double, c double", [(0.0, None, 3.0), (None, None, None)]
    )
    partly_null, all_null = sorted(
        project(df, [ROW], numbers.row_statistics("array(a, b, c)")).collect()
    )
    assert partly_null[1:] == pytest.approx(
        (3, 1.5, math.sqrt(4.5), 3, 0, 1, 2, 1, math.log(4))
    )
    assert all_null[1:] == (0, None, None, None, None, 3, 3, 0, 0)
    empty_array_stats_df = project(df, [], numbers.row_statistics(array([], "double")))
    assert empty_array_stats_df.first() == (0, None, None, None, None, 0, 0, 0, 0)


def test_unpivoting_zero_columns_returns_empty_dataframe(spark):
    df = column(spark, "int", [1])
    for result_df in melt(df, [ROW], "name", {}, "value double"), unpivot(
        df, [ROW], "name", "value", {}, "double"
    ):
        assert result_df.dtypes[1:] == [("name", "string"), ("value", "double")]
        assert result_df.count() == 0
