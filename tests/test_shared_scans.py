"""Tests that fitting and applying features avoids redundant scans and value counts."""

from collections import Counter

import pytest

from foldwright.features import steps, synthesis
from foldwright.features.steps import CountOf, FeatureModel, fit_frequency_encoding
from foldwright.operators import profiling
from foldwright.operators.lookup import keyed_cells
from foldwright.operators.profiling import ProfileMetric, ValueCounts, profile_columns
from tests.support import column, collect_ordered, settings, table

NUMBERS = [
    (None, None, None),
    (float("nan"), 1, True),
    (-0.0, 0, False),
    (1.0, 2**53, True),
    (-1.0, 2**53 + 1, None),
]
TEXTS = [
    (None, "p", "a"),
    (None, "p", "a"),
    ("", None, "b"),
    ("__NA__", "q", None),
    ("yes", "q", "a"),
]


@pytest.mark.parametrize(
    "values", [NUMBERS * 2 + [(n / 3, n, None) for n in range(500)], NUMBERS, []]
)
def test_single_scan_of_mixed_numeric_types_matches_per_column_profiles(spark, values):
    df = table(spark, "a double, b bigint, c boolean", values)
    rows_read = spark.sparkContext.accumulator(0)
    metrics = (
        ProfileMetric.DISTINCT_ESTIMATE,
        ProfileMetric.SIGNS,
        ProfileMetric.FLAG_TOKENS,
    )

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    profiles = profile_columns(
        df.coalesce(1).mapInArrow(count_rows_read, df.schema), list("abc"), *metrics
    )
    assert profiles == {
        name: profile_columns(df.coalesce(1), [name], *metrics)[name] for name in "abc"
    }
    assert rows_read.value == len(values)


def test_synthesis_profiles_parsed_and_native_numerics_together_and_counts_strings_once(
    spark, monkeypatch
):
    profiled_columns, counted_keys = [], []

    def profile_spy(df, columns, *metrics, **options):
        profiled_columns.append(list(columns))
        return profile_columns(df, columns, *metrics, **options)

    for module in profiling, synthesis:
        monkeypatch.setattr(module, "profile_columns", profile_spy)
    monkeypatch.setattr(
        steps,
        "keyed_cells",
        lambda df, keys: counted_keys.extend(keys) or keyed_cells(df, keys),
    )
    synthesis.fit_features(
        table(
            spark,
            "fee double, debt string, note string",
            [(1.0, "2", "a b"), (None, "3", None)],
        )
    )
    assert ["fee", "debt"] in profiled_columns
    assert ["debt"] not in profiled_columns
    assert [key.partition("(")[0] for key in counted_keys] == ["concat"] * 3


@pytest.mark.parametrize(
    ("values", "keys"), [(TEXTS, "acb"), (TEXTS, "a"), ([], "acb")]
)
def test_precomputed_counts_give_same_profiles_and_frequencies(spark, values, keys):
    df = table(spark, "a string, b string, c string", values)
    metrics = (ProfileMetric.DISTINCT, ProfileMetric.FLAG_TOKENS)
    value_counts = ValueCounts.of(df, ["b", "a"])
    assert profile_columns(
        df, ["b", "a"], *metrics, known=value_counts
    ) == profile_columns(df, ["b", "a"], *metrics)

    encoding_step, counts = fit_frequency_encoding(
        df, {name: CountOf(f"`{name}`") for name in keys}, value_counts
    )
    test_rows = [*TEXTS, ("new", "new", "new")]
    encoded_df = FeatureModel([encoding_step], counts).transform(
        table(spark, "a string, b string, c string", test_rows)
    )
    frequencies = Counter(cell for row in values for cell in zip("abc", row))
    expected = [
        [frequencies[name, row["abc".index(name)]] for name in keys]
        for row in test_rows
    ]
    assert collect_ordered(encoded_df, f"array({', '.join(keys)})") == expected
