"""Build safe-mode features for all bundles at once.

Bundles have different schemas, so the data is held in long format (one row per cell), and each decision
that ``fit_features`` makes for a table becomes a column of a per-bundle aggregate. Both use the same
expressions and, when sorted by ``feature``, produce the same features.

Windows and exact aggregates span at most one bundle, whose files each fit in a single value.
Every key starts with the bundle id, so cells already partitioned by it need no further shuffle.
"""

from collections.abc import Iterable, Sequence
from enum import IntEnum
from functools import reduce
from itertools import combinations, islice

from pyspark.sql import DataFrame

from foldwright.bundles.reading import BUNDLE, cells_of, has_id_name, has_id_values
from foldwright.concurrency import run_concurrently
from foldwright.features import numeric, text
from foldwright.features.steps import CountOf
from foldwright.features.synthesis import FeatureSettings
from foldwright.functions import csv
from foldwright.functions.flags import count_flag_tokens, flag_token, parse_flag
from foldwright.functions.numbers import (
    clipped_log1p,
    finite_or_null,
    looks_numeric,
    parse_number,
    row_statistics,
    square,
)
from foldwright.functions.sql import array, indicator, literal, struct
from foldwright.functions.text import (
    SEPARATORS,
    category,
    cross_categories,
    pieces,
    string_profile,
)
from foldwright.operators import profiling, sampling
from foldwright.operators.frames import aggregate, project, with_columns
from foldwright.operators.sampling import meets_ratio_sql
from foldwright.workspace import materialize

_COLUMN_KEY = [BUNDLE, "column_no"]
_ROW_KEY = [BUNDLE, "row_no"]
_FEATURE_KEY = [BUNDLE, "feature"]


class _Stage(IntEnum):
    INPUT, GAP_FLAG, ROW_GAPS, TRANSFORM, TEXT, SPLIT, CROSS, ROW_STATISTIC = range(8)


def build_bundle_features(bundles: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return one row per ``bundle_id``, ``row_no`` and ``feature``, with ``text`` if ``is_text``, else ``number``.

    ``row_no`` is a zero-based index over the training records followed by the test records.
    """
    cells = materialize(_explode_cells(bundles))
    # A hash join on one row per column uses less memory than sorting the column's cells.
    profiles = materialize(_profile_columns(cells, settings)).hint("shuffle_hash")
    typed_cells = with_columns(
        cells.join(profiles, _COLUMN_KEY),
        {
            "value": f"if(is_parsed, {parse_number('cell')}, double({parse_flag('cell')}))"
        },
    )
    values = _apply_frequency_encoding(_build_column_features(typed_cells))
    crosses, row_stats = run_concurrently(
        bundles.sparkSession,
        lambda: _build_cross_features(values, settings),
        lambda: materialize(_build_row_statistics(values, settings)),
    )
    features = _union([values.where("NOT is_dropped"), crosses, row_stats])
    return project(
        features,
        [*_ROW_KEY, "feature", "is_text", "text"],
        {"number": finite_or_null("number")},
    )


def _explode_cells(bundles: DataFrame) -> DataFrame:
    column_names = "array_union(array_remove(train.header, target_col), test.header)"
    all_cells = f"concat({cells_of('train', 'name')}, {cells_of('test', 'name')})"
    column_struct = struct({"column_no": "place", "name": "name", "cells": all_cells})
    return (
        bundles.selectExpr(
            BUNDLE,
            f"inline(transform({column_names}, (name, place) -> {column_struct}))",
        )
        .selectExpr(*_COLUMN_KEY, "name", "posexplode(cells) AS (row_no, cell)")
        .selectExpr(
            "*",
            f"count(cell) OVER (PARTITION BY {BUNDLE}, column_no ORDER BY row_no) AS value_no",
        )
    )


def _profile_columns(cells: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Infer each column's type, compute its statistics, and decide which features to generate."""
    # Parse up front: aggregates do not share subexpressions, so each would otherwise reparse the text.
    parsed_cells = with_columns(
        cells, {"parsed": parse_number("cell"), "token": flag_token("cell")}
    )
    in_small_sample = f"cell IS NOT NULL AND value_no <= {sampling.SMALL_SAMPLE_SIZE}"
    is_numeric_like = meets_ratio_sql(
        f"count_if({in_small_sample} AND {looks_numeric('cell')})",
        sampling.MIN_NUMERIC_RATIO,
        f"count_if({in_small_sample})",
    )
    is_flag = (
        "count_if(token = '') = 0 "
        f"AND {count_flag_tokens('token')} <= {profiling.MAX_FLAG_VARIANTS} "
        f"AND {meets_ratio_sql('count(cell)', profiling.MIN_FLAG_NON_NULL_RATIO, 'count(*)')}"
    )
    profiles = aggregate(
        parsed_cells,
        [*_COLUMN_KEY, "name"],
        {
            "is_id": f"{has_id_name('name')} OR {has_id_values('cell', 'parsed', 'token')}",
            "is_string": f"{csv.infer_column_type('cell')} = 'string'",
            "is_parsed": f"{csv.infer_column_type('cell')} IN ('bigint', 'double') OR {is_numeric_like}",
            "is_flag": is_flag,
            "non_negative": meets_ratio_sql(
                "count_if(parsed >= 0)",
                profiling.MIN_NON_NEGATIVE_RATIO,
                "count(parsed)",
            ),
            "many_valued": f"size(collect_set(parsed + 0D)) >= {numeric.MIN_DISTINCT_VALUES}",
            "center": "median(parsed)",
            "spread": f"percentile(abs(parsed), {numeric.SPREAD_QUANTILE})",
            "value_separator": _detect_separator(
                f"cell IS NOT NULL AND value_no <= {sampling.LARGE_SAMPLE_SIZE}"
            ),
            "separator": _detect_separator(f"row_no < {sampling.LARGE_SAMPLE_SIZE}"),
        },
    )

    def within_column_limit(condition: str, limit: int) -> str:
        return f"{condition} AND count_if({condition}) OVER (PARTITION BY {BUNDLE} ORDER BY column_no) <= {limit}"

    is_numeric = "(is_parsed OR is_flag)"
    is_delimited = "is_string AND value_separator IS NOT NULL"
    return project(
        profiles,
        [
            *_COLUMN_KEY,
            "is_id",
            "is_parsed",
            "many_valued",
            "center",
            "spread",
            "separator",
        ],
        {
            "is_numeric": is_numeric,
            "is_non_negative": "non_negative OR NOT is_parsed",
            "gets_flag": within_column_limit(is_numeric, settings.missing_flags),
            "gets_transforms": within_column_limit(
                is_numeric, settings.transformed_columns
            ),
            "gets_profile": within_column_limit(
                f"NOT {is_numeric}", settings.profiled_columns
            ),
            "gets_split": f"{within_column_limit(is_delimited, settings.split_columns)} AND separator IS NOT NULL",
        },
    )


def _detect_separator(in_sample: str) -> str:
    cases = []
    for separator in map(literal, SEPARATORS):
        match_count = f"count_if({in_sample} AND contains(cell, {separator}))"
        cases.append(
            f"WHEN {meets_ratio_sql(match_count, sampling.MIN_SEPARATOR_RATIO, f'count_if({in_sample})')} THEN {separator}"
        )
    return f"CASE {' '.join(cases)} END"


def _build_column_features(typed_cells: DataFrame) -> DataFrame:
    null_counts = aggregate(
        typed_cells,
        _ROW_KEY,
        {
            "gaps": "count_if(if(is_numeric, value IS NULL, cell IS NULL))",
            "width": "count(*) + count_if(gets_flag) + 1",
        },
    )
    transforms = [
        ("is_non_negative", clipped_log1p("value")),
        ("many_valued", square("value")),
        ("many_valued AND spread > 0", "try_divide(value - center, spread)"),
    ]
    text_features = string_profile("cell") | text.edge_token_fields("cell")
    return _union(
        [
            _explode_features(
                typed_cells,
                _Stage.INPUT,
                [("is_numeric", "value"), ("NOT is_numeric", "cell")],
                dropped="is_id",
            ),
            _explode_features(
                typed_cells.where("gets_flag"),
                _Stage.GAP_FLAG,
                _as_unconditional([indicator("value IS NULL")]),
            ),
            _explode_features(
                null_counts,
                _Stage.ROW_GAPS,
                _as_unconditional(["gaps", "gaps / width"]),
            ),
            _explode_features(
                typed_cells.where("gets_transforms"), _Stage.TRANSFORM, transforms
            ),
            _explode_features(
                typed_cells.where("gets_profile"),
                _Stage.TEXT,
                _as_unconditional(text_features.values()),
            ),
            _build_split_features(typed_cells.where("gets_split")),
        ]
    )


def _build_split_features(cells: DataFrame) -> DataFrame:
    column_window = f"OVER (PARTITION BY {BUNDLE}, column_no)"
    parts = pieces("cell", "separator")
    numeric_second_count = f"count({parse_number(f'get({parts}, 1)')}) {column_window}"
    profiled_cells = with_columns(
        cells,
        {
            "width": f"max(size({parts})) {column_window}",
            "numeric_second": f"{numeric_second_count} >= {text.MIN_NUMERIC_PART_RATIO} * count(*) {column_window}",
        },
    )
    conditions = {
        "first": "true",
        "numeric_second": "numeric_second",
        "text_second": "NOT numeric_second",
        "last": f"width >= {text.MIN_WIDTH_FOR_LAST}",
        "group": "true",
    }
    cases = text.split_fields("cell", "separator", "width")
    features = [
        (conditions[case], feature)
        for case, fields in cases.items()
        for feature in fields.values()
    ]
    return _explode_features(profiled_cells, _Stage.SPLIT, features)


def _build_cross_features(values: DataFrame, settings: FeatureSettings) -> DataFrame:
    text_values = values.where("is_text")
    # Aggregate in two steps so a task holds only one step's hash tables in memory.
    category_counts = materialize(
        aggregate(text_values, [*_FEATURE_KEY, category("text")], {"size": "count(*)"})
    )
    cardinalities = aggregate(
        category_counts, _FEATURE_KEY, {"categories": "count(*)", "rows": "sum(size)"}
    )
    ratio = text.MAX_CARDINALITY_RATIO
    max_cardinality = f"greatest({text.MAX_CROSS_CATEGORIES}, rows * {ratio.numerator} DIV {ratio.denominator})"
    eligible = cardinalities.where(f"categories BETWEEN 2 AND {max_cardinality}")
    rows = _collect_top_features(
        text_values, eligible, "categories, feature", "text", settings.cross_columns
    )
    pairs = islice(combinations(range(settings.cross_columns), 2), settings.cross_pairs)
    crosses = []
    for first, second in pairs:
        cross_expr = cross_categories(f"get(chosen, {first})", f"get(chosen, {second})")
        crosses += [
            (f"size(chosen) > {second}", feature)
            for feature in (cross_expr, CountOf(cross_expr))
        ]
    return _apply_frequency_encoding(_explode_features(rows, _Stage.CROSS, crosses))


def _build_row_statistics(values: DataFrame, settings: FeatureSettings) -> DataFrame:
    numeric_values = values.where("NOT is_text")
    is_non_negative = meets_ratio_sql(
        "count_if(number >= 0)", profiling.MIN_NON_NEGATIVE_RATIO, "count(number)"
    )
    eligible = aggregate(
        numeric_values, _FEATURE_KEY, {"qualifies": is_non_negative}
    ).where("qualifies")
    rows = _collect_top_features(
        numeric_values, eligible, "feature", "number", settings.row_statistic_columns
    )
    return _explode_features(
        rows, _Stage.ROW_STATISTIC, _as_unconditional(row_statistics("chosen").values())
    )


def _collect_top_features(
    values: DataFrame, eligible: DataFrame, order: str, value_col: str, limit: int
) -> DataFrame:
    """For each row, collect its bundle's first ``limit`` eligible features into the array column ``chosen``."""
    rank_expr = f"row_number() OVER (PARTITION BY {BUNDLE} ORDER BY {order}) - 1"
    # Materialize first so a task does not hold the per-feature and per-row aggregates in memory at once.
    ranked = project(materialize(eligible), _FEATURE_KEY, {"place": rank_expr})
    top_features = ranked.where(f"place < {limit}").hint("shuffle_hash")
    by_rank = array(
        f"max(if(place = {rank}, {value_col}, NULL))" for rank in range(limit)
    )
    return aggregate(
        values.join(top_features, _FEATURE_KEY),
        _ROW_KEY,
        {"chosen": f"slice({by_rank}, 1, int(count(*)))"},
    )


def _as_unconditional(
    features: Iterable[str | CountOf],
) -> list[tuple[str, str | CountOf]]:
    return [("true", feature) for feature in features]


def _explode_features(
    rows: DataFrame,
    stage: _Stage,
    features: Iterable[tuple[str, str | CountOf]],
    dropped: str = "false",
) -> DataFrame:
    """Explode (condition, expression) pairs into feature rows, keeping those whose condition is true.

    Feature ids sort by stage, then source column, then position in ``features``.
    """
    specs = list(features)
    exprs = [
        feature.key if isinstance(feature, CountOf) else feature for _, feature in specs
    ]
    types = [
        data_type
        for _, data_type in project(
            rows, [], {f"_{i}": expr for i, expr in enumerate(exprs)}
        ).dtypes
    ]
    column_no = "column_no" if "column_no" in rows.columns else "0"
    feature_structs = [
        struct(
            {
                "applies": condition,
                "feature": f"shiftleft({stage.value}L, 40) + shiftleft(bigint({column_no}), 8) + {position}",
                "is_text": literal(data_type == "string"),
                "is_counted": literal(isinstance(feature, CountOf)),
                "text": expr if data_type == "string" else "string(NULL)",
                "number": (
                    "double(NULL)" if data_type == "string" else f"double({expr})"
                ),
            }
        )
        for position, ((condition, feature), expr, data_type) in enumerate(
            zip(specs, exprs, types)
        )
    ]
    exploded = rows.selectExpr(
        *_ROW_KEY, f"{dropped} AS is_dropped", f"inline({array(feature_structs)})"
    )
    return exploded.where("applies").drop("applies")


def _apply_frequency_encoding(features: DataFrame) -> DataFrame:
    """Materialize the feature rows, replacing each ``is_counted`` text with the number of rows that share it."""
    values = materialize(features)
    frequency = f"double(count(*) OVER (PARTITION BY {BUNDLE}, feature, text))"
    passthrough_cols = [*_ROW_KEY, "feature", "is_dropped"]
    counts = project(
        values.where("is_counted"),
        passthrough_cols,
        {"is_text": "false", "number": frequency},
    )
    return values.where("NOT is_counted").unionByName(
        materialize(counts), allowMissingColumns=True
    )


def _union(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
