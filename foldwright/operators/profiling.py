"""Column profiling: statistics and heuristics for identifiers, boolean flags, signs and cardinality."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from foldwright.functions.flags import count_flag_tokens, flag_token
from foldwright.functions.numbers import looks_numeric, number
from foldwright.functions.sql import array, literal, quote, struct
from foldwright.functions.text import NULL_CATEGORY, SEPARATORS
from foldwright.operators.frames import aggregate, project, with_columns
from foldwright.operators.sampling import meets_ratio
from foldwright.workspace import materialize

# Identifier column names end in "id" or contain "recordid" or "rowid".
ID_NAME_PATTERN = r"(?i)id\s*$|recordid|rowid"
MIN_UNIQUE_RATIO = Fraction("0.9")
MIN_ID_LENGTH = 6
MIN_NON_NEGATIVE_RATIO = Fraction("0.9")
MIN_FLAG_NON_NULL_RATIO = Fraction("0.8")
MAX_FLAG_VARIANTS = 5
MAX_NON_NEGATIVE_COLUMNS = 12
# ``FEW_DISTINCT`` uses a bounded-size sketch that is exact up to this many distinct values.
LOW_CARDINALITY_THRESHOLD = 32
# Estimation error is typically under 1%, so an estimate this far from a threshold is on the correct side of it.
_APPROX_DISTINCT_MARGIN = 0.06
_NON_NULL_COUNT = "sum(if(value IS NULL, 0L, repeats))"
# Columns of these types can be unpivoted together and profiled in a single scan.
_MIXABLE_TYPES = {"boolean", "int", "bigint", "double"}
_MIXED = "mixed"


class ProfileMetric(Enum):
    """Optional profile metrics. A scan computes only the requested ones."""

    DISTINCT = auto()
    FEW_DISTINCT = auto()
    DISTINCT_ESTIMATE = auto()
    MEDIAN_ESTIMATE = auto()
    SIGNS = auto()
    FLAG_TOKENS = auto()
    NUMERIC_TEXT = auto()
    SEPARATORS = auto()


@dataclass(frozen=True)
class ColumnProfile:
    """Summary statistics for one column. Null and NaN count as missing; infinities do not."""

    name: str
    data_type: str
    rows: int = 0
    non_null: int = 0
    distinct: int = 0
    mean_length: float | None = None
    holds_null_category: bool = False
    median_estimate: float | None = None
    non_negative: int = 0
    flag_spellings: int = 0
    non_flags: int = 0
    numeric_matches: int = 0
    separator_hits: Sequence[int] = (0,) * len(SEPARATORS)

    @property
    def category_count(self) -> int:
        """The number of distinct values, treating null as ``NULL_CATEGORY``."""
        return self.distinct + (
            self.non_null < self.rows and not self.holds_null_category
        )

    @property
    def is_nearly_unique(self) -> bool:
        return meets_ratio(self.distinct, MIN_UNIQUE_RATIO, self.non_null)

    @property
    def has_id_values(self) -> bool:
        return self.is_nearly_unique and (
            self.mean_length is None or self.mean_length >= MIN_ID_LENGTH
        )

    @property
    def is_id(self) -> bool:
        return is_id_name(self.name) or self.has_id_values

    @property
    def is_flag(self) -> bool:
        return self.non_flags == 0 and 1 <= self.flag_spellings <= MAX_FLAG_VARIANTS

    @property
    def is_filled_flag(self) -> bool:
        return self.is_flag and meets_ratio(
            self.non_null, MIN_FLAG_NON_NULL_RATIO, self.rows
        )

    @property
    def is_non_negative(self) -> bool:
        return meets_ratio(self.non_negative, MIN_NON_NEGATIVE_RATIO, self.non_null)


Profiles = Mapping[str, ColumnProfile]


@dataclass(frozen=True)
class ValueCounts:
    """Materialized value counts for string columns, as ``(column_no, value, repeats)`` rows. Includes nulls."""

    columns: list[str]
    table: DataFrame

    @classmethod
    def of(cls, table: DataFrame, columns: Sequence[str]) -> "ValueCounts":
        return cls(
            list(columns),
            materialize(_cells(table, columns, "string", is_grouped=True)),
        )


def is_id_name(name: str) -> bool:
    return re.search(ID_NAME_PATTERN, name) is not None


def non_negative_columns(
    profiles: Profiles, limit: int = MAX_NON_NEGATIVE_COLUMNS
) -> list[str]:
    return [name for name, profile in profiles.items() if profile.is_non_negative][
        :limit
    ]


def profile_columns(
    table: DataFrame,
    columns: Sequence[str],
    *metrics: ProfileMetric,
    known: ValueCounts | None = None,
) -> dict[str, ColumnProfile]:
    """Profile any number of columns in a single query that reads each column once.

    Columns of the same type are unpivoted and aggregated together, so neither the plan nor the number
    of jobs grows with the column count. An exact distinct count already requires grouping by value, so
    each value is then evaluated once and weighted by its frequency. Pass precomputed value counts as
    ``known`` to avoid rescanning the string columns in that case. If neither an exact distinct count nor
    a median is requested, all numeric types share one scan.
    """
    if not columns:
        return {}
    types = dict(table.dtypes)
    mixable = _MIXABLE_TYPES.intersection(types[name] for name in columns)
    use_shared_scan = len(mixable) > 1 and {
        ProfileMetric.DISTINCT,
        ProfileMetric.MEDIAN_ESTIMATE,
    }.isdisjoint(metrics)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[
            _MIXED if use_shared_scan and types[name] in mixable else types[name]
        ].append(name)

    # The approximate median is unweighted, so it needs the ungrouped values.
    is_grouped = (
        ProfileMetric.DISTINCT in metrics
        and ProfileMetric.MEDIAN_ESTIMATE not in metrics
    )
    summaries = []
    for data_type, names in columns_by_type.items():
        if data_type == _MIXED:
            cells = _unpivot_mixed_types(table, {name: types[name] for name in names})
        else:
            can_reuse_counts = (
                is_grouped and known is not None and known.columns == names
            )
            cells = (
                known.table
                if can_reuse_counts
                else _cells(table, names, data_type, is_grouped)
            )
            cells = with_columns(
                cells, {"value_hash": "xxhash64(value)", "spelling": "value"}
            )
        cells = with_columns(
            cells,
            (
                {"token": flag_token("spelling")}
                if ProfileMetric.FLAG_TOKENS in metrics
                else {}
            ),
        )
        aggregates = {
            "name": f"{literal(names)}[column_no]",
            "rows": "sum(repeats)",
            "non_null": _NON_NULL_COUNT,
        }
        for metric in metrics:
            aggregates |= _metric_aggregates(metric, data_type, is_grouped)
        summaries.append(aggregate(cells, ["column_no"], aggregates).drop("column_no"))

    summary = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    profiles = {name: ColumnProfile(name, types[name]) for name in columns}
    for row in summary.collect():
        known = {
            field: value for field, value in row.asDict().items() if value is not None
        }
        profiles[row.name] = ColumnProfile(data_type=types[row.name], **known)
    return profiles


def profile_numeric_columns(
    table: DataFrame,
    columns: Sequence[str],
    *metrics: ProfileMetric,
    others: Sequence[str] = (),
) -> dict[str, ColumnProfile]:
    """Profile columns to detect low cardinality or near-uniqueness, usually without shuffling values.

    ``distinct`` is exact below ``LOW_CARDINALITY_THRESHOLD`` and when the distinct ratio is close to
    ``MIN_UNIQUE_RATIO``; otherwise it is approximate. Columns in ``others`` are profiled in the same scan
    but are not recounted for identifier detection.
    """
    profiles = profile_columns(
        table, [*columns, *others], ProfileMetric.DISTINCT_ESTIMATE, *metrics
    )
    borderline_columns = [
        name
        for name, profile in profiles.items()
        if name not in others
        if profile.distinct >= LOW_CARDINALITY_THRESHOLD
        and abs(profile.distinct / profile.non_null - MIN_UNIQUE_RATIO)
        < _APPROX_DISTINCT_MARGIN
    ]
    return profiles | profile_columns(
        table, borderline_columns, ProfileMetric.DISTINCT, *metrics
    )


def _cells(
    table: DataFrame, columns: Sequence[str], data_type: str, is_grouped: bool
) -> DataFrame:
    """Unpivot columns of the same type into ``(column_no, value, repeats)`` rows."""
    cells = table.selectExpr(
        f"posexplode({array(_value(name, data_type) for name in columns)}) AS (column_no, value)"
    )
    if is_grouped:
        return aggregate(cells, ["column_no", "value"], {"repeats": "count(*)"})
    return with_columns(cells, {"repeats": "1L"})


def _unpivot_mixed_types(table: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Unpivot mixed numeric columns as doubles, deriving each hash and flag string from the original type."""
    fields = {data_type: f"as_{data_type}" for data_type in types.values()}
    null_fields = {field: f"{data_type}(NULL)" for data_type, field in fields.items()}
    structs = (
        struct(
            {"column_no": str(column_no)}
            | null_fields
            | {fields[data_type]: _value(name, data_type)}
        )
        for column_no, (name, data_type) in enumerate(types.items())
    )
    double_casts = (f"double({field})" for field in fields.values())
    string_casts = (
        f"string({field})"
        for data_type, field in fields.items()
        if data_type != "double"
    )
    return project(
        table.selectExpr(f"inline({array(structs)})"),
        ["column_no"],
        {
            "value": f"coalesce({', '.join(double_casts)})",
            "value_hash": f"xxhash64({', '.join(fields.values())})",
            "spelling": f"coalesce({', '.join(string_casts)})",
            "repeats": "1L",
        },
    )


def _value(column: str, data_type: str) -> str:
    return number(quote(column)) if data_type in ("float", "double") else quote(column)


def _count_where(condition: str) -> str:
    return f"sum(if({condition}, repeats, 0L))"


def _metric_aggregates(
    metric: ProfileMetric, data_type: str, is_grouped: bool
) -> dict[str, str]:
    """Map a metric's profile fields to SQL aggregates over ``value`` and ``repeats`` for the given data type."""
    is_string = data_type == "string"
    is_fractional = data_type in ("float", "double")
    string_aggregates = {
        "mean_length": f"try_divide(sum(length(value) * repeats), {_NON_NULL_COUNT})",
        "holds_null_category": f"bool_or(value = {literal(NULL_CATEGORY)})",
    }
    hash_expr = "if(value IS NULL, NULL, value_hash)"
    theta_estimate = f"theta_sketch_estimate(theta_sketch_agg({hash_expr}, {LOW_CARDINALITY_THRESHOLD.bit_length() - 1}))"
    match metric:
        case ProfileMetric.DISTINCT:
            distinct = "count(value)" if is_grouped else "count(DISTINCT value)"
            return {"distinct": distinct} | (string_aggregates if is_string else {})
        case ProfileMetric.FEW_DISTINCT:
            return {"distinct": f"least({theta_estimate}, {LOW_CARDINALITY_THRESHOLD})"}
        case ProfileMetric.DISTINCT_ESTIMATE:
            # 2^14 HyperLogLog registers give a standard error under 1%.
            hll_estimate = f"least(hll_sketch_estimate(hll_sketch_agg({hash_expr}, 14)), {_NON_NULL_COUNT})"
            estimate = f"if({theta_estimate} < {LOW_CARDINALITY_THRESHOLD}, {theta_estimate}, {hll_estimate})"
            return {"distinct": estimate} | (string_aggregates if is_string else {})
        case ProfileMetric.MEDIAN_ESTIMATE if not is_string and data_type != "boolean":
            return {"median_estimate": "percentile_approx(double(value), 0.5, 1000)"}
        case ProfileMetric.SIGNS if not is_string:
            return {"non_negative": _count_where("double(value) >= 0")}
        case ProfileMetric.FLAG_TOKENS if not is_fractional:
            return {
                "flag_spellings": count_flag_tokens("token"),
                "non_flags": _count_where("token = ''"),
            }
        case ProfileMetric.NUMERIC_TEXT if is_string:
            return {"numeric_matches": _count_where(looks_numeric("value"))}
        case ProfileMetric.SEPARATORS if is_string:
            match_counts = (
                _count_where(f"contains(value, {literal(separator)})")
                for separator in SEPARATORS
            )
            return {"separator_hits": array(match_counts)}
    return {}
