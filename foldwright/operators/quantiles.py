"""Exact quantiles of many columns in a few scans, without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value of a column in a single task. Here, each scan
only builds a histogram, and the next scan refines the bucket containing the target rank. Small
tables take two scans and a trillion rows take about four, regardless of the number of columns.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from foldwright.functions.sql import array, literal
from foldwright.operators.frames import aggregate, create_local_table

BUCKETS_PER_SCAN = 1024
# A range with at most this many values gets one bucket per value and needs no further refinement.
FINAL_RANGE_SIZE = 100_000

# Log-scale bucketing preserves sort order and covers all doubles with about 24,000 buckets.
_MAGNITUDE_BUCKET = (
    "if(value = 0, 0D, sign(value) * floor(8 * (least(ln(abs(value)), 710D) + 746)))"
)
_REFINED_BUCKET = "if(is_final, value, floor((value - from_value) / (to_value - from_value) * {buckets}))"
_BUCKET_AGGREGATES = {"size": "count(*)", "low": "min(value)", "high": "max(value)"}
_RANGE_SCHEMA = "series int, subset int, from_value double, to_value double, is_final boolean, rank double"


def exact_quantiles(
    table: DataFrame, wanted: Sequence[tuple[str, float]]
) -> list[float | None]:
    """Compute the linearly interpolated quantile for each (double expression, probability) pair, ignoring nulls."""
    return exact_quantiles_of_subsets(table, wanted, by=[], subsets=["true"])[0]


def exact_quantiles_of_subsets(
    table: DataFrame,
    wanted: Sequence[tuple[str, float]],
    by: Sequence[str],
    subsets: Sequence[str],
) -> list[list[float | None]]:
    """Compute ``exact_quantiles`` for possibly overlapping row subsets, sharing the scans between them.

    Each subset is a SQL predicate on the ``by`` columns, which must have low cardinality.
    """
    quantiles: list[list[float | None]] = [[None] * len(wanted) for _ in subsets]
    if not wanted:
        return quantiles
    value_exprs, probabilities = zip(*wanted)
    cells = table.selectExpr(
        *by, f"posexplode({array(value_exprs)}) AS (series, value)"
    ).where("value IS NOT NULL")
    in_subset = f"CASE subset {' '.join(f'WHEN {n} THEN {predicate}' for n, predicate in enumerate(subsets))} END"

    histogram = _build_initial_histogram(
        cells, by, len(subsets), in_subset, probabilities
    )
    while True:
        pending_ranges = []
        for (series, subset), buckets in _buckets_at_rank(histogram).items():
            quantiles[subset][series] = _try_resolve_quantile(buckets)
            if quantiles[subset][series] is None:
                (bucket,) = buckets
                is_final = bucket.size <= FINAL_RANGE_SIZE
                pending_ranges.append(
                    (
                        series,
                        subset,
                        bucket.low,
                        bucket.high,
                        is_final,
                        bucket.rank - bucket.before,
                    )
                )
        if not pending_ranges:
            return quantiles
        histogram = _refine_histogram(
            cells,
            create_local_table(table.sparkSession, pending_ranges, _RANGE_SCHEMA),
            in_subset,
        )


def approximate_quantiles(
    table: DataFrame, wanted: Sequence[tuple[str, float]], rank_error: float = 0.0005
) -> list[float | None]:
    """Estimate quantiles in a single scan, with a relative rank error of at most ``rank_error``."""
    if not wanted:
        return []
    accuracy = math.ceil(1 / rank_error)
    return list(
        table.selectExpr(
            *(f"percentile_approx({sql}, {p}, {accuracy})" for sql, p in wanted)
        ).first()
    )


def _build_initial_histogram(
    cells: DataFrame,
    by: Sequence[str],
    subset_count: int,
    in_subset: str,
    probabilities: Sequence[float],
) -> DataFrame:
    partials = (
        aggregate(
            cells, ["series", *by, f"{_MAGNITUDE_BUCKET} AS bucket"], _BUCKET_AGGREGATES
        )
        .selectExpr("*", f"explode(sequence(0, {subset_count - 1})) AS subset")
        .where(in_subset)
        .repartition("series", "subset")
    )
    merged = aggregate(
        partials,
        ["series", "subset", "bucket"],
        {"size": "sum(size)", "low": "min(low)", "high": "max(high)"},
    )
    max_rank = "sum(size) OVER (PARTITION BY series, subset) - 1"
    return merged.selectExpr(
        "*", f"{literal(probabilities)}[series] * ({max_rank}) AS rank"
    )


def _refine_histogram(cells: DataFrame, ranges: DataFrame, in_subset: str) -> DataFrame:
    values_in_range = cells.join(broadcast(ranges), "series").where(
        f"value >= from_value AND value <= to_value AND {in_subset}"
    )
    bucket_expr = _REFINED_BUCKET.format(buckets=BUCKETS_PER_SCAN)
    return aggregate(
        values_in_range,
        ["series", "subset", "rank", f"{bucket_expr} AS bucket"],
        _BUCKET_AGGREGATES,
    )


def _buckets_at_rank(histogram: DataFrame) -> dict[tuple[int, int], list[Row]]:
    """Collect the one or two buckets containing the floor and ceiling of each fractional rank."""
    offset_expr = (
        "sum(size) OVER (PARTITION BY series, subset ORDER BY bucket) - size AS before"
    )
    matches = histogram.selectExpr("*", offset_expr).where(
        "before <= ceil(rank) AND floor(rank) < before + size"
    )
    buckets = defaultdict(list)
    for bucket in matches.collect():
        buckets[bucket.series, bucket.subset].append(bucket)
    return buckets


def _try_resolve_quantile(buckets: list[Row]) -> float | None:
    """Return the quantile if the bucket bounds determine the values on both sides of the rank, otherwise None."""
    rank = buckets[0].rank
    if len(buckets) == 1 and buckets[0].low == buckets[0].high:
        return buckets[0].low
    values_by_rank = {bucket.before: bucket.low for bucket in buckets}
    values_by_rank |= {
        bucket.before + bucket.size - 1: bucket.high for bucket in buckets
    }
    lower = values_by_rank.get(math.floor(rank))
    upper = values_by_rank.get(math.ceil(rank))
    if lower is None or upper is None:
        return None
    fraction = rank - math.floor(rank)
    return lower if lower == upper else lower * (1 - fraction) + upper * fraction
