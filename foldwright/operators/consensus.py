"""Adjust predictions for groups of rows that tend to share a label, such as members of one booking.

The group key is the prefix of a delimited column. If labels are mostly consistent within groups in
the training data, probabilities in high-confidence groups are adjusted toward the group mean.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwright.functions.sql import literal, quote
from foldwright.functions.text import prefix
from foldwright.operators.frames import aggregate, project
from foldwright.operators.lookup import LookupTable, lookup_field, keyed_cells
from foldwright.operators.sampling import sample_text
from foldwright.schema import LABEL, SPLIT, text_columns

MIN_GROUP_SIZE = 2
MIN_GROUPS = 12
MIN_GAIN = 0.08
CONFIDENT_HIGH = 0.88
CONFIDENT_LOW = 0.12


@dataclass(frozen=True)
class Grouping:
    """A candidate group key and its label purity.

    ``purity`` is the fraction of grouped rows that have their group's majority label, and ``gain`` is
    its improvement over the majority-class baseline. Both are measured in-sample, so purity is
    overestimated for very small groups.
    """

    column: str
    separator: str
    group_count: int
    purity: float
    gain: float


def measure_groupings(labelled_df: DataFrame) -> list[Grouping]:
    """Compute label purity for each delimited column, using the first separator that yields enough groups."""
    samples = sample_text(labelled_df, text_columns(labelled_df))
    candidates = [
        (name, sep)
        for name, sample in samples.items()
        for sep in sample.split_separators
    ]
    if not candidates:
        return []
    unpivoted_df = keyed_cells(
        labelled_df,
        [prefix(quote(name), literal(sep)) for name, sep in candidates],
        LABEL,
    )
    groups_df = aggregate(
        unpivoted_df, ["key_no", "key"], {"size": "count(*)", "ones": f"sum({LABEL})"}
    )
    size_filter = f"FILTER (WHERE size >= {MIN_GROUP_SIZE})"
    agg_exprs = {
        "group_count": f"count(*) {size_filter}",
        "purity": f"sum(greatest(ones, size - ones)) {size_filter} / sum(size) {size_filter}",
        "majority_share": "greatest(sum(ones), sum(size - ones)) / sum(size)",
    }
    groupings: dict[str, Grouping] = {}
    for key_no, group_count, purity, majority_share in sorted(
        aggregate(groups_df, ["key_no"], agg_exprs).collect()
    ):
        column, sep = candidates[key_no]
        if group_count >= MIN_GROUPS and column not in groupings:
            groupings[column] = Grouping(
                column, sep, group_count, purity, round(purity - majority_share, 9)
            )
    return list(groupings.values())


def choose_grouping(groupings: Sequence[Grouping]) -> Grouping | None:
    eligible = [grouping for grouping in groupings if grouping.gain > MIN_GAIN]
    return max(eligible, key=lambda grouping: grouping.gain, default=None)


def apply_group_consensus(
    scored_df: DataFrame, probability_col: str, group_col: str, separator: str
) -> DataFrame:
    """Add ``group_size``, ``group_mean`` and the ``adjusted`` probability. Groups never span splits."""
    group_key = prefix(quote(group_col), literal(separator))
    if SPLIT in scored_df.columns:
        group_key = f"concat({SPLIT}, ':', {group_key})"
    probability_expr = quote(probability_col)
    group_stats = LookupTable.summarising(
        keyed_cells(scored_df, [group_key], f"{probability_expr} AS probability"),
        {
            "size": "count(*)",
            "mean": "avg(probability)",
            "confidence": f"if(count(*) >= {MIN_GROUP_SIZE}, round(avg(probability), 9), NULL)",
        },
    )
    mean = lookup_field(0, "mean")
    confidence = lookup_field(0, "confidence")
    adjusted = f"""CASE WHEN {confidence} >= {literal(CONFIDENT_HIGH)} THEN greatest({probability_expr}, {mean})
                        WHEN {confidence} <= {literal(CONFIDENT_LOW)} THEN least({probability_expr}, {mean})
                        ELSE {probability_expr} END"""
    new_columns = {
        "group_size": lookup_field(0, "size"),
        "group_mean": mean,
        "adjusted": adjusted,
    }
    return project(
        group_stats.attach(scored_df, [group_key]), scored_df.columns, new_columns
    )
