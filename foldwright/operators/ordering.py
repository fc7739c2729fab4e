"""Ranks and running sums over a total order, without moving a table or group to a single partition.

The ordered rows are partitioned into blocks. Each block is ranked independently and then offset by the
totals of the preceding blocks. Only those totals, one row per block, are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from foldwright.functions.sql import to_columns
from foldwright.operators.frames import aggregate, create_local_table, project
from foldwright.schema import POSITION, row_order
from foldwright.workspace import materialize

BLOCK = "_block"
GROUP = "_group"

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def compute_block_offsets(
    blocks: DataFrame, weights: Mapping[str, str]
) -> tuple[DataFrame, dict[int, list[int]]]:
    """Compute exclusive prefix sums of the weights for each ``_block`` within its ``_group``.

    Returns the offsets table and the totals per group. The table's size depends on the number of blocks
    and groups rather than rows, and Spark knows that size exactly when deciding whether to broadcast.
    """
    block_sums = aggregate(
        blocks, [GROUP, BLOCK], {name: f"sum({sql})" for name, sql in weights.items()}
    )
    totals: dict[int, list[int]] = defaultdict(lambda: [0] * len(weights))
    offsets = []
    for group, block, *subtotals in sorted(block_sums.collect()):
        offsets.append((group, block, *totals[group]))
        totals[group] = [
            offset + subtotal for offset, subtotal in zip(totals[group], subtotals)
        ]
    schema = ", ".join(
        [f"{GROUP} int", f"{BLOCK} int", *(f"{name} bigint" for name in weights)]
    )
    return create_local_table(blocks.sparkSession, offsets, schema), dict(totals)


def with_position(table: DataFrame) -> DataFrame:
    """Add ``_position``: a consecutive, 1-based row number in source order."""
    order_by = to_columns(row_order(table))
    blocks = materialize(
        table.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            f"0 AS {GROUP}",
            f"spark_partition_id() AS {BLOCK}",
            f"{_ROW_INDEX_IN_PARTITION} AS _within",
        )
    )
    offsets, _ = compute_block_offsets(blocks, {"_before": "1"})
    return project(
        blocks.join(offsets, [GROUP, BLOCK]),
        table.columns,
        {POSITION: "_before + _within + 1"},
    )


def with_running_sums(
    table: DataFrame, group: str, order_by: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Add inclusive running sums of integer weights per ``group``, a low-cardinality integer column."""
    blocks = materialize(
        table.repartitionByRange(group, *order_by).selectExpr(
            "*", f"{group} AS {GROUP}", f"spark_partition_id() AS {BLOCK}"
        )
    )
    offsets, _ = compute_block_offsets(
        blocks, {f"_before_{name}": sql for name, sql in weights.items()}
    )
    window = f"PARTITION BY {GROUP}, {BLOCK} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    running_sums = {
        name: f"_before_{name} + sum({sql}) OVER ({window})"
        for name, sql in weights.items()
    }
    return project(blocks.join(offsets, [GROUP, BLOCK]), table.columns, running_sums)
