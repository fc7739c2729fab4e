"""Shuffled, balanced and reproducible cross-validation folds."""

from pyspark.sql import DataFrame

from foldwright.operators.frames import project, shuffle_partitions, with_columns
from foldwright.operators.ordering import BLOCK, GROUP, compute_block_offsets
from foldwright.schema import FOLD, LABEL, ROW

DEFAULT_SEED = 42


def default_fold_count(row_count: int) -> int:
    return 5 if row_count >= 500 else 4


def assign_folds(
    table: DataFrame,
    fold_count: int | None = None,
    *,
    seed: int = DEFAULT_SEED,
    stratified: bool = False,
) -> tuple[DataFrame, int]:
    """Return the table with a ``_fold`` column and the fold count, whose default depends on the row count.

    Rows are ordered by a seeded hash of ``_row`` and assigned round-robin, so fold sizes differ by at
    most one. If ``stratified``, this applies within each class of ``_label``. The leading bits of the hash
    split the ordering into evenly sized blocks, which distributes the ranking of a majority class across
    tasks. The result is independent of the table's storage layout and partitioning.
    """
    block_bits = (4 * shuffle_partitions(table.sparkSession)).bit_length()
    row_hash = f"xxhash64({seed}, {ROW})"
    blocks = with_columns(
        table,
        {
            GROUP: f"int({LABEL})" if stratified else "int(0)",
            BLOCK: f"int(shiftright({row_hash}, {64 - block_bits}))",
        },
    )
    offsets, class_sizes = compute_block_offsets(blocks, {"_before": "1"})
    fold_count = fold_count or default_fold_count(
        sum(size for (size,) in class_sizes.values())
    )
    row_index = f"_before + row_number() OVER (PARTITION BY {GROUP}, {BLOCK} ORDER BY {row_hash}, {ROW}) - 1"
    # Offset the starting fold by class so that rare classes do not all land in the first fold.
    fold = f"int(({row_index} + {GROUP}) % {fold_count})"
    return (
        project(blocks.join(offsets, [GROUP, BLOCK]), table.columns, {FOLD: fold}),
        fold_count,
    )
