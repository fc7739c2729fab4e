import numpy as np
import pytest

from foldwright.operators import blocks
from foldwright.operators.blocks import Blocks, StateStore, joined


@pytest.mark.parametrize(
    ("fan_in", "task_bytes", "gathered"),
    [(32, 8, 2 * 20), (3, 8, 2 * 3), (3, 2**40, 2)],
)
def test_summarise_merges_in_order_and_bounds_rows_collected_to_driver(
    spark, monkeypatch, fan_in, task_bytes, gathered
):
    def group_by_parity(partition_blocks):
        return [
            (parity, block["ids"][block["ids"] % 2 == parity].tolist())
            for block in partition_blocks
            for parity in (0, 1)
        ]

    monkeypatch.setattr(blocks, "FAN_IN", fan_in)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100)
    packed = Blocks.pack(
        spark.range(1000, numPartitions=20),
        lambda batch: {"ids": batch["id"].to_numpy()},
    )
    assert packed.table.count() >= 8000 / 100

    collected_tables = []
    to_arrow = type(packed.table).toArrow
    monkeypatch.setattr(
        type(packed.table),
        "toArrow",
        lambda df: collected_tables.append(to_arrow(df)) or collected_tables[-1],
    )
    actual = packed.summarise(
        group_by_parity, lambda left, right: left + right, task_bytes
    )
    assert actual == {parity: list(range(parity, 1000, 2)) for parity in (0, 1)}
    assert list(map(len, collected_tables)) == [gathered]


def test_derive_keeps_separate_partitions_per_source(spark):
    packed = Blocks.pack(
        spark.range(100, numPartitions=4), lambda batch: {"ids": batch["id"].to_numpy()}
    )
    assert Blocks.derive([(packed.coalesce(1), iter)] * 3).partitions == 3


def test_small_blocks_are_concatenated_to_target_size():
    small_blocks = ({"ids": np.arange(start, start + 2)} for start in range(0, 10, 2))
    assert [block["ids"].tolist() for block in joined(small_blocks, 30)] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]


def test_state_store_retains_state_until_updated_or_removed(spark):
    def update_state(key, state, total):
        total = int(total) + (state or 0)
        return None if total > 5000 else total, total

    def update_keys(*keys):
        return state_store.update(
            packed,
            lambda partition_blocks: [
                (key, block["ids"].sum()) for block in partition_blocks for key in keys
            ],
            update_state,
        )

    packed = Blocks.pack(
        spark.range(100, numPartitions=4), lambda batch: {"ids": batch["id"].to_numpy()}
    )
    state_store = StateStore()
    assert update_keys("busy", "idle") == {"busy": 4950, "idle": 4950}
    assert update_keys("busy") == {"busy": 9900}
    assert update_keys("busy", "idle") == {"busy": 4950, "idle": 9900}


def test_blocks_are_compressed_and_deserialise_intact_and_writable(spark):
    def double_and_sum(partition_blocks):
        return [
            (0, np.multiply(block["flags"], 2, out=block["flags"]).sum())
            for block in partition_blocks
        ]

    packed = Blocks.pack(
        spark.range(9000, numPartitions=2),
        lambda batch: {"flags": batch["id"].to_numpy() % 3 / 2},
    )
    assert packed.table.selectExpr("sum(length(block))").first()[0] < 8 * 9000 / 4
    assert packed.summarise(double_and_sum) == {0: 9000}
