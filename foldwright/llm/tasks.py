"""Helpers for running Arrow code in Spark tasks, using size-limited batches to bound memory usage."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from foldwright.llm.arrays import portions, run_offsets
from foldwright.llm.tables import column, unused_column_name

TARGET_BATCH_BYTES = 2**20

_ROW_BYTES = 512
_GROUP_BATCH_BYTES = 2**22


def row_weights(*columns: pa.Array) -> np.ndarray:
    """Estimate each row's size in bytes: its string and binary lengths plus a fixed overhead for the rest."""
    row_sizes = np.full(len(columns[0]), _ROW_BYTES)
    for values in columns:
        if values.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(values).fill_null(0).to_numpy()
    return row_sizes


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` bytes. An oversized row is never split."""
    for batch in batches:
        for start, end in portions(row_weights(*batch.columns), target_bytes):
            yield batch.slice(start, end - start)


def add_computed_columns(
    df: DataFrame,
    source_column: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    source_type: str = "string",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to batches of ``source_column``.

    Only that column is transferred from the JVM to Python. Its nulls are replaced with empty values.
    """
    output_type = StructType.fromDDL(schema)

    @arrow_udf(output_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, end in portions(row_weights(values), TARGET_BATCH_BYTES):
                yield pa.StructArray.from_arrays(
                    compute(values[start:end].fill_null("")), output_type.names
                )

    temp_column = unused_column_name(df)
    computed_df = df.withColumn(
        temp_column, compute_udf(column(source_column).cast(source_type))
    )
    return computed_df.withColumns(
        {name: col(temp_column)[name] for name in output_type.names}
    ).drop(temp_column)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: str,
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to groups of bounded size, like ``applyInArrow`` but with many small groups per call.

    ``compute`` receives a batch sorted by the integer ``key`` and then ``order_by``, plus the group offsets.
    """

    def process_groups(
        rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        group_bytes = np.add.reduceat(
            row_weights(*rows.columns)[: offsets[-1]], offsets[:-1]
        )
        for start, end in portions(group_bytes, _GROUP_BATCH_BYTES):
            bounds = offsets[start : end + 1]
            yield from compute(
                rows.slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            offsets = run_offsets(rows[key].to_numpy())
            yield from process_groups(rows, offsets[:-1])
            pending = [rows.slice(offsets[-2])]
        for rows in pending:
            yield from compute(rows, np.array([0, len(rows)]))

    return (
        df.repartition(key)
        .sortWithinPartitions(key, order_by)
        .mapInArrow(process_partition, schema)
    )


def broadcast_with_worker_cache(
    spark: SparkSession, data: Any, build: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast plain data of bounded size and return a getter that caches ``build(data)`` per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Any:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build
