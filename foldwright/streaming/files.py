"""Streaming source helpers for Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwright.sources.files import escape_glob

BATCH_BYTES_PER_CORE = 256 * 2**20


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory as a stream, sizing micro-batches by the cluster's parallelism."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source accepts a directory or a glob pattern, but not a literal path to a single file.
    pattern = f"{escape_glob(parent)}{separator}{{{escape_glob(name)}}}"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Use ``writer.start()`` for a long-running query."""
    writer.trigger(availableNow=True).start().awaitTermination()
