"""An append-only Parquet table for streaming upserts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwright.functions.sql import quote
from foldwright.operators.frames import aggregate, create_local_table
from foldwright.sources.files import HadoopFileSystem, escape_glob

BATCH = "batch_id"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table partitioned by batch id. Reads return the latest row for each key.

    Spark retries a failed micro-batch with the same input and state, so a retry only appends
    duplicates. These are deduplicated on read, so no data is overwritten or double-counted.
    """

    spark: SparkSession
    path: str
    key: str
    schema: str

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(f"{self.path}/{BATCH}={batch_id}", mode="append")

    def writer(self, df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(self.write)
            .option("checkpointLocation", checkpoint_dir)
        )

    def history(self) -> DataFrame:
        """Return all rows ever written, with their ``batch_id``."""
        schema = f"{self.schema}, {BATCH} bigint"
        if not HadoopFileSystem(self.spark).exists(self.path):
            return create_local_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(escape_glob(self.path))

    def read(self) -> DataFrame:
        history_df = self.history()
        value_cols = [
            name for name in history_df.columns if name not in (self.key, BATCH)
        ]
        return aggregate(
            history_df,
            [self.key],
            {name: f"max_by({quote(name)}, {BATCH})" for name in value_cols},
        )
