"""Store wide tables as Parquet, bucketed by the row key.

Reads benefit from column pruning, and joins on the row key shuffle only the other side. A table
is registered in the catalog only while it is being written or opened, so no persistent metastore
is required.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.sql import literal, quote
from foldwright.schema import ROW, SPLIT
from foldwright.sources.files import HadoopFileSystem

STORED_ROW = "row_no"

_PART = "_part"


@dataclass(frozen=True)
class BucketedTable:
    """A table with one self-contained partition per split. ``_row`` is stored as ``row_no`` unless that name is taken."""

    path: str
    columns: dict[str, str]
    row_column: str
    buckets: int

    @classmethod
    def write(cls, df: DataFrame, base_dir: str, num_buckets: int) -> "BucketedTable":
        """Write ``df``, which must have ``_split`` and ``_row``, to a new subdirectory of ``base_dir``."""
        spark = df.sparkSession
        num_buckets = min(
            num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        row_column = ROW if STORED_ROW in map(str.lower, df.columns) else STORED_ROW
        repartitioned_df = df.repartition(num_buckets, SPLIT, ROW).withColumnRenamed(
            ROW, row_column
        )
        path = HadoopFileSystem(spark).qualified(f"{base_dir}/rows-{uuid.uuid4().hex}")
        writer = (
            repartitioned_df.selectExpr("*", f"{SPLIT} AS {_PART}")
            .write.partitionBy(_PART)
            .option("path", path)
        )
        with _temporary_table_name(spark) as table_name:
            writer.bucketBy(num_buckets, SPLIT, row_column).sortBy(
                row_column
            ).saveAsTable(table_name, "parquet")
        return cls(path, dict(repartitioned_df.dtypes), row_column, num_buckets)

    def read(self, spark: SparkSession) -> DataFrame:
        schema_ddl = ", ".join(
            f"{quote(column)} {data_type}" for column, data_type in self.columns.items()
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet OPTIONS (recursiveFileLookup true)
                    CLUSTERED BY ({SPLIT}, {self.row_column}) INTO {self.buckets} BUCKETS
                    LOCATION {literal(self.path)}"""
            )
            return spark.table(table_name).withColumnRenamed(self.row_column, ROW)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table. The table is dropped on exit, leaving its files in place."""
    table_name = f"foldwright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
