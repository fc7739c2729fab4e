"""Streaming inference with a model that is fitted once and saved."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwright.models.experiment import Predictor
from foldwright.schema import row_key
from foldwright.sources.artifacts import has_artifact, load_artifact, save_artifact


class StreamScorer:
    """Score a stream, storing the model and its predictions in ``base_dir``.

    ``fit`` is called only if no saved model exists, so a restarted job uses the same model.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, fit: Callable[[], Predictor]
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._predictions = f"{base_dir}/predictions"
        if not has_artifact(spark, f"{base_dir}/model"):
            save_artifact(spark, fit(), f"{base_dir}/model")
        self._predictor: Predictor = load_artifact(spark, f"{base_dir}/model")

    def follow(
        self, stream_df: DataFrame, output_col: str, *passthrough_cols: str
    ) -> DataStreamWriter:
        """Return a writer that appends a prediction per row, exactly once when using Spark's file sink.

        A forest too large to broadcast requires regrouping the rows, which needs ``foreachBatch`` on a stream.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._predictor.transform(
                batch_df, output_col, *passthrough_cols
            ).write.parquet(self._predictions, mode="append")

        if self._predictor.regroups_rows:
            writer = stream_df.writeStream.foreachBatch(append_batch)
        else:
            scored_df = self._predictor.transform(
                stream_df, output_col, *passthrough_cols
            )
            writer = scored_df.writeStream.format("parquet").option(
                "path", self._predictions
            )
        return writer.option("checkpointLocation", f"{self._folder}/checkpoint")

    def read(self) -> DataFrame:
        """Return one prediction per row, dropping any duplicates written by ``foreachBatch`` retries."""
        scored_df = self._spark.read.parquet(self._predictions)
        return (
            scored_df.dropDuplicates(row_key(scored_df))
            if self._predictor.regroups_rows
            else scored_df
        )
