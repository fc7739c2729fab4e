"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.sql import alias_expressions

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which may be unset only in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="foldwright-")
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def materialize_and_aggregate(
    table: DataFrame, **agg_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and evaluate SQL aggregates over the checkpointed data."""
    checkpointed_df = materialize(table)
    return (
        checkpointed_df,
        checkpointed_df.selectExpr(*alias_expressions(agg_exprs)).first().asDict(),
    )
