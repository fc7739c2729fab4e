import json
from types import SimpleNamespace

import pytest

from foldwright.concurrency import map_concurrently
from foldwright.operators import frames
from foldwright.workspace import CHECKPOINT_SETTING, get_checkpoint_dir


def make_stub_session(master, conf):
    """Return a stub SparkSession and the checkpoint directories set on it, since tests cannot start a cluster."""
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_config_raises(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_stub_session(master, {})[0])


def test_local_session_does_not_require_checkpoint_config():
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert [get_checkpoint_dir(session)] == checkpoint_dirs


def test_only_small_tables_are_repartitioned(spark, tmp_path, monkeypatch):
    spark.range(1000).coalesce(1).write.parquet(f"{tmp_path}/one file")
    df = spark.read.parquet(f"{tmp_path}/one file")
    assert (
        frames.spread(df, store=True).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(frames, "_SMALLEST_SPLIT_BYTES", 1)
    assert frames.spread(df) is df


def test_concurrent_jobs_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "pricing")
    assert map_concurrently(spark, sc.getLocalProperty, ["team"] * 3) == ["pricing"] * 3
