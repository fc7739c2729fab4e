"""Connected components by iterative graph contraction, using DataFrame operations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct, xxhash64

from foldwright.llm.arrays import label_components
from foldwright.llm.hot_keys import join_salted
from foldwright.llm.tables import add_group_aggregates
from foldwright.workspace import materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for each node in a two-column edge list, ignoring self-loops.

    The component ID is an arbitrary member node. Each iteration labels every node with the member of
    its neighbourhood that has the smallest hash, so even a path graph contracts in ``O(log n)`` iterations.
    Iterations are checkpointed, and the edges of high-degree nodes are spread across all tasks to avoid skew.

    Once at most ``task_edges`` edges remain, a single task computes their components in NumPy.
    Set it to 0 to avoid running Python on the executors.
    """
    src_column, dst_column = edges_df.columns
    pairs_df = edges_df.select(
        col(src_column).alias("node"), col(dst_column).alias("other")
    )
    remaining_df = materialize(pairs_df.where("node != other").hint("rebalance"))
    label_mappings = []
    while (edge_count := remaining_df.count()) > task_edges:
        labelled_edges_df = _propagate_labels(remaining_df)
        label_mappings.append(
            labelled_edges_df.where("chosen").select("node", "component")
        )
        remaining_df = materialize(_contract_edges(labelled_edges_df))

    labels_df = remaining_df.withColumnRenamed("other", "component")
    if edge_count:
        labels_df = remaining_df.repartition(1).mapInArrow(
            _find_local_components, labels_df.schema
        )
    for mapping_df in reversed(label_mappings):
        joined_df = join_salted(
            mapping_df,
            labels_df.toDF("component", "final"),
            ["component"],
            "node",
            "left",
        )
        labels_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(labels_df)


def _propagate_labels(edges_df: DataFrame) -> DataFrame:
    """Return each edge in both directions with its source node's new ``component``. One row per node is ``chosen``."""
    directed_df = edges_df.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    ).distinct()
    node_key, neighbour_key = (
        struct(xxhash64(column).alias("draw"), col(column).alias("name"))
        for column in ("node", "other")
    )
    min_neighbour_df = add_group_aggregates(
        directed_df, "node", "other", {"best": (F.min, neighbour_key)}
    )
    component = least(node_key, "best")["name"]
    is_min_neighbour = col("other") == col("best.name")
    return materialize(
        min_neighbour_df.select(
            "node",
            "other",
            component.alias("component"),
            is_min_neighbour.alias("chosen"),
        )
    )


def _contract_edges(labelled_edges_df: DataFrame) -> DataFrame:
    grouped_by_edge = labelled_edges_df.groupBy(
        least("node", "other"), greatest("node", "other")
    )
    contracted_df = grouped_by_edge.agg(
        F.min("component").alias("node"), F.max("component").alias("other")
    )
    return contracted_df.select("node", "other").where("node != other").distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = pa.concat_batches(list(batches))
    endpoints = pa.concat_arrays(edges.columns).dictionary_encode()
    roots = label_components(
        len(endpoints.dictionary), *np.split(endpoints.indices.to_numpy(), 2)
    )
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(roots)}
    )
