"""Forest prediction: route rows through the node table and average the values of the leaves they reach."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    element_at,
    monotonically_increasing_id,
    pmod,
    posexplode,
    transform,
    xxhash64,
)

from foldwright.models.levels import LEAF, Routes
from foldwright.models.vectors import (
    NUMBERS,
    SLOTS,
    Design,
    Packer,
    as_lists,
    as_matrix,
    output_type,
    to_output,
)
from foldwright.operators.frames import aggregate
from foldwright.workspace import materialize

# Rows routed to a subtree are salted into groups of about this many input values.
PART_CELLS = 2**23

_ROW_ID, _TOTALS = "_scored_row", "_leaf_totals"


def pack_design(packer: Packer) -> Column:
    """Pack each row's one-hot encoded features into a struct of ``numbers`` and ``slots`` for ``unpack_design``."""

    def pack(numbers: pa.Array, slots: pa.Array) -> pa.Array:
        design = packer.design(numbers, slots)
        return pa.StructArray.from_arrays(
            [as_lists(design.numbers), as_lists(design.slots)], ["numbers", "slots"]
        )

    return arrow_udf(pack, "struct<numbers: array<double>, slots: array<long>>")(
        NUMBERS, SLOTS
    )


def unpack_design(numbers: pa.Array, slots: pa.Array) -> Design:
    numbers, slots = (
        as_matrix(lists, len(lists[0]) if len(lists) else 0)
        for lists in (numbers, slots)
    )
    return Design(numbers, slots, slots.max(initial=numbers.shape[1] - 1) + 1)


def by_broadcast(
    nodes_df: DataFrame, tree_count: int, class_count: int, build_design: Callable
) -> Callable:
    """Broadcast all nodes to every worker and return a UDF that predicts from numeric features and slots."""
    broadcast_forest = nodes_df.sparkSession.sparkContext.broadcast(
        _build_routes_and_means(nodes_df.drop("sums").toArrow(), tree_count)
    )

    def predict(numbers: pa.Array, slots: pa.Array) -> pa.Array:
        (routes, means), design = broadcast_forest.value, build_design(numbers, slots)
        totals = sum(
            means.take(leaves, axis=0)
            for leaves in routes.descend_all(range(tree_count), design)
        )
        return to_output(totals / tree_count, class_count)

    return arrow_udf(predict, output_type(class_count))


def predict_by_subtree(
    nodes_df: DataFrame,
    tree_count: int,
    class_count: int,
    max_nodes: int,
    rows: DataFrame,
    design: Column,
    output: str,
) -> DataFrame:
    """Add the prediction column ``output``, broadcasting only the levels above subtrees of up to ``max_nodes`` nodes."""
    broadcast_routes = nodes_df.sparkSession.sparkContext.broadcast(
        _build_top_level_routes(nodes_df, tree_count, max_nodes // 2)
    )

    @arrow_udf("array<long>")
    def route_to_subtrees(numbers: pa.Array, slots: pa.Array) -> pa.Array:
        features = unpack_design(numbers, slots)
        return as_lists(
            np.column_stack(
                list(broadcast_routes.value.descend_all(range(tree_count), features))
            )
        )

    @arrow_udf("long")
    def get_subtree_id(trees: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            _follow_paths(
                broadcast_routes.value, trees.to_numpy().astype(np.int64), paths
            )
        )

    indexed_df = materialize(rows.withColumn(_ROW_ID, monotonically_increasing_id()))
    features_df = indexed_df.select(
        _ROW_ID, design["numbers"].alias("numbers"), design["slots"].alias("slots")
    )
    routed_df = features_df.select(
        "*",
        posexplode(route_to_subtrees("numbers", "slots")).alias("tree_no", "subtree"),
    )
    salt_count_expr = f"ceil(sum(1 + size(numbers) + size(slots)) / {PART_CELLS})"
    salt_counts_df = materialize(
        aggregate(routed_df, ["subtree"], {"parts": salt_count_expr})
    )
    salted_df = routed_df.join(salt_counts_df, "subtree").withColumn(
        "part", pmod(xxhash64(_ROW_ID), "parts")
    )
    subtrees_df = nodes_df.withColumn(
        "subtree", get_subtree_id("tree_no", "node_path")
    ).join(salt_counts_df, "subtree")
    replicated_df = subtrees_df.selectExpr(
        "*", "explode(sequence(0L, parts - 1)) AS part"
    )
    cogrouped = salted_df.groupBy("subtree", "part").cogroup(
        replicated_df.groupBy("subtree", "part")
    )
    leaves_df = cogrouped.applyInArrow(
        _lookup_leaf_values, f"{_ROW_ID} long, tree_no int, means array<double>"
    )

    # Sum in tree order so that the result does not depend on the partitioning.
    sorted_means_expr = "sort_array(collect_list(struct(tree_no, means))).means"
    add_expr = (
        "(totals, means) -> zip_with(totals, means, (total, mean) -> total + mean)"
    )
    zeros_expr = f"array_repeat(0D, {max(class_count, 1)})"
    totals_df = aggregate(
        leaves_df,
        [_ROW_ID],
        {_TOTALS: f"aggregate({sorted_means_expr}, {zeros_expr}, {add_expr})"},
    )
    means = transform(_TOTALS, lambda total: total / tree_count)
    scored_df = indexed_df.join(totals_df, _ROW_ID).withColumn(
        output, means if class_count > 2 else element_at(means, -1)
    )
    return scored_df.drop(_ROW_ID, _TOTALS)


def _build_top_level_routes(
    nodes_df: DataFrame, tree_count: int, max_subtree_rows: int
) -> Routes:
    """Build routes from the splits with more than ``max_subtree_rows`` training rows. Each leaf represents a subtree."""
    splits_df = nodes_df.where(
        f"slot IS NOT NULL AND sums[0] > {max_subtree_rows}"
    ).drop("sums", "means")
    children_df = splits_df.selectExpr(
        "tree_no", "explode(array(node_path || 'L', node_path || 'R')) AS node_path"
    )
    top_nodes_df = (
        nodes_df.where("node_path = ''")
        .select("tree_no", "node_path")
        .union(children_df)
    )
    return _build_routes(
        _sort_breadth_first(
            top_nodes_df.join(splits_df, ["tree_no", "node_path"], "left").toArrow()
        ),
        tree_count,
    )


def _follow_paths(routes: Routes, places: np.ndarray, paths: pa.Array) -> np.ndarray:
    """Follow each path from its root and return the index of the node where it ends or exits ``routes``."""
    depth = 0
    lengths = pc.utf8_length(paths).to_numpy()
    while (is_active := (routes.slots[places] != LEAF) & (lengths > depth)).any():
        goes_right = pc.equal(
            pc.utf8_slice_codeunits(paths, depth, depth + 1), "R"
        ).to_numpy(zero_copy_only=False)
        places = np.where(is_active, routes.left_children[places] + goes_right, places)
        depth = depth + 1
    return places


def _lookup_leaf_values(rows: pa.Table, subtree: pa.Table) -> pa.Table:
    routes, means = _build_routes_and_means(subtree, 1)
    design = unpack_design(
        rows["numbers"].combine_chunks(), rows["slots"].combine_chunks()
    )
    return rows.select([_ROW_ID, "tree_no"]).append_column(
        "means", as_lists(means[routes.descend(0, design)])
    )


def _build_routes_and_means(
    nodes: pa.Table, root_count: int
) -> tuple[Routes, np.ndarray]:
    nodes = _sort_breadth_first(nodes)
    return _build_routes(nodes, root_count), as_matrix(
        nodes["means"].combine_chunks(), len(nodes["means"][0])
    )


def _sort_breadth_first(nodes: pa.Table) -> pa.Table:
    sort_keys = [(name, "ascending") for name in ("depth", "tree_no", "node_path")]
    return nodes.append_column("depth", pc.utf8_length(nodes["node_path"])).sort_by(
        sort_keys
    )


def _build_routes(nodes: pa.Table, root_count: int) -> Routes:
    return Routes.of(
        nodes["slot"].fill_null(LEAF).to_numpy(),
        nodes["threshold"].to_numpy(),
        root_count,
    )
