"""Near-duplicate embedding detection using approximate nearest neighbour search on a proximity graph.

Identical vectors are deduplicated into one node. Each node is assigned to several nearby cluster
shards, a graph is built per shard with robust pruning, and each node's adjacency lists are merged.
The merged graph is then searched for each node, starting from the medoids of its shards. Candidates
are verified in double precision, and recall is audited by brute force on a bounded sample.

A shard too large for one task is split into parts, each with its own graph, and each pair of parts
(a tile) is searched once. Tasks return link counts and spanning edges instead of all duplicate pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    first,
    flatten,
    lit,
    pmod,
    sequence,
)

from foldwright.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    label_components,
)
from foldwright.llm.clustering import fit_codebooks, find_nearest_cells
from foldwright.llm.components import connected_components
from foldwright.llm.hot_keys import join_salted
from foldwright.llm.proximity_graph import (
    build_graph,
    expand_range,
    greedy_search,
    medoid,
)
from foldwright.llm.tables import Store, column, scratch_tables, add_group_aggregates
from foldwright.llm.tasks import (
    map_groups,
    broadcast_with_worker_cache,
    rebatch_by_size,
)
from foldwright.workspace import materialize

_SAMPLE_PER_CELL = 64
_RADIUS_SLACK = 1.5
_GROWTH_PER_OVERLAP = 16
_SYNTHETIC_ANGLE_FRACTION = 0.99
_QUERY_BATCH_SIZE = 1_024
_RECALL_Z_SCORE = 2.0
_NODE_COLUMNS = ["node", "draw", "space", "copies", "vector"]


@dataclass(frozen=True)
class GraphIndex:
    """Configuration for building, searching and auditing the index.

    Each node is assigned to ``overlap`` shards of about ``shard_size`` nodes, plus one for each factor of
    16 by which the largest label group exceeds the shard size. It has up to ``degree`` edges per shard.
    Searches use a beam of ``beam_width`` nodes. Clustering is fitted on at most ``sample_size`` nodes.

    Up to ``audit_size`` nodes are checked by brute force. If the table is larger than this sample and
    fewer than ``audit_linked`` sampled nodes have links, that many synthetic neighbours are added just
    above the similarity threshold, for the audit only. Unless the audit shows with confidence that mean
    per-node recall reaches ``min_recall``, the index is rebuilt with a larger overlap, degree and beam
    width. After ``attempts`` builds, or immediately if that is 0, the search falls back to comparing
    all nodes in tiles of bounded size, which is exact but takes quadratic time.
    """

    shard_size: int = 768
    overlap: int = 2
    degree: int = 16
    beam_width: int = 12
    sample_size: int = 16_384
    audit_size: int = 2_048
    min_recall: float = 0.95
    audit_linked: int = 400
    attempts: int = 3

    @property
    def is_exact(self) -> bool:
        return self.attempts <= 0

    def widened(self) -> "GraphIndex":
        doubled = {
            name: 2 * getattr(self, name)
            for name in ("overlap", "degree", "beam_width")
        }
        return replace(self, attempts=self.attempts - 1, **doubled)


def mark_near_duplicate_vectors(
    df: DataFrame,
    similarity: float = 0.98,
    index: GraphIndex = GraphIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each input row.

    Rows are linked if their cosine similarity is at least ``similarity`` and, when ``label_column`` is
    set, their labels match. ``component_id`` is the smallest id in the connected component, and that row
    is kept. ``audited_recall`` is the same in all rows, and null only if no two distinct vectors are linked.

    Vectors are never linked if they are null, empty or zero, contain a null or non-finite element,
    have a null label, or differ in length. Duplicate rows count as linked to each other and get
    identical results. A null id is kept only if its component has no other id. Empty input produces
    empty output.
    """
    if not -1 < similarity <= 1:
        raise ValueError("similarity must be above -1 and at most 1")
    rows = _compute_vector_digests(df, id_column, vector_column, label_column)
    with scratch_tables(df.sparkSession) as store:
        first_aggs = [first(name).alias(name) for name in ("space", "vector")]
        by_digest = rows.dropna(subset="digest").groupBy("digest")
        nodes = by_digest.agg(
            F.min("id").alias("least_id"), F.count("*").alias("copies"), *first_aggs
        )
        nodes = store(
            nodes.selectExpr(
                "*", "digest.draw", "monotonically_increasing_id() AS node"
            )
        )
        matches, recall = _search_with_recall_audit(nodes, similarity, index, store)

        components = connected_components(matches.select("node", "other"))
        linked = (
            nodes.drop("vector")
            .join(_count_links(matches), "node", "left")
            .join(components, "node", "left")
        )
        linked = linked.withColumn("component", coalesce("component", "node"))
        resolved = add_group_aggregates(
            linked, "component", "node", {"component_id": (F.min, col("least_id"))}
        )
        result = join_salted(
            store(rows.select("id", "digest")), resolved, ["digest"], "id", "left"
        )
        return materialize(
            result.select(
                col("id").alias(id_column),
                expr("coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links"),
                expr("coalesce(component_id, id) AS component_id"),
                expr("id <=> coalesce(component_id, id) AS kept"),
                lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _compute_vector_digests(
    df: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Return ``id``, ``vector``, the blocking key ``space`` and a ``digest`` that is null for invalid rows."""
    # Store and shuffle single-precision vectors as is; tasks upcast them losslessly.
    ((_, vector_type),) = df.select(column(vector_column)).dtypes
    rows = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column)
        .cast(vector_type if vector_type == "array<float>" else "array<double>")
        .alias("vector"),
        (column(label_column) if label_column else lit(0)).alias("label"),
    )
    is_valid = "label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    digest = (
        "struct(xxhash64(label, vector) AS draw, xxhash64(vector, label) AS checksum)"
    )
    return rows.selectExpr(
        "id",
        "vector",
        "xxhash64(label, size(vector)) AS space",
        f"IF({is_valid}, {digest}, NULL) AS digest",
    )


def _search_with_recall_audit(
    nodes: DataFrame, similarity: float, index: GraphIndex, store: Store
) -> tuple[DataFrame, float | None]:
    sample = (
        nodes.orderBy("digest.checksum")
        .limit(index.audit_size)
        .select(_NODE_COLUMNS)
        .toArrow()
    )
    nodes, is_full_audit = nodes.select(_NODE_COLUMNS), len(sample) == nodes.count()
    ground_truth = _count_true_links(nodes, sample, similarity)
    if not is_full_audit and ground_truth.count() < index.audit_linked:
        synthetic_nodes = _generate_synthetic_neighbours(
            sample, index.audit_linked, similarity
        )
        ground_truth = ground_truth.union(
            _count_true_links(nodes, synthetic_nodes, similarity)
        )
        nodes = nodes.union(
            nodes.sparkSession.createDataFrame(synthetic_nodes, nodes.schema)
        )
    while True:
        matches = materialize(
            _search(_build_index(nodes, similarity, index, store), similarity, index)
        )
        audit = ground_truth.join(_count_links(matches), "node", "left")
        recall, linked_count = audit.selectExpr(
            "avg(coalesce(links, 0) / true_links)", "count(*)"
        ).first()
        lower_bound = (
            1
            if not linked_count
            else recall if is_full_audit else recall_lower_bound(recall, linked_count)
        )
        if index.is_exact or lower_bound >= index.min_recall:
            return matches.where("node >= 0 AND other >= 0"), recall
        index = index.widened()


def recall_lower_bound(recall: float, count: int) -> float:
    """Return the Wilson lower bound for a mean of ``count`` proportions, whose variance is at most Bernoulli."""
    correction = _RECALL_Z_SCORE**2 / count
    return (
        recall
        + correction / 2
        - math.sqrt(correction * recall * (1 - recall) + correction**2 / 4)
    ) / (1 + correction)


def _count_links(matches: DataFrame) -> DataFrame:
    return matches.groupBy("node").agg(F.sum("links").alias("links"))


def _generate_synthetic_neighbours(
    sample: pa.Table, count: int, similarity: float
) -> pa.Table:
    """Generate neighbours of sampled nodes just above the threshold, with negative ids and zero ``copies``."""
    sources = sample.take(np.arange(count) % len(sample))
    rng = np.random.default_rng(0)
    lengths = pc.list_value_length(sources["vector"]).to_numpy()
    angle = _SYNTHETIC_ANGLE_FRACTION * math.acos(similarity)
    unit_vectors = _to_unit_vectors(sources["vector"])
    mask = np.arange(unit_vectors.shape[1]) < lengths[:, None]
    orthogonal = rng.normal(size=unit_vectors.shape) * mask
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-9)
    vectors = Ragged(
        (math.cos(angle) * unit_vectors + math.sin(angle) * orthogonal)[mask],
        lengths_to_offsets(lengths),
    )
    columns = (
        -1 - np.arange(count),
        rng.integers(-(2**63), 2**63, count),
        sources["space"],
        np.zeros(count, int),
    )
    return pa.table([*columns, vectors.to_lists()], _NODE_COLUMNS).cast(sample.schema)


def _count_true_links(
    nodes: DataFrame, sample: pa.Table, similarity: float
) -> DataFrame:
    """Return ``node, true_links`` for sampled nodes that have links, using batched brute-force comparison."""
    get_sample = broadcast_with_worker_cache(
        nodes.sparkSession, sample, _group_by_space
    )

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            for space, (ids, copies, vectors) in _group_by_space(batch).items():
                if space in get_sample():
                    query_ids, _, queries = get_sample()[space]
                    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
                        chunk = slice(start, start + _QUERY_BATCH_SIZE)
                        links = (
                            (queries[chunk] @ vectors.T >= similarity)
                            & (query_ids[chunk, None] != ids)
                        ) @ copies
                        yield pa.record_batch(
                            {
                                "node": query_ids[chunk][links > 0],
                                "links": links[links > 0],
                            }
                        )

    return materialize(
        _count_links(
            nodes.mapInArrow(count_partition_links, "node long, links long")
        ).toDF("node", "true_links")
    )


def _group_by_space(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids, spaces, copies = (
        rows[name].to_numpy() for name in ("node", "space", "copies")
    )
    members = {
        space: np.flatnonzero(spaces == space) for space in np.unique(spaces).tolist()
    }
    return {
        space: (ids[idx], copies[idx], _to_unit_vectors(rows["vector"].take(idx)))
        for space, idx in members.items()
    }


def _build_index(
    nodes: DataFrame, similarity: float, index: GraphIndex, store: Store
) -> DataFrame:
    """Return one row per node and shard, with merged ``neighbours`` and the ``close`` ones within the search radius."""
    members = nodes.select(
        "node",
        "draw",
        "space",
        "copies",
        "vector",
        _build_router(nodes, index)("vector").alias("cells"),
    )
    members = store(members.withColumn("cell", explode_outer("cells")))
    part_counts = members.groupBy("space", "cell").agg(
        ceil(F.count("*") / (2 * index.shard_size)).alias("parts")
    )
    with_part_counts = join_salted(
        members, materialize(part_counts), ["space", "cell"], "node"
    )
    assigned = with_part_counts.withColumn("part", pmod("draw", "parts"))
    if index.is_exact:
        return store(
            assigned.selectExpr(
                "*", "array_repeat(0L, 0) AS neighbours", "array_repeat(0L, 0) AS close"
            )
        )

    shards = assigned.selectExpr(
        "xxhash64(space, cell, part) AS tile", "draw", "node", "vector"
    )
    schema = "node long, neighbours array<long>, close array<long>"
    adjacency_lists = map_groups(
        shards, "tile", "draw", partial(_build_graphs, similarity, index), schema
    )
    merge_aggs = [
        array_distinct(flatten(collect_list(name))).alias(name)
        for name in ("neighbours", "close")
    ]
    return store(
        assigned.join(adjacency_lists.groupBy("node").agg(*merge_aggs), "node")
    )


def _build_router(nodes: DataFrame, index: GraphIndex) -> Callable:
    """Return a column function that assigns a vector to its nearest cells. The largest space sets the cell count."""
    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    if index.is_exact or max_space_size <= 2 * index.shard_size:
        return lambda _: array(lit(0).cast("long"))
    # With more cells, two similar vectors are more likely to be separated by a cell boundary.
    overlap = index.overlap + math.ceil(
        math.log(max_space_size / index.shard_size, _GROWTH_PER_OVERLAP)
    )
    num_cells = math.ceil(max_space_size * overlap / index.shard_size)
    sample = (
        nodes.orderBy("draw")
        .limit(min(index.sample_size, _SAMPLE_PER_CELL * num_cells))
        .select("vector")
        .toArrow()
    )
    codebooks = fit_codebooks(_to_unit_vectors(sample["vector"]), num_cells)

    @arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        nearest = find_nearest_cells(
            _to_unit_vectors(vectors, codebooks[0].shape[1]), codebooks, overlap
        )
        return Ragged(
            nearest.ravel(), np.arange(len(nearest) + 1) * nearest.shape[1]
        ).to_lists()

    return assign_cells


def _search(indexed: DataFrame, similarity: float, index: GraphIndex) -> DataFrame:
    """Return ``node, other, links`` rows, each with an edge within the node's component and a partial link count."""
    common_columns = ["node", "draw", "copies", "vector", "cells", "cell", "neighbours"]
    tiles = indexed.withColumn(
        "opposite", explode(sequence(lit(0), col("parts") - 1))
    ).selectExpr(
        "xxhash64(space, cell, least(part, opposite), greatest(part, opposite)) AS tile",
        "part <= opposite AS asks",
        "part >= opposite AS answers",
        *common_columns,
    )
    # Replicate close neighbours from other shards so that a search can follow merged edges across shard boundaries.
    close_nodes = indexed.selectExpr(
        "xxhash64(space, cell, part, part) AS tile", "cell", "explode(close) AS node"
    )
    replicas = close_nodes.distinct().join(
        indexed.where("cell = cells[0]").drop("cell"), "node"
    )
    replicas = replicas.where("NOT array_contains(cells, cell)").selectExpr(
        "tile", "false", "true", *common_columns
    )

    schema = "node long, other long, links long, tile long"
    matches = map_groups(
        tiles.union(replicas),
        "tile",
        "draw",
        partial(_search_tiles, similarity, index),
        schema,
    )
    return matches.distinct().drop("tile")


def _to_unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return L2-normalised rows in double precision, padded or truncated to a common width."""
    ragged = Ragged.of_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((ragged.row_count, ragged.lengths.max(initial=width or 1)))
    matrix[
        ragged.owners(),
        concat_ranges(np.zeros(ragged.row_count, np.int64), ragged.lengths),
    ] = ragged.values
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _search_radius(similarity: float) -> float:
    """Return a relaxed cosine threshold so that searches traverse near matches and tolerate rounding error."""
    return math.cos(min(math.pi, _RADIUS_SLACK * math.acos(similarity))) - 1e-4


def _build_graphs(
    similarity: float, index: GraphIndex, rows: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(tiles):
        ids = rows["node"][start:end].to_numpy()
        vectors = _to_unit_vectors(rows["vector"][start:end]).astype(np.float32)
        adjacency = build_graph(vectors, index.degree)
        has_edge = adjacency >= 0
        neighbours = Ragged(
            ids[adjacency[has_edge]], lengths_to_offsets(has_edge.sum(axis=1))
        )
        cosines = np.einsum(
            "ij,ij->i", vectors[neighbours.owners()], vectors[adjacency[has_edge]]
        )
        close = neighbours.where(cosines >= _search_radius(similarity))
        yield pa.record_batch(
            {
                "node": ids,
                "neighbours": neighbours.to_lists(),
                "close": close.to_lists(),
            }
        )


def _search_tiles(
    similarity: float, index: GraphIndex, rows: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise(tiles):
        tile = rows[start:end]
        yield from _summarise_pairs(
            tile, *_find_verified_pairs(similarity, index, tile)
        )


def _find_verified_pairs(
    similarity: float, index: GraphIndex, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct candidate row pairs that meet the similarity threshold in double precision."""
    query_idx, target_idx = (
        np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
        for role in ("asks", "answers")
    )
    if not len(query_idx) or not len(target_idx):
        return query_idx[:0], target_idx[:0]
    unit_vectors = _to_unit_vectors(tile["vector"])
    candidates = query_idx[:, None] != target_idx
    if not index.is_exact:
        candidates &= _find_reachable_targets(
            similarity, index, tile, unit_vectors, query_idx, target_idx
        )

    hit_rows = np.flatnonzero(candidates.any(axis=1))
    hit_cols = np.flatnonzero(candidates.any(axis=0))
    linked = np.zeros((len(tile), len(tile)), bool)
    verified = (
        unit_vectors[query_idx[hit_rows]] @ unit_vectors[target_idx[hit_cols]].T
        >= similarity
    )
    linked[np.ix_(query_idx[hit_rows], target_idx[hit_cols])] = (
        candidates[np.ix_(hit_rows, hit_cols)] & verified
    )
    return np.nonzero(np.triu(linked | linked.T))


def _find_reachable_targets(
    similarity: float,
    index: GraphIndex,
    tile: pa.RecordBatch,
    unit_vectors: np.ndarray,
    query_idx: np.ndarray,
    target_idx: np.ndarray,
) -> np.ndarray:
    """Return a mask of the targets that each query's graph search finds within the search radius."""
    queries = unit_vectors[query_idx].astype(np.float32)
    vectors = unit_vectors[target_idx].astype(np.float32)
    neighbours = Ragged.of_lists(tile["neighbours"].take(target_idx))
    positions = (
        pc.index_in(pa.array(neighbours.values), tile["node"].take(target_idx))
        .fill_null(-1)
        .to_numpy()
    )
    edges = np.zeros((len(target_idx), len(target_idx)), bool)
    edges[neighbours.owners()[positions >= 0], positions[positions >= 0]] = True

    beams = greedy_search(queries, vectors, edges, medoid(vectors), index.beam_width)
    # Also start from the query's own node if it is in the graph, since it may have no incoming edges.
    self_positions = np.searchsorted(target_idx, query_idx).clip(
        max=len(target_idx) - 1
    )
    return expand_range(
        queries,
        vectors,
        edges,
        np.column_stack([beams, self_positions]),
        _search_radius(similarity),
    )


def _summarise_pairs(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges and link counts, counting each pair only in its lowest shared cell.

    The few cross-shard pairs that share no cell are emitted with a null tile so they can be deduplicated.
    """
    ids = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    cell = tile["cell"][0].as_py()
    cells = Ragged.of_lists(tile["cells"]).values.reshape(len(tile), -1)
    no_cell = np.iinfo(np.int64).max
    min_shared_cell = np.full(len(left), no_cell)
    for cell_ids in cells.T:
        is_shared = (cell_ids[left, None] == cells[right]).any(axis=1)
        min_shared_cell[is_shared] = np.minimum(min_shared_cell, cell_ids[left])[
            is_shared
        ]

    is_local = min_shared_cell == cell
    is_cross_shard = min_shared_cell == no_cell
    links = np.zeros(len(tile), np.int64)
    for src, dst in ((left, right), (right, left)):
        np.add.at(links, src[is_local], copies[dst[is_local]])
        yield _build_result_batch(
            ids[src[is_cross_shard]],
            ids[dst[is_cross_shard]],
            copies[dst[is_cross_shard]],
            None,
        )
    is_real_pair = is_local & (copies[left] > 0) & (copies[right] > 0)
    roots = label_components(len(tile), left[is_real_pair], right[is_real_pair])
    yield _build_result_batch(
        ids[links > 0], ids[roots[links > 0]], links[links > 0], tile["tile"][0].as_py()
    )


def _build_result_batch(
    src_ids: np.ndarray, dst_ids: np.ndarray, links: np.ndarray, tile_id: int | None
) -> pa.RecordBatch:
    tile_ids = pa.repeat(pa.scalar(tile_id, pa.int64()), len(src_ids))
    return pa.record_batch(
        {"node": src_ids, "other": dst_ids, "links": links, "tile": tile_ids}
    )
