"""A flat proximity graph over one shard of unit vectors (Subramanya et al., 2019).

Adjacency lists are stored as a matrix with one row of neighbour indices per vector, padded with -1.
All functions operate on a full batch of vectors or queries.
"""

import numpy as np

from foldwright.llm.arrays import concat_ranges

_PRUNE_ALPHA = 1.2
_SIMILARITY_SENTINEL = -2.0


def build_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Build adjacency lists by pruning nearest and random candidates, adding reverse edges, and pruning again."""
    count = len(vectors)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, _SIMILARITY_SENTINEL)
    is_candidate = adjacency_to_matrix(_top_k_columns(similarities, 2 * degree))
    is_candidate |= adjacency_to_matrix(
        np.random.default_rng(count).integers(count, size=(count, degree))
    )
    for _ in range(2):
        candidates = _top_k_columns(
            np.where(is_candidate, similarities, np.float32(_SIMILARITY_SENTINEL)),
            3 * degree,
        )
        adjacency = robust_prune(similarities, candidates, degree)
        is_candidate = adjacency_to_matrix(adjacency)
        is_candidate = is_candidate | is_candidate.T
    return adjacency


def robust_prune(
    similarities: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to ``degree`` neighbours per vector from candidates sorted nearest first.

    Each step selects the nearest remaining candidate and discards those that are closer to it than to
    the source vector by a factor of at least ``_PRUNE_ALPHA``.
    """
    rows = np.arange(len(candidates))
    distances = 1 - similarities[rows[:, None], candidates]
    remaining = candidates >= 0
    adjacency = np.full((len(candidates), degree), -1)
    for slot in range(degree):
        nearest = remaining.argmax(axis=1)
        selected = adjacency[:, slot] = np.where(
            remaining[rows, nearest], candidates[rows, nearest], -1
        )
        remaining[rows, nearest] = False
        remaining &= (
            _PRUNE_ALPHA**2 * (1 - similarities[selected[:, None], candidates])
            > distances
        )
    return adjacency


def medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def greedy_search(
    queries: np.ndarray,
    vectors: np.ndarray,
    edges: np.ndarray,
    entry: int,
    beam_width: int,
) -> np.ndarray:
    """Return the indices of the ``beam_width`` nearest vectors found by best-first search for each query."""
    adjacency = _matrix_to_adjacency(edges)
    beam = np.full((len(queries), beam_width), entry)
    scores = np.full(beam.shape, _SIMILARITY_SENTINEL, np.float32)
    scores[:, 0] = queries @ vectors[entry]
    unexpanded = scores > _SIMILARITY_SENTINEL
    # The -1 padding indexes the extra last column.
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, [entry, -1]] = True

    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        beam_positions = unexpanded[active].argmax(axis=1)
        unexpanded[active, beam_positions] = False
        neighbours = adjacency[beam[active, beam_positions]]
        is_new = ~visited[active[:, None], neighbours]
        query_ids = active[np.nonzero(is_new)[0]]
        neighbour_ids = neighbours[is_new]
        visited[query_ids, neighbour_ids] = True
        new_scores = np.full(is_new.shape, _SIMILARITY_SENTINEL, np.float32)
        new_scores[is_new] = np.einsum(
            "ij,ij->i", queries[query_ids], vectors[neighbour_ids]
        )
        order = np.argsort(-np.hstack([scores[active], new_scores]), axis=1)[
            :, :beam_width
        ]
        for state, additions in (
            (beam, neighbours),
            (scores, new_scores),
            (unexpanded, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], additions]), order, axis=1
            )
    return np.where(scores > _SIMILARITY_SENTINEL, beam, entry)


def expand_range(
    queries: np.ndarray,
    vectors: np.ndarray,
    edges: np.ndarray,
    beams: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Run a breadth-first range search from each query's beam, treating edges as undirected.

    Returns a per-query mask of the visited vectors that meet ``min_similarity``. Only those are expanded.
    """
    in_range = np.zeros((len(queries), len(vectors)), bool)
    np.put_along_axis(
        in_range,
        beams,
        np.einsum("qd,qbd->qb", queries, vectors[beams]) >= min_similarity,
        axis=1,
    )
    adjacency = _matrix_to_adjacency(edges | edges.T)
    for query_id in np.flatnonzero(in_range.any(axis=1)):
        frontier = np.flatnonzero(in_range[query_id])
        unvisited = np.append(~in_range[query_id], False)
        while len(frontier):
            is_neighbour = np.zeros(len(unvisited), bool)
            is_neighbour[adjacency[frontier]] = True
            neighbour_ids = np.flatnonzero(is_neighbour & unvisited)
            unvisited[neighbour_ids] = False
            frontier = neighbour_ids[
                vectors[neighbour_ids] @ queries[query_id] >= min_similarity
            ]
            in_range[query_id, frontier] = True
    return in_range


def adjacency_to_matrix(adjacency: np.ndarray) -> np.ndarray:
    edges = np.zeros((len(adjacency), len(adjacency) + 1), bool)
    np.put_along_axis(edges, adjacency, True, axis=1)
    return edges[:, :-1]


def _matrix_to_adjacency(edges: np.ndarray) -> np.ndarray:
    rows, neighbours = np.nonzero(edges)
    degrees = np.bincount(rows, minlength=len(edges))
    adjacency = np.full((len(edges), degrees.max(initial=1)), -1, np.int32)
    adjacency[rows, concat_ranges(np.zeros_like(degrees), degrees)] = neighbours
    return adjacency


def _top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
    top_k = np.take_along_axis(
        top_k, np.argsort(-np.take_along_axis(scores, top_k, axis=1), axis=1), axis=1
    )
    return np.where(
        np.take_along_axis(scores, top_k, axis=1) > _SIMILARITY_SENTINEL, top_k, -1
    )
