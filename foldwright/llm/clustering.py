"""Residual k-means, which partitions a vector space into many cells using a few small codebooks."""

import math

import numpy as np

_MAX_CODEBOOK_SIZE = 256
_ITERATIONS = 8


def fit_codebooks(sample: np.ndarray, cell_count: int) -> list[np.ndarray]:
    """Fit codebooks for approximately ``cell_count`` cells, each on the residuals of the previous levels."""
    level_count = max(1, math.ceil(math.log(cell_count, _MAX_CODEBOOK_SIZE)))
    codebook_size = math.ceil(cell_count ** (1 / level_count))
    residuals = sample.astype(np.float32)
    codebooks = []
    for level in range(level_count):
        centroids = np.random.default_rng(level).permutation(residuals)[:codebook_size]
        for _ in range(_ITERATIONS):
            membership = (
                _squared_distances(residuals, centroids).argmin(axis=1)
                == np.arange(len(centroids))[:, None]
            )
            counts = membership.sum(axis=1, keepdims=True, dtype=np.float32)
            centroids = np.where(
                counts > 0,
                membership.astype(np.float32) @ residuals / np.maximum(counts, 1),
                centroids,
            )
        residuals = (
            residuals
            - centroids[_squared_distances(residuals, centroids).argmin(axis=1)]
        )
        codebooks.append(centroids)
    return codebooks


def find_nearest_cells(
    vectors: np.ndarray, codebooks: list[np.ndarray], beam_width: int
) -> np.ndarray:
    """Return the IDs of up to ``beam_width`` distinct cells near each vector, using beam search over the codebooks."""
    row_indices = np.arange(len(vectors))[:, None]
    residuals = vectors.astype(np.float32)[:, None]
    cell_ids = np.zeros((len(vectors), 1), np.int64)
    for centroids in codebooks:
        nearest = np.argsort(
            _squared_distances(residuals, centroids).reshape(len(vectors), -1), axis=1
        )[:, :beam_width]
        beam_indices, centroid_indices = np.divmod(nearest, len(centroids))
        cell_ids = (
            cell_ids[row_indices, beam_indices] * len(centroids) + centroid_indices
        )
        residuals = residuals[row_indices, beam_indices] - centroids[centroid_indices]
    return cell_ids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
