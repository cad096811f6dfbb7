"""Inverted lists with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

from typing import NamedTuple

import numpy as np

from skyledger.llm.vectors import batch_slices

SUBSPACE_WIDTH = 8
_CODEWORDS = 256
_KMEANS_STEPS = 8


class Quantiser(NamedTuple):
    """IVF-PQ model: the inverted list centroids (``centres``) and per-subspace residual ``codebooks``."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Quantiser":
        """Fit the centroids and codebooks with k-means.

        ``sample`` must be shuffled, and its dimension must be a multiple of ``SUBSPACE_WIDTH``.
        """
        centroids = np.unique(_kmeans(sample, lists), axis=0)
        residuals = (sample - centroids[_find_nearest_centroids(sample, centroids)])[
            : 32 * _CODEWORDS
        ]
        return cls(
            centroids,
            np.stack(
                [
                    _kmeans(subspace, _CODEWORDS)
                    for subspace in _split_subspaces(residuals)
                ]
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list ID, PQ code (one byte per subspace) and L2 reconstruction error."""
        list_ids = _find_nearest_centroids(vectors, self.centres)
        subspaces = _split_subspaces(vectors - self.centres[list_ids])
        codes = [
            _find_nearest_centroids(subspace, codebook)
            for subspace, codebook in zip(subspaces, self.codebooks)
        ]
        decoded = np.stack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return (
            list_ids,
            np.column_stack(codes).astype(np.uint8),
            np.sqrt(((subspaces - decoded) ** 2).sum(axis=(0, 2))),
        )

    def probes(
        self, vectors: np.ndarray, list_ids: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return a boolean mask of the lists to probe for each vector.

        A list is probed if the vector is within ``margin`` of the hyperplane between that list and its assigned list.
        """
        sq_distances = _squared_distances(vectors, self.centres)
        excess = sq_distances - sq_distances[np.arange(len(vectors)), list_ids][:, None]
        return (
            excess
            <= 2
            * margin
            * np.sqrt(_squared_distances(self.centres[list_ids], self.centres))
            + 1e-7
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from one list's encoded vectors (rows) to exact ``queries`` via lookup tables."""
        total = np.zeros((len(codes), len(queries)), np.float32)
        for subspace, codebook, code in zip(
            _split_subspaces(queries - self.centres[list_id]), self.codebooks, codes.T
        ):
            total += _squared_distances(codebook, subspace).astype(np.float32)[code]
        return total


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (points[batch] @ centroids.T - half_sq_norms).argmax(axis=1)
            for batch in batch_slices(len(points))
        ]
    )


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_STEPS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
