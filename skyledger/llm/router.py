"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020), fitted on a sample of vectors.

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier then learns
to predict which partitions contain a vector's neighbours, which extends the partitioning to the whole vector space.
"""

import math
from typing import NamedTuple

import numpy as np

from skyledger.llm.vectors import normalize_rows, batch_slices

_GRAPH_DEGREE = 10
_SMOOTHING_STEPS = 30
_SWAPPING_STEPS = 10
_TRAINING_STEPS = 80
_VALIDATION_QUERIES = 1024


class Router(NamedTuple):
    """Partition classifier, with the number of ``probes`` per query and the ``recall`` measured at that setting."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int
    recall: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_partitions: int, k: int, target_recall: float
    ) -> "Router":
        """Fit on a shuffled ``sample``, holding out 20% (at most 1,024 vectors) as validation queries.

        ``probes`` is the smallest value at which those queries reach ``target_recall`` on their ``k`` true neighbours.
        """
        num_queries = min(len(sample) // 5, _VALIDATION_QUERIES)
        train_vectors = sample[num_queries:]
        num_partitions = min(num_partitions, len(train_vectors))
        graph = find_nearest_neighbours(
            train_vectors, len(train_vectors), _GRAPH_DEGREE
        )
        labels = partition_graph(graph, num_partitions)
        targets = np.zeros((len(train_vectors), num_partitions), np.float32)
        for column in (labels, *labels[graph].T):
            targets[np.arange(len(train_vectors)), column] += 1 / (graph.shape[1] + 1)
        router = cls(
            *_fit_softmax(normalize_rows(train_vectors), targets), num_partitions, 1.0
        )
        if not num_queries:
            return router
        neighbour_partitions = router.homes(sample)[
            find_nearest_neighbours(sample, num_queries, k)
        ]
        ranks = np.take_along_axis(
            router.ranking(sample[:num_queries]).argsort(axis=1),
            neighbour_partitions,
            axis=1,
        )
        recall_curve = (
            np.cumsum(np.bincount(ranks.ravel(), minlength=num_partitions)) / ranks.size
        )
        num_probes = (
            num_partitions
            if target_recall >= 1
            else int(np.searchsorted(recall_curve, target_recall)) + 1
        )
        return router._replace(
            probes=num_probes, recall=float(recall_curve[num_probes - 1])
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return (normalize_rows(vectors) @ self.weights + self.bias).argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank the partitions by descending probability for each vector."""
        return np.argsort(
            -(normalize_rows(vectors) @ self.weights + self.bias), axis=1, kind="stable"
        )


def find_nearest_neighbours(
    vectors: np.ndarray, num_queries: int, k: int
) -> np.ndarray:
    """Return the top ``k`` neighbour indices by inner product for each of the first ``num_queries`` rows.

    Results are unordered and exclude self-matches.
    """
    k = min(k, len(vectors) - 1)
    vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
    neighbours = np.empty((num_queries, k), np.int64)
    for batch in batch_slices(num_queries):
        costs = -vectors[:num_queries][batch] @ vectors.T
        np.fill_diagonal(costs[:, batch], np.inf)
        neighbours[batch] = np.argpartition(costs, k, axis=1)[:, :k]
    return neighbours


def partition_graph(graph: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each node to a partition by recursive bisection. ``graph`` has one row of neighbours per node."""
    rng = np.random.default_rng(0)
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    edges = np.stack([np.append(sources, graph), np.append(graph, sources)])
    labels = np.zeros(len(graph), np.int64)
    stack = [(np.arange(len(graph)), edges, num_partitions)]
    while stack:
        nodes, edges, num_parts = stack.pop()
        if num_parts > 1:
            is_upper = _bisect(
                edges,
                rng.standard_normal(len(nodes)),
                len(nodes) * (num_parts // 2) // num_parts,
            )
            labels[nodes[is_upper]] += num_parts // 2
            for mask, num_subparts in (
                (~is_upper, num_parts // 2),
                (is_upper, num_parts - num_parts // 2),
            ):
                stack.append(
                    (
                        nodes[mask],
                        (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]],
                        num_subparts,
                    )
                )
    return labels


def _bisect(edges: np.ndarray, values: np.ndarray, lower_size: int) -> np.ndarray:
    """Bisect the graph with ``lower_size`` nodes in the lower partition, and return a mask of the upper one.

    Repeatedly averaging random ``values`` over neighbours leaves their slowest-decaying mode, which gives a spectral
    ordering. The resulting cut is then refined by swapping equal numbers of the highest-gain nodes from each side.
    """
    sources, targets = edges
    degrees = np.bincount(sources, minlength=len(values)) + 1
    for _ in range(_SMOOTHING_STEPS):
        values = (values + np.bincount(sources, values[targets], len(values))) / degrees
        values = (values - values.mean()) / (values.std() or 1)
    signs = np.ones(len(values))
    signs[np.argsort(values, kind="stable")[:lower_size]] = -1
    for _ in range(_SWAPPING_STEPS):
        gains = -signs * np.bincount(sources, signs[targets], len(values))
        order = np.argsort(-gains, kind="stable")
        num_pairs = min(lower_size, len(values) - lower_size)
        lower = order[signs[order] < 0][:num_pairs]
        upper = order[signs[order] > 0][:num_pairs]
        # Swaps affect each other's gains, so apply only the best half.
        num_swaps = np.count_nonzero(gains[lower] + gains[upper] > 0) // 2
        signs[lower[:num_swaps]], signs[upper[:num_swaps]] = 1, -1
    return signs > 0


def _fit_softmax(
    inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias to minimise cross-entropy, using gradient descent with momentum on standardised inputs."""
    mean = inputs.mean(axis=0)
    centred = inputs - mean
    scale = math.sqrt(
        max(np.linalg.eigvalsh(centred.T @ centred / len(inputs))[-1], 1e-12)
    )
    features = np.column_stack([centred / scale, np.ones(len(inputs))]).astype(
        np.float32
    )
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(_TRAINING_STEPS):
        logits = features @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        velocity = 0.9 * velocity - features.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(inputs)
        weights += 2 * velocity
    coefficients = weights[:-1].astype(np.float64) / scale
    return coefficients, weights[-1] - mean @ coefficients
