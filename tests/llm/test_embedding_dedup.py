"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.embedding_dedup import cluster_similar_embeddings
from skyledger.llm.quantiser import Quantiser
from skyledger.llm.vectors import normalize_rows
from tests.compare import data_folder
from tests.llm.samples import (
    make_embeddings,
    brute_force_components,
    read_test_rows,
    with_colliding_columns,
)
from tests.samples import NAN, values


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = brute_force_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (node, degree, roots[node], node == roots[node])
        for node, degree in zip(ids, adjacency.sum(axis=1))
    )


@pytest.fixture(scope="module")
def planted():
    """Pairs with cosine similarity near the threshold, plus one near-duplicate cluster with a third of all rows."""
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((1000, 64))
    perturbed = originals + 0.37 * rng.standard_normal(originals.shape)
    dense_cluster = rng.standard_normal(64) + 0.25 * rng.standard_normal(
        originals.shape
    )
    vectors = np.concatenate([originals, perturbed, dense_cluster]) * rng.uniform(
        0.1, 10, (3000, 1)
    )
    return [
        (vec_id, vector.tolist(), int(vec_id % 10 == 0))
        for vec_id, vector in enumerate(vectors)
    ]


def test_full_reach_matches_brute_force_across_inverted_lists_and_tiles(spark, planted):
    result_df = cluster_similar_embeddings(
        make_embeddings(spark, planted), reach=1, sample_rows=1000, block_rows=400
    )
    assert values(result_df) == brute_force(planted)


def test_default_reach_matches_brute_force(spark, planted):
    actual = values(cluster_similar_embeddings(make_embeddings(spark, planted)))
    assert actual == brute_force(planted)
    assert sum(degree for _, degree, *_ in actual[:2000]) > 1010


def test_merges_large_similar_clusters_far_from_inverted_list_boundary(spark, tmp_path):
    # Synthetic data: distinct near-duplicates of two centroids with cosine 0.95, each 0.16 from the list boundary.
    centroids = np.zeros((2, 64))
    centroids[:, :2] = [[1, 0], [0.95, np.sqrt(1 - 0.95**2)]]
    vectors = np.repeat(centroids, 300, axis=0) + 0.002 * np.random.default_rng(
        2
    ).standard_normal((600, 64))
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    make_embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = values(queries.near_duplicate_embeddings(spark, str(tmp_path)))
    assert (
        actual
        == brute_force(rows)
        == [(vec_id, 599, 0, vec_id == 0) for vec_id in range(600)]
    )


def test_approximate_distances_are_within_quantisation_error_and_prune_most_pairs():
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((3000, 64)))
    quantiser = Quantiser.fit(vectors[:2000], lists=4)
    list_ids, codes, errors = quantiser.encode(vectors)
    approx_distances = np.sqrt(
        quantiser.distances(vectors[:50], 0, codes[list_ids == 0])
    )
    exact_distances = np.linalg.norm(
        vectors[list_ids == 0, None] - vectors[:50], axis=2
    )
    assert (
        abs(approx_distances - exact_distances) <= errors[list_ids == 0, None] + 1e-5
    ).all()
    assert (approx_distances - errors[list_ids == 0, None] > 0.375).mean() > 0.99


def test_matches_brute_force_on_sample_dataset(spark):
    actual = values(queries.near_duplicate_embeddings(spark, data_folder("sf0.01")))
    assert actual == brute_force(
        read_test_rows("embeddings", "vec_id", "embedding", "label")
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("inf")],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0], label) for label in (None, None, 2)
    ]
    duplicates = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e200, 2e200]),
        (22, [1e-200, 2e-200, 0.0]),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons)] + [
        (*row, 1) for row in [*duplicates, (None, [1.0, 2.0])]
    ]
    assert values(
        cluster_similar_embeddings(
            with_colliding_columns(make_embeddings(spark, rows), "kept", "fingerprint")
        )
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(singletons))),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [3.0], 1)]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert values(cluster_similar_embeddings(make_embeddings(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)
