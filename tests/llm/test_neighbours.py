"""Test approximate nearest neighbour search against brute-force search."""

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.neighbours import build_index, search
from skyledger.llm.router import partition_graph, find_nearest_neighbours
from tests.compare import data_folder
from tests.llm.samples import make_embeddings, read_test_rows, with_colliding_columns
from tests.samples import NAN, values


def brute_force(rows, k=20):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_id, query in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0]):
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        results += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, start=1)
        ]
    return sorted(results)


def recall(actual, ground_truth):
    hits = {(query_id, *rest) for query_id, _, *rest in actual} & {
        (query_id, *rest) for query_id, _, *rest in ground_truth
    }
    return len(hits) / len(ground_truth)


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.standard_normal((16, 24))[
        rng.permutation(count) % 16
    ] + 0.4 * rng.standard_normal((count, 24))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_dataset(spark, scale):
    actual = values(queries.nearest_embeddings(spark, data_folder(scale)))
    ground_truth = brute_force(
        read_test_rows("embeddings", "vec_id", "embedding", scale=scale)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert recall(actual, ground_truth) >= 0.93


def test_clustered_vectors_need_few_probes_and_unsampled_rows_are_retrieved(spark):
    rows = [
        (vec_id, vector.tolist())
        for vec_id, vector in enumerate(make_clustered_vectors(6000))
    ]
    embeddings_df = make_embeddings(spark, rows)
    index = build_index(embeddings_df, sample_rows=1500)
    assert index.sizes.sum() == 6000 and index.sizes.max() < 2 * index.sizes.mean()
    assert index.router.probes <= len(index.sizes) / 3
    assert (
        recall(
            values(search(index, embeddings_df.filter("vec_id % 20 = 0"))),
            brute_force(rows),
        )
        >= 0.93
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = find_nearest_neighbours(make_clustered_vectors(1600), 1600, 10)
    partition_ids = partition_graph(graph, 7)
    assert np.ptp(np.bincount(partition_ids, minlength=7)) <= 1
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_probing_all_partitions_is_exact_with_ties_across_blocks(spark):
    vectors = make_clustered_vectors(900)
    vectors[::3] = vectors[0]
    rows = [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    embeddings_df = make_embeddings(spark, rows)
    result_df = search(
        build_index(embeddings_df, recall=1),
        embeddings_df.filter("vec_id IN (0, 20, 40, 60)"),
        block_rows=3,
    )
    assert values(result_df) == brute_force(rows)[:80]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (3, [0.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_colliding_columns(
        make_embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "score",
        "part",
    )
    assert values(search(build_index(embeddings_df), embeddings_df)) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -2.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]


@pytest.mark.parametrize(("indexed", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_candidates(spark, indexed, asked):
    row = (1, [1.0, 2.0])
    assert (
        values(
            search(
                build_index(make_embeddings(spark, [row] * indexed)),
                make_embeddings(spark, [row] * asked),
            )
        )
        == []
    )
