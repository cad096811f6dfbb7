"""Approximate nearest neighbour search by inner product, over partitions learned by a classifier (``router``)."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    posexplode,
    size,
    sort_array,
)

from skyledger.llm.batches import find_run_bounds, get_run_ids
from skyledger.llm.frames import materialize
from skyledger.llm.router import Router
from skyledger.llm.vectors import (
    as_matrix,
    is_valid_vector,
    sample_matrix,
    batch_slices,
)

# Costs are negated inner products, so an ascending sort puts the nearest first and breaks ties by the smaller id.
_CANDIDATES_SCHEMA = (
    "query_id BIGINT, block BIGINT, best ARRAY<STRUCT<cost: DOUBLE, vec_id: BIGINT>>"
)
_MERGE_FAN_IN = 256
_SAMPLE_ROWS_PER_PARTITION = 64


class NeighbourIndex(NamedTuple):
    """The indexed ``rows`` with their partitions, the ``router`` (None if empty) and the partition ``sizes``."""

    rows: DataFrame
    router: Router | None
    sizes: np.ndarray


def build_index(
    vectors: DataFrame, k: int = 20, recall: float = 0.97, sample_rows: int = 16_384
) -> NeighbourIndex:
    """Build an index by assigning each valid vector to the partition that the classifier predicts for it.

    The router is fitted on at most ``sample_rows`` vectors, with up to one partition per 64 of them. Its probe count
    is tuned on held-out vectors to reach the target ``recall`` against their brute-force top ``k``. It probes few
    partitions for clustered data, most for unclustered data, and all if ``recall`` is 1.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or contain a null or non-finite
    component. Duplicate ids are resolved by keeping the minimum vector. Shorter vectors are zero-padded.
    """
    rows = materialize(_get_valid_vectors(vectors), "vectors")
    n_rows, dim = rows.agg(count("*"), F.max(size("embedding"))).first()
    if not n_rows:
        return NeighbourIndex(rows, None, np.zeros(0, np.int64))
    n_partitions = math.ceil(
        min(math.sqrt(n_rows) / 8, sample_rows / _SAMPLE_ROWS_PER_PARTITION)
    )
    router = Router.fit(
        sample_matrix(rows, n_rows, dim, sample_rows), n_partitions, k, recall
    )

    @arrow_udf("INT")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.homes(as_matrix(embeddings, dim)), pa.int32())

    partitioned = materialize(
        rows.withColumn("part", assign_partition("embedding")), "partitioned_vectors"
    )
    return NeighbourIndex(partitioned, router, _partition_sizes(partitioned, router))


def search(
    index: NeighbourIndex, queries: DataFrame, k: int = 20, block_rows: int = 8192
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Queries have the same schema as the indexed vectors and never match their own id. The score is the exact inner
    product in double precision; ties are broken by the smaller id. A query probes additional partitions until it has
    ``k`` candidates, so it gets fewer only if the index has fewer. Neither side is broadcast: a partition's rows and
    queries are both split into blocks of about ``block_rows``, and each task scores one block against another.
    """
    router, sizes = index.router, index.sizes
    if router is None:
        return _rank_candidates(
            queries.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA)
        )
    dim = len(router.weights)

    @arrow_udf("ARRAY<INT>")
    def select_partitions(embeddings: pa.Array) -> pa.Array:
        ranking = router.ranking(as_matrix(embeddings, dim))
        rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
        probed = ((np.arange(len(sizes)) < router.probes) | (rows_before <= k)) & (
            sizes[ranking] > 0
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(probed.sum(axis=1))),
            ranking[probed].astype(np.int32),
        )

    valid_queries = _get_valid_vectors(
        queries.select("vec_id", F.slice("embedding", 1, dim).alias("embedding"))
    )
    routed = materialize(
        valid_queries.withColumn("parts", select_partitions("embedding")),
        "routed_queries",
    )
    routed = routed.select("node", "embedding", explode("parts").alias("part"))
    row_blocks = -(-sizes // block_rows)
    query_blocks = -(-_partition_sizes(routed, router) // block_rows)
    layout = {
        "row_blocks": row_blocks,
        "query_blocks": query_blocks,
        "first": np.cumsum(row_blocks) - row_blocks,
    }
    layout = queries.sparkSession.createDataFrame(
        pa.table({"part": np.arange(len(sizes)), **layout})
    )
    layout = broadcast(layout.filter("query_blocks > 0"))

    row_tiles = index.rows.join(layout, "part").selectExpr(
        "first + pmod(hash(node), row_blocks) AS block",
        "explode(sequence(0, query_blocks - 1)) AS query_block",
        "node",
        "embedding",
    )
    query_tiles = routed.join(layout, "part").selectExpr(
        "explode(sequence(first, first + row_blocks - 1)) AS block",
        "pmod(hash(node), query_blocks) AS query_block",
        "node",
        "embedding",
    )
    tiles = query_tiles.groupBy("block", "query_block").cogroup(
        row_tiles.groupBy("block", "query_block")
    )
    candidates = tiles.applyInArrow(
        lambda query_rows, rows: _search_tile(query_rows, rows, dim, k),
        _CANDIDATES_SCHEMA,
    )
    return _rank_candidates(_merge_candidates(candidates, int(row_blocks.sum()), k))


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.filter(isnotnull("vec_id") & is_valid_vector("embedding"))
    return rows.groupBy(col("vec_id").cast("long").alias("node")).agg(
        F.min("embedding").alias("embedding")
    )


def _partition_sizes(rows: DataFrame, router: Router) -> np.ndarray:
    sizes = dict(rows.groupBy("part").count().collect())
    return np.array([sizes.get(part, 0) for part in range(len(router.bias))])


def _merge_candidates(candidates: DataFrame, n_blocks: int, k: int) -> DataFrame:
    """Merge per-block candidates into one top-``k`` list per query, using a tree aggregation with bounded fan-in."""
    top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
    while n_blocks > 1:
        regrouped = candidates.withColumn("block", expr(f"block div {_MERGE_FAN_IN}"))
        candidates = regrouped.groupBy("query_id", "block").agg(top_k)
        n_blocks = -(-n_blocks // _MERGE_FAN_IN)
    return candidates


def _rank_candidates(candidates: DataFrame) -> DataFrame:
    exploded = candidates.select("query_id", posexplode("best").alias("place", "found"))
    return exploded.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "found.vec_id AS vec_id",
        "0 - found.cost AS score",
    )


def _search_tile(queries: pa.Table, rows: pa.Table, dim: int, k: int) -> pa.Table:
    empty_result = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    query_idx, costs, ids = map(
        np.concatenate, zip(empty_result, *_find_top_k(queries, rows, dim, k))
    )
    bounds = np.searchsorted(query_idx, np.arange(len(queries) + 1))
    top_k = pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays([costs, ids], ["cost", "vec_id"])
    )
    return pa.table(
        {"query_id": queries["node"], "block": queries["block"], "best": top_k}
    )


def _find_top_k(
    queries: pa.Table, rows: pa.Table, dim: int, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each batch of queries, yield their indices in the tile and the costs and ids of their top ``k`` rows.

    Matrix multiplication can round identical rows differently depending on their position, so it is only used to
    preselect candidates. These are rescored one component at a time, so that identical vectors tie in every tile.
    """
    if not len(rows):
        return
    ids = rows["node"].to_numpy()
    query_ids = queries["node"].to_numpy()
    candidates = np.ascontiguousarray(as_matrix(rows["embedding"], dim).T)
    tolerance = 4 * dim * np.finfo(float).eps * np.abs(candidates).max()
    kth = max(len(rows) - k - 1, 0)
    for batch in batch_slices(len(queries), 128):
        query_matrix = as_matrix(queries["embedding"][batch], dim)
        approx_scores = query_matrix @ candidates
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance * np.abs(
            query_matrix
        ).sum(axis=1)
        query_idx, row_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (query_ids[batch, None] != ids)
        )
        costs = np.zeros(len(query_idx))
        for query_component, row_component in zip(query_matrix.T, candidates):
            costs -= query_component[query_idx] * row_component[row_idx]
        bounds = find_run_bounds(query_idx)
        top_k = np.lexsort((ids[row_idx], costs, query_idx))[
            np.arange(len(query_idx)) - bounds[get_run_ids(bounds)] < k
        ]
        yield query_idx[top_k] + batch.start, costs[top_k], ids[row_idx[top_k]]
