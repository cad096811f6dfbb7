"""Near-duplicate embedding detection using a product-quantised (IVF-PQ) index and exact cosine verification.

Each vector is assigned to one inverted list and probes lists with a nearby boundary. Two matching vectors in
different lists lie on opposite sides of the hyperplane separating those lists, so one of them is within half the
distance threshold of it, which makes that probe radius sufficient. Lookup tables give the distance to a candidate's
PQ code. This is within the candidate's quantisation error of the true distance, so pruning has no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import array_from_buffer
from skyledger.llm.frames import lookup_join, materialize
from skyledger.llm.links import FOREST_SCHEMA, Forest, merge_forests, assign_tiles
from skyledger.llm.quantiser import SUBSPACE_WIDTH, Quantiser
from skyledger.llm.vectors import (
    as_matrix,
    normalize_rows,
    is_valid_vector,
    rescale_rows,
    sample_matrix,
    batch_slices,
)

_SAMPLE_ROWS_PER_LIST = 16


def cluster_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    reach: float = 1.0,
    sample_rows: int = 32_768,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster vectors by linking pairs with the same ``label`` and float64 cosine similarity >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (lowest ID in
    the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    ``reach`` is the fraction of the full probe radius to search. The default of 1 guarantees full recall. Lower
    values can miss every match between two groups that are far from the boundary of their lists. The index is
    trained on at most ``sample_rows`` vectors, has up to one inverted list per 16 samples, and contains every vector.
    Each task compares two blocks of about ``block_rows`` rows.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have no label never match.
    Shorter vectors are zero-padded. Rows with a null ID are dropped, and repeated rows count as duplicates of each
    other. Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, from -1 to 1.")
    hash_cols = (
        xxhash64(lit(part), "label", "embedding").alias(part)
        for part in ("high", "low")
    )
    fingerprint = when(
        is_valid_vector("embedding") & isnotnull("label"), struct(*hash_cols)
    ).alias("fingerprint")
    hashed_df = vectors_df.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("long"), "label", "embedding", fingerprint
    )
    grouped = hashed_df.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "label", "embedding"
    )
    distinct_df = materialize(
        grouped.agg(F.min("vec_id").alias("node"), count("*").alias("copies")),
        "distinct_vectors",
    )

    forests_df = _build_similarity_forests(
        distinct_df.drop("fingerprint"), threshold, reach, sample_rows, block_rows
    )
    components_df = distinct_df.select("fingerprint", "node", "copies").join(
        merge_forests(forests_df), "node", "left"
    )
    matched_df = components_df.filter("copies > 1 OR links IS NOT NULL")
    return (
        lookup_join(
            hashed_df.select("vec_id", "fingerprint"),
            matched_df,
            ["fingerprint"],
            "vec_id",
        )
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component, node, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id") == col("component_id"))
    )


def _build_similarity_forests(
    distinct_df: DataFrame,
    threshold: float,
    reach: float,
    sample_rows: int,
    block_rows: int,
) -> DataFrame:
    spark = distinct_df.sparkSession
    label_stats_df = distinct_df.groupBy("label").agg(
        count("*").alias("rows"), F.max(size("embedding")).alias("width")
    )
    num_vectors, max_label_rows, max_dim = label_stats_df.agg(
        F.sum("rows"), F.max("rows"), F.max("width")
    ).first()
    if not num_vectors:
        return spark.createDataFrame([], FOREST_SCHEMA)
    padded_dim = math.ceil(max_dim / SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    num_lists = math.ceil(
        min(math.sqrt(max_label_rows) / 4, sample_rows / _SAMPLE_ROWS_PER_LIST)
    )
    sample = normalize_rows(
        sample_matrix(distinct_df, num_vectors, padded_dim, sample_rows)
    )
    broadcast_model = spark.sparkContext.broadcast(
        tuple(Quantiser.fit(sample, num_lists))
    )
    probe_radius = reach * _cosine_to_distance(threshold) / 2

    label_type = distinct_df.schema["label"].dataType.simpleString()
    schema = f"node BIGINT, label {label_type}, home INT, code BINARY, error DOUBLE, probes ARRAY<INT>"
    encoded_df = distinct_df.mapInArrow(
        lambda batches: _encode(
            batches, Quantiser(*broadcast_model.value), probe_radius
        ),
        schema,
    )
    index_df = materialize(encoded_df, "vector_codes")
    probes_df = index_df.select("node", "label", explode("probes").alias("list"))
    return (
        assign_tiles(probes_df, ["label", "list"], lit(1), block_rows)
        .join(index_df.drop("label", "probes").hint("merge"), "node")
        .join(distinct_df.drop("label").hint("merge"), "node")
        .groupBy("label", "list", "tile")
        .applyInArrow(
            lambda tile: _search_tile(
                tile, Quantiser(*broadcast_model.value), threshold, probe_radius
            ),
            FOREST_SCHEMA,
        )
    )


def _cosine_to_distance(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def _encode(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser, probe_radius: float
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(len(batch), 1024)
    ):
        unit_vectors = normalize_rows(
            as_matrix(chunk["embedding"], quantiser.centres.shape[1])
        )
        assigned_lists, codes, errors = quantiser.encode(unit_vectors)
        row_idx, probed_lists = np.nonzero(
            quantiser.probes(unit_vectors, assigned_lists, probe_radius)
        )
        row_offsets = np.arange(len(chunk) + 1)
        yield pa.record_batch(
            {
                "node": chunk["node"],
                "label": chunk["label"],
                "home": assigned_lists.astype(np.int32),
                "code": array_from_buffer(
                    codes.ravel(), row_offsets * codes.shape[1], pa.binary()
                ),
                "error": errors,
                "probes": pa.ListArray.from_arrays(
                    np.searchsorted(row_idx, row_offsets), probed_lists.astype(np.int32)
                ),
            }
        )


def _search_tile(
    tile: pa.Table, quantiser: Quantiser, threshold: float, probe_radius: float
) -> pa.Table:
    """Query every vector in a tile against the subset assigned to the tile's inverted list."""
    tile = tile.sort_by([("node", "ascending"), ("home", "ascending")])
    list_id = tile["list"][0].as_py()
    assigned_lists = tile["home"].to_numpy()
    side = tile["side"].to_numpy()
    vectors = rescale_rows(as_matrix(tile["embedding"], quantiser.centres.shape[1]))
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    member_idx = np.flatnonzero(assigned_lists == list_id)
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )[member_idx]
    max_sq_distances = (
        _cosine_to_distance(threshold) + tile["error"].to_numpy()[member_idx, None]
    ) ** 2 + 1e-4
    probe_mask = quantiser.probes(
        unit_vectors[member_idx], assigned_lists[member_idx], probe_radius
    )

    forest = Forest(tile)
    for row_slice in batch_slices(len(tile)):
        query_idx = np.arange(len(tile))[row_slice]
        candidate_mask = (
            quantiser.distances(unit_vectors[row_slice], list_id, codes)
            <= max_sq_distances
        )
        # If two vectors probe each other's lists, only the earlier one emits the pair, to avoid duplicates.
        candidate_mask &= (side[member_idx, None] == -side[row_slice]) & (
            (query_idx < member_idx[:, None])
            | ~probe_mask[:, assigned_lists[row_slice]]
        )
        row_mask = candidate_mask.any(axis=1)
        col_mask = candidate_mask.any(axis=0)
        left_idx = member_idx[row_mask]
        right_idx = query_idx[col_mask]
        similarities = (
            vectors[left_idx]
            @ vectors[right_idx].T
            / np.outer(norms[left_idx], norms[right_idx])
        )
        match_rows, match_cols = np.nonzero(
            candidate_mask[np.ix_(row_mask, col_mask)] & (similarities >= threshold)
        )
        forest.add(left_idx[match_rows], right_idx[match_cols])
    return forest.table()
