"""Exact Jaccard self-join on word shingles, using the grouped prefix join of Bouros, Ge and Mamoulis (2012).

1. Convert each distinct text to a shingle set, ordered by ascending frequency (``shingles``).
2. Collapse texts with the same prefix and size into one *group*, and build the posting lists over groups only.
3. Merge posting lists with the same minimum group into one cell, so near-duplicates are compared in a few cells
   rather than once per shingle.
4. In each tile of a cell (``links``), apply the size and positional filters to pairs of groups. Expand only the
   surviving pairs to their members and verify their similarity.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import find_run_bounds, get_run_ids
from skyledger.llm.frames import lookup_join, materialize, with_group_aggregates
from skyledger.llm.links import FOREST_SCHEMA, Forest, merge_forests, assign_tiles
from skyledger.llm.shingles import CHUNK_BYTES, build_ordered_sets, text_digest

# Minimum weight of a text, in shingles, when sizing blocks. This bounds the number of pairs per tile.
_MIN_WEIGHT = 512


def cluster_similar_documents(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    chunk_bytes: int = CHUNK_BYTES,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, the set size ``n_shingles``, the minimum id in its connected component
    as ``component_id``, and ``n_links``, the number of other rows directly linked to it. Words are split on ASCII
    whitespace, with A-Z lowercased. There are no false negatives; shingles are compared by 64-bit hashes.
    ``chunk_bytes`` and ``block_shingles`` bound per-task memory and do not affect the result.

    A shingle has ``shingle_size`` words, and a shorter text is a single shingle. Null texts and texts without words
    are never linked. Rows with a null id are dropped. Duplicate rows count as exact copies; different texts with the
    same id are compared separately, but their components may merge. Other columns are ignored, and empty input
    produces an empty result.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    docs = docs.filter("doc_id IS NOT NULL").select(col("doc_id").cast("long"), "text")
    digests = materialize(
        docs.select("doc_id", text_digest(), octet_length("text").alias("bytes")),
        "digests",
    )
    n_chunks = (digests.agg(F.sum("bytes")).first()[0] or 0) // chunk_bytes + 1
    sets = materialize(
        build_ordered_sets(docs, n_chunks, shingle_size, ratio).withColumns(
            _prefix_group_columns()
        ),
        "shingle_sets",
    )

    linkable = sets.filter("group IS NOT NULL")
    members = lookup_join(
        linkable.select("node", "group", "size"),
        _assign_cells(linkable, ratio),
        ["group"],
        "node",
        "inner",
    )
    members = materialize(members.drop("salt"), "cell_members")
    forests = (
        assign_tiles(
            members, ["cell"], greatest("size", lit(_MIN_WEIGHT)), block_shingles
        )
        .join(
            linkable.select("node", "copies", "n_shared", "prefix", "shared").hint(
                "merge"
            ),
            "node",
        )
        .groupBy("cell", "tile")
        .applyInArrow(lambda tile: _join_tile(tile, ratio), FOREST_SCHEMA)
    )
    texts = sets.select("digest", "node", "copies", "size").join(
        merge_forests(forests), "node", "left"
    )
    return lookup_join(digests, texts, ["digest"], "doc_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, coalesce(component, node)) AS component_id",
        "if(size = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each ``cluster_similar_documents`` component, with all its columns.

    Duplicate rows are reduced to one. All rows with a null id are kept.
    """
    components = cluster_similar_documents(docs, shingle_size, threshold)
    duplicate_ids = components.filter("doc_id <> component_id").select("doc_id")
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    deduplicated = (
        rows.filter("doc_id IS NOT NULL")
        .join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
        .withColumn(
            "copy", row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
        )
        .filter("copy = 1")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _prefix_group_columns() -> dict[str, Column]:
    return {
        "group": when(F.size("prefix") > 0, xxhash64("size", "prefix")),
        "n_shared": expr("octet_length(shared) div 8"),
    }


def _assign_cells(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Assign each ``group`` to its cells, with the prefix positions it probes for candidates in each ``cell``.

    A posting list is keyed by shingle and size band. Bands are wide enough that linked sets fall in the same or
    adjacent bands. The smaller set of a pair is the probe side (``lead``): it needs a shorter prefix and is matched
    with the larger set in its own band. Lists with no probe entry or only one text produce no pairs and are dropped.
    """
    numer, denom = ratio.numerator, ratio.denominator
    groups = sets.groupBy("group", "size", "n_shared", "prefix").agg(
        count("*").alias("members")
    )
    band = floor(log("size") / (1e-6 - math.log(ratio))) - col("down")
    in_short_prefix = (col("n_shared") - col("position")) * (
        numer + denom
    ) >= 2 * numer * col("size")
    postings = (
        groups.select(
            "group",
            "size",
            "n_shared",
            "members",
            posexplode("prefix").alias("position", "shingle"),
        )
        .withColumn("down", explode(array(lit(0), lit(1))))
        .select(
            xxhash64("shingle", band).alias("list"),
            "group",
            "members",
            when(in_short_prefix & (col("down") == 0), col("position")).alias("lead"),
        )
    )
    aggregates = {
        "cell": (F.min, "group"),
        "texts": (F.sum, "members"),
        "leader": (F.min, "lead"),
    }
    lists = with_group_aggregates(postings, ["list"], "group", **aggregates).filter(
        "texts > 1 AND leader IS NOT NULL"
    )
    return lists.groupBy("group", "cell").agg(collect_list("lead").alias("leads"))


def _join_tile(tile: pa.Table, ratio: Fraction) -> pa.Table:
    tile = tile.sort_by([("size", "ascending"), ("group", "ascending")])
    size = tile["size"].to_numpy()
    side = tile["side"].to_numpy()
    bounds = find_run_bounds(size, tile["group"].to_numpy())
    group_ids = get_run_ids(bounds)
    forest = Forest(tile)
    intersections = None
    for group, is_candidate in _generate_candidate_pairs(
        tile.drop_columns("shared").take(bounds[:-1]), ratio
    ):
        intersections = intersections or _IntersectionCounter(
            tile["shared"].to_pylist()
        )
        candidates = np.flatnonzero(is_candidate[group_ids])
        for member in range(bounds[group], bounds[group + 1]):
            others = candidates[
                (candidates > member) & (side[candidates] == -side[member])
            ]
            if len(others):
                intersection = intersections.of(member)[others]
                union = size[member] + size[others] - intersection
                matches = others[
                    intersection * ratio.denominator >= union * ratio.numerator
                ]
                forest.add(np.full(len(matches), member), matches)
    return forest.table()


def _generate_candidate_pairs(
    groups: pa.Table, ratio: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each group that has candidates, with a mask of the groups (itself or later) that pass the filters.

    ``groups`` must be sorted by size. A pair is generated at the first shingle its prefixes share, and only in the
    cell that contains that shingle's posting list, so it is counted once across the whole join. The smaller set's
    remaining suffix bounds the size of the larger set. Sets of groups are stored as integer bitmasks.
    """
    sizes = groups["size"].to_pylist()
    prefixes = [prefix.tolist() for prefix in groups["prefix"].to_numpy()]
    postings = defaultdict(int)
    for group, prefix in enumerate(prefixes):
        bit = 1 << group
        for shingle in prefix:
            postings[shingle] |= bit
    numer, denom = ratio.numerator, ratio.denominator
    for group, (n_shared, probes) in enumerate(
        zip(groups["n_shared"].to_pylist(), groups["leads"].to_numpy())
    ):
        probes = set(probes.tolist())
        seen = (1 << group) - 1
        candidates = 0
        for position, shingle in enumerate(
            prefixes[group][: max(probes, default=-1) + 1]
        ):
            if position in probes:
                max_size = (n_shared - position) * (numer + denom) // numer - sizes[
                    group
                ]
                candidates |= (
                    postings[shingle]
                    & ~seen
                    & ((1 << bisect_right(sizes, max_size)) - 1)
                )
            seen |= postings[shingle]
        if candidates:
            packed = np.frombuffer(
                candidates.to_bytes(len(sizes) // 8 + 1, "little"), np.uint8
            )
            yield group, np.unpackbits(packed, bitorder="little")


class _IntersectionCounter:
    """Computes pairwise intersection sizes for the sets in a tile.

    Each set is stored as its symmetric difference from the majority set (the shingles found in most sets). Two sets
    differ exactly where their stored differences do, and these differences are small for near-duplicates.
    """

    def __init__(self, packed_sets: list[bytes]):
        self._sizes = np.array([len(packed) // 8 for packed in packed_sets])
        set_ids = np.repeat(np.arange(len(packed_sets)), self._sizes)
        hashes = np.frombuffer(b"".join(packed_sets), np.int64)
        _, shingles, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        majority = 2 * counts > len(packed_sets)
        in_majority = majority[shingles]
        is_missing = np.ones((len(packed_sets), majority.sum()), bool)
        is_missing[
            set_ids[in_majority], (np.cumsum(majority) - 1)[shingles[in_majority]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_majority], missing_rows])
        shingles = np.concatenate(
            [shingles[~in_majority], np.flatnonzero(majority)[missing_cols]]
        )

        self._lengths = np.bincount(set_ids, minlength=len(packed_sets))
        self._differences = np.split(
            shingles[np.argsort(set_ids, kind="stable")], np.cumsum(self._lengths)[:-1]
        )
        self._list_lengths = np.bincount(shingles, minlength=len(counts))
        self._list_ends = np.cumsum(self._list_lengths)
        self._lists = set_ids[np.argsort(shingles)]

    def of(self, set_id: int) -> np.ndarray:
        """Return the size of the given set's intersection with every set in the tile."""
        shingles = self._differences[set_id]
        lengths = self._list_lengths[shingles]
        entries = np.repeat(
            self._list_ends[shingles] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())
        shared_diffs = np.bincount(self._lists[entries], minlength=len(self._sizes))
        hamming_distances = self._lengths[set_id] + self._lengths - 2 * shared_diffs
        return (self._sizes[set_id] + self._sizes - hamming_distances) // 2
