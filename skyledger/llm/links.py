"""Connected components for similarity joins, without materializing a row per link.

A similarity join assigns rows to *cells* so that every candidate pair shares one. A large cell is split into
blocks, and each pair of blocks is a *tile* that fits in one task. Each tile outputs its per-row link counts and a
spanning forest of its links. The forests of all tiles are then merged into connected components.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    signum,
)

from skyledger.llm.frames import lookup_join, materialize, with_group_aggregates

FOREST_SCHEMA = "node BIGINT, root BIGINT, links BIGINT"


def assign_tiles(
    members: DataFrame, cell_keys: Sequence[str], weight: Column, block_weight: int
) -> DataFrame:
    """Replicate each ``node`` of a cell to its tiles, adding ``tile`` and ``side`` columns.

    The integer ``weight`` of the nodes in a block sums to roughly ``block_weight``.
    Any two nodes of a cell have sides that sum to 0 in exactly one tile, which is where they should be compared.
    """
    n_blocks = ceil(col("cell_weight") / block_weight)
    block = col("block")
    other_block = col("other")
    return (
        with_group_aggregates(members, cell_keys, "node", cell_weight=(F.sum, weight))
        .withColumn("block", pmod(F.hash("node"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .select(
            *members.columns,
            (
                shiftleft(least(block, other_block), 32) + greatest(block, other_block)
            ).alias("tile"),
            signum(block - other_block).cast("int").alias("side"),
        )
    )


class Forest:
    """Union-find over one tile's links, with memory linear in its nodes. Each node represents ``copies`` rows."""

    def __init__(self, tile: pa.Table):
        nodes = tile["node"].to_numpy()
        self._nodes, self._place = np.unique(nodes, return_inverse=True)
        self._copies = tile["copies"].to_numpy()
        self._parent = np.arange(len(self._nodes))
        self._links = np.zeros(len(self._nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the tile's rows ``left[i]`` and ``right[i]``. Each link must be added only once."""
        endpoints = self._place[left], self._place[right]
        np.add.at(self._links, endpoints[0], self._copies[right])
        np.add.at(self._links, endpoints[1], self._copies[left])
        while len(endpoints[0]):
            root_a = self._parent[endpoints[0]]
            root_b = self._parent[endpoints[1]]
            endpoints = (
                np.maximum(root_a, root_b)[root_a != root_b],
                np.minimum(root_a, root_b)[root_a != root_b],
            )
            np.minimum.at(self._parent, *endpoints)
            while ((grandparent := self._parent[self._parent]) != self._parent).any():
                self._parent = grandparent

    def table(self) -> pa.Table:
        """Return each linked node with its root (the minimum node reachable in this tile) and its linked row count."""
        is_linked = self._links > 0
        roots = self._nodes[self._parent[is_linked]]
        return pa.table(
            {
                "node": self._nodes[is_linked],
                "root": roots,
                "links": self._links[is_linked],
            }
        )


def merge_forests(forests: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``links`` summed over all tiles and its ``component``'s minimum node."""
    forests = materialize(forests, "forests")
    links = forests.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(forests.select("node", "root")).hint("merge")
    return links.join(roots, "node", "left").select(
        "node", "links", coalesce("root", "node").alias("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, root)``, map each ``node`` to its component's minimum as ``root``, omitting the roots.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which shorten paths geometrically.
    """
    edges = edges.filter("node <> root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_roots = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(
        edges.withColumnRenamed("root", "via"), min_roots.hint("merge"), ["via"], "node"
    )
    return joined.select("node", coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    edges = with_group_aggregates(edges, ["node"], "root", least=(F.min, "root"))
    return edges.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, outgoing)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("outgoing").alias("roots"), count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").count() == 0
