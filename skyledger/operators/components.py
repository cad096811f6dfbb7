"""Connected components of a temporal graph."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyledger.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(
    edges: DataFrame, steps_per_block: int = 24, blocks_per_merge: int = 256
) -> DataFrame:
    """Label every ``node`` that has an edge with the minimum node id of its ``component``.

    ``edges`` has columns ``src``, ``dst`` and ``step``: ``src`` is at that time step, ``dst`` is at the same or the
    next one, and node ids increase with the step. Each block of steps is labelled independently. A node on the
    boundary of two blocks gets two labels, which form an edge in a much smaller graph of the same structure, with
    blocks as its steps. The number of iterations is therefore logarithmic in the time span regardless of path
    length, and a task never holds more than one block's edges or one merge's boundary edges.
    """
    labels, block_size = None, steps_per_block
    while True:
        roots = checkpoint(
            edges.withColumn("step", expr(f"step div {block_size}"))
            .groupBy("step")
            .applyInPandas(_label_block, "step BIGINT, node BIGINT, root BIGINT")
            .groupBy("node")
            .agg(
                F.min("step").alias("step"),
                F.min("root").alias("src"),
                F.max("root").alias("dst"),
            )
        )
        labels = (
            roots.selectExpr("node", "src AS component")
            if labels is None
            else _relabel(labels, roots)
        )
        edges = roots.where("src <> dst").select("step", "src", "dst")
        block_size = blocks_per_merge
        if edges.isEmpty():
            return labels


def _relabel(labels: DataFrame, roots: DataFrame) -> DataFrame:
    mapping = roots.selectExpr("node AS component", "src AS merged")
    return labels.join(mapping, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def _label_block(edges: pd.DataFrame) -> pd.DataFrame:
    """Run vectorized union-find: link each edge's larger root to its smaller root, compress paths, and repeat."""
    nodes, endpoints = np.unique(
        edges[["src", "dst"]].to_numpy().ravel(), return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while True:
        min_roots = parent[endpoints].min(axis=1)
        max_roots = parent[endpoints].max(axis=1)
        if (min_roots == max_roots).all():
            return pd.DataFrame(
                {"step": edges["step"].iloc[0], "node": nodes, "root": nodes[parent]}
            )
        np.minimum.at(parent, max_roots, min_roots)
        while (parent != parent[parent]).any():
            parent = parent[parent]
