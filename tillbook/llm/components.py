"""Connected components of an edge table, by contracting neighbours."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm import tables


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node that each of the nodes 0 to count - 1 reaches, within one task."""
    root = np.arange(count)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while True:
            further = root[root]
            if np.array_equal(further, root):
                break
            root = further
        open_edges = root[left] != root[right]
        left, right = left[open_edges], right[open_edges]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that every node reaches: ``node`` and ``root``, for edges ``a``, ``b``.

    Each round moves every node to its smallest neighbour and drops edges that became loops,
    which at least halves long chains. All steps are aggregations and joins on nodes; a node with very
    many edges is combined before the shuffle. Every round is written to the shared folder.
    """
    edges = tables.stage(edges.select("a", "b").where("a <> b").distinct(), "edges")
    moved = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = tables.stage(
            both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "step"
        )
        if moved is None:
            moved = step.withColumnRenamed("to", "root")
        else:
            moved = tables.stage(
                moved.join(step.withColumnRenamed("node", "root"), "root", "left").select(
                    "node", F.coalesce("to", "root").alias("root")
                ),
                "moved",
            )
        edges = tables.stage(
            edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct(),
            "edges",
        )
    if moved is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return moved
