"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node that the edges (``a``, ``b``) connect it with.

    Rounds of two steps: every node hands its larger neighbours, then its smaller ones, to the
    smallest neighbour, until only stars are left. Edges stay distributed and never grow in number;
    each round is checkpointed. Nodes without an edge to another node are absent.
    """
    checkpoint_root(edges.sparkSession)

    def linked(pairs: DataFrame) -> DataFrame:
        """Distinct edges as (larger, smaller)."""
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def checksum(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = linked(edges).checkpoint()
    before, now = None, checksum(pairs)
    while now != before:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        pairs = linked(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        joined = pairs.join(least, "a")
        pairs = linked(joined.select("b", "m").toDF("a", "b").union(least.toDF("a", "b"))).checkpoint()
        before, now = now, checksum(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(pairs.select("b", "b").distinct())


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges (``a``, ``b``) and the smallest node that each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, lower = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(lower, a, low)
        np.minimum.at(lower, b, low)
        lower = lower[lower]
        if (lower == root).all():
            return nodes, nodes[root]
        root = lower
