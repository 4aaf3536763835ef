"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it is connected to.

    Alternates the two star operations: each node first ties its larger neighbours, then its
    smaller ones, to the smallest node it sees. Links only ever point to smaller nodes, so the
    graph shrinks to one star per component in a number of steps that grows with the logarithm of
    the longest chain. Minima are combined before each shuffle; every step is checkpointed, so a
    lost executor repeats one step at most.

    Returns ``node, component`` for nodes with at least one link to another node.
    """
    stars = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = _digest(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(least, "a")
        small = (tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        stars = small.checkpoint()
        after = _digest(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first()
    return tuple(row)


def union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[k] and b[k] for every k; ``parent`` leads each item to its set's smallest."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)


def roots(parent: np.ndarray, items: np.ndarray) -> np.ndarray:
    found = parent[items]
    while True:
        above = parent[found]
        if np.array_equal(above, found):
            parent[items] = found
            return found
        found = above
