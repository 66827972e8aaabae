"""Connected components of a graph given as a table of edges.

Random contraction: each round gives every vertex a fresh pseudo-random rank,
points it at the least-ranked vertex among itself and its neighbours, and
replaces edges by edges between those representatives. A constant share of the
vertices disappears each round whatever the order of the names, so a chain of
a thousand vertices needs about ten rounds, and a star needs one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadspeed.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the vertices of ``edges`` (columns ``a`` and ``b``, undirected) by component.

    Returns ``vertex`` and ``component``, the least vertex of its component.
    Self-loops and repeated edges are harmless; edges with a NULL end are
    ignored. A vertex that has no edge to another vertex is not returned.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a != b")
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), F.col(c)), F.col(c).alias("name"))
        least = edges.groupBy("a").agg(F.min(rank("b")).alias("near"))
        chosen = least.select(F.col("a").alias("vertex"), F.least("near", rank("a"))["name"].alias("root")).checkpoint()
        rounds.append(chosen)
        a = chosen.select(F.col("vertex").alias("a"), F.col("root").alias("root_a"))
        b = chosen.select(F.col("vertex").alias("b"), F.col("root").alias("root_b"))
        edges = edges.join(a, "a").join(b, "b").where("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct().checkpoint()
    if not rounds:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    # Later rounds relabel earlier roots; a root without a later round is final.
    final = rounds.pop()
    while rounds:
        after = final.select(F.col("vertex").alias("root"), F.col("root").alias("later"))
        final = rounds.pop().join(after, "root", "left").select("vertex", F.coalesce("later", "root").alias("root"))
    final = final.checkpoint()
    names = final.groupBy("root").agg(F.min("vertex").alias("component")).hint("rebalance")
    return final.join(names, "root").select("vertex", "component")
