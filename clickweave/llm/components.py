"""Connected components of a graph given as links, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has columns ``a`` and ``b``. Each round points every node at the
    smallest node of its neighbourhood, first for larger and then for smaller
    neighbours, which halves distances; it ends when nothing moves. Rounds are
    written tables, so a lost executor costs one round at most. A hub's links stay
    separate rows, which adaptive joins can split.
    """
    edges = materialize(_canonical(links.select("a", "b")), "components")
    while True:
        # Large step: every neighbour above a node joins the smallest of the neighbourhood.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Small step: every node and its smaller neighbours join the smallest of them.
        down = _canonical(large)
        low = down.groupBy("b").agg(F.min("a").alias("low"))
        small = (down.join(low, "b").select(F.col("a"), F.col("low").alias("b"))
                 .unionByName(low.select(F.col("b").alias("a"), F.col("low").alias("b"))))
        after = materialize(_canonical(small), "components")
        if _same(edges, after):
            return after.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                after.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        edges = after


def _canonical(links: DataFrame) -> DataFrame:
    """Each link once, smaller node first, without loops."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _same(one: DataFrame, other: DataFrame) -> bool:
    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

    return digest(one) == digest(other)
