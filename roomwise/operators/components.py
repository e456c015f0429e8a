"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.sources.snapshot import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (a, b), both bigint.

    In turns, each node hands its larger neighbours, then its smaller ones, to the smallest
    node that it knows, until every edge leads straight to the smallest of its component.
    Tables are written between rounds, which are about as many as the logarithm of the
    longest path. No task needs all neighbours of a node at once.
    """

    def towards_least(pairs: DataFrame, larger: bool) -> DataFrame:
        """pairs (a, b) of a node and its neighbour."""
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        moved = pairs.join(least, "a")
        if larger:
            return moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).filter("a != b")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = materialize(edges.select("a", "b").filter("a != b").distinct(), "edges")
    before, after = None, state(now)
    while before != after and after[0]:
        both = now.union(now.select("b", "a"))
        large = towards_least(both, True).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = materialize(towards_least(down.filter("a != b"), False).distinct(), "edges")
        before, after = after, state(now)
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
