"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import staged, unstage


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Link every node's larger (or smaller) neighbours, and itself, to its smallest neighbour."""
    if upward:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = edges.join(lowest, "a")
    if upward:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", "m"))
    return out.where("a != b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node with an edge points to one root, and no root points further."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where(
        "out > 1 or (out = 1 and into = 1)").agg(F.count("*")).first()[0] == 0


def components(edges: DataFrame) -> DataFrame:
    """(a, b) longs -> (node, root): each node that has an edge, and the smallest node it reaches.

    Alternates between linking larger neighbours and linking smaller ones to
    the smallest, which takes a number of rounds about the logarithm of the
    longest path, and none if the edges lead straight to the roots.  Every
    round is written to the shared folder, so the plan stays short and a lost
    executor costs one round.  Self-links are ignored.
    """
    # Every edge points from its larger to its smaller node.
    now = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while not _settled(now):
        after = staged(_star(_star(now, True), False), "links")
        unstage(now)
        now = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
