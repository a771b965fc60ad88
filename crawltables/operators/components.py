"""Connected components of an edge table, in rounds that grow with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

__all__ = ["components"]


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node in its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least_neighbours")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link every node, and its neighbours below, to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (two columns of one type) is connected with.

    Alternates the two star operations until every component is a star around its smallest
    node, which is when a round changes nothing.  Each round is written as a table, so that the
    disk of its shuffles is free for the next one, and a hub's smallest neighbour is written before
    it is joined, so that Spark can split the hub's rows.  Returns ``node`` and ``component``;
    edges with a null end are ignored, and so is a node linked only to itself.
    """
    stars = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = stored(stars.distinct(), "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = state
        stars = stored(_hang_smaller(_hang_larger(stars)), "links")
