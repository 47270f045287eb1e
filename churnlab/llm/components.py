"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return down.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Does every larger node have one edge, to a node that has no smaller neighbour?"""
    ends = edges.selectExpr("a AS node", "1 AS up", "0 AS down").unionByName(edges.selectExpr("b AS node", "0 AS up", "1 AS down"))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns a, b) with the smallest node it can reach.

    Alternates large-star and small-star until the edges are one star for each
    component. Every pass is a pair of aggregations and joins, checkpointed, so
    no task holds a component. A pass reads its edges several times, so they are
    written first: a costly query for them runs, and stands in a plan, only once.
    Returns (node, component); a node without edges has no row.
    """
    edges = edges.where("a <> b").select("a", "b").checkpoint()
    while True:
        edges = _small_star(_large_star(edges)).checkpoint()
        if _are_stars(edges):
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
