"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.frames import stored

#: Rounds never add links; with few of them, opening files takes longer than writing them.
LINKS_PER_FILE = 1_000_000


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node is linked either with larger nodes only or with a single one, which is smaller."""
    around = _both_ways(edges).groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
    return around.where("least < a AND least < most").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component is the smallest node reachable.

    Alternates large-star and small-star steps: each node hands its neighbours the smallest node it
    knows, until every component is a star around its smallest node.  Every step is a window over the
    links of a node; the links of one round are stored before the next.  Links from a node to itself and
    links with a null end join nothing.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    least = F.min("b").over(Window.partitionBy("a"))
    files = max(links.sparkSession.sparkContext.defaultParallelism, edges.count() // LINKS_PER_FILE)
    while not _are_stars(edges):
        large = _both_ways(edges).withColumn("m", F.least("a", least)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.repartition("a").distinct().withColumn("m", least)
        edges = stored(small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
                       .coalesce(files), "links")
    named = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b"))
    return named.groupBy("node").agg(F.min("component").alias("component"))
