"""Connected components of large graphs, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fretekit.sources.sinks import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has an edge: columns ``node``, ``root``.

    ``edges`` holds two columns of one orderable type, in either direction, repeats
    allowed.  Large-star and small-star steps alternate until every component is a star
    around its smallest node; the number of rounds grows with the logarithm of the graph.
    Each round is checkpointed, so a lost executor repeats one round at most.
    """
    shared_dir(edges.sparkSession)
    left, right = edges.columns
    edges = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where("u <> v").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        before = state
        edges = _small_star(_large_star(edges)).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("m"))
    return (around.join(least, "u").where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
