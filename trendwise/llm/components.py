"""Connected components of a link graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwise.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links (a long, b long)`` to its smallest reachable node.

    Returns ``(node, component)`` with one row per node that has a link to
    another node; rows with a null end and links of a node with itself are
    ignored. Each pass first points every node's larger neighbours, then its
    smaller ones, to the smallest node it knows. Links stay in tables; only
    one answer per pass reaches the driver, whether it was the last. A popular node costs
    no single task: minima are combined before the shuffle and the joins are
    split by adaptive execution.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, "links")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points to one other node that points to none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up > 1 or (up = 1 and down = 1)").isEmpty()
