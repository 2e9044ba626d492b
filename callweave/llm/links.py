"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = links.union(links.select("root", "node"))
    lowest = (both.groupBy("node").agg(F.min("root").alias("low"))
              .select("node", F.least("node", "low").alias("low")).hint("rebalance"))
    return (both.join(lowest, "node").where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root")))


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    lowest = links.groupBy("node").agg(F.min("root").alias("low"))
    return (links.join(lowest, "node").where("root > low")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(lowest.select("node", "low")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is its component's smallest.

    ``links`` has the columns ``node`` and ``root``, in either order of size.  Each round is
    checkpointed, and ends the work when it has changed no link.
    """
    links = links.where("node <> root").select(F.greatest("node", "root").alias("node"),
                                               F.least("node", "root").alias("root")).checkpoint()
    if links.isEmpty():
        return links
    before = None
    while True:
        seen = Observation()
        links = (small_star(large_star(links)).observe(
            seen, F.count(F.lit(1)).alias("links"),
            F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("digest")).checkpoint())
        now = seen.get
        if now == before:
            return links
        before = now
