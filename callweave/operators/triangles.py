"""Closed triangles and local clustering of every vertex of an undirected graph.

Every link points from the end with fewer links to the one with more.  A triangle then has
one vertex that points at both others, so it is found once, from there.  A vertex of a graph
with m links points at no more than sqrt(2m) others, because each of those has at least as
many links as it has itself.  That bounds the list of a hub with millions of contacts, which
hardly points at anyone.

The pairs that a vertex points at are made from blocks of its list, which are dealt over the
tasks, and joined with the links: a pair that is linked closes a triangle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def numbered_vertices(pairs: DataFrame, group_cols: list[str]) -> DataFrame:
    """``group..., id, contacts, vertex``: every id of ``pairs`` with a number of its own."""
    linked = F.when(F.col("lo") == F.col("hi"), F.array(F.struct(F.col("lo").alias("id"), F.lit(0).alias("n"))))
    ends = linked.otherwise(F.array(*[F.struct(F.col(end).alias("id"), F.lit(1).alias("n"))
                                      for end in ("lo", "hi")]))
    return (pairs.select(*group_cols, F.explode(ends).alias("end")).groupBy(*group_cols, "end.id")
            .agg(F.sum("end.n").alias("contacts"))
            .withColumn("vertex", F.monotonically_increasing_id()).checkpoint())


def pointed_links(pairs: DataFrame, vertices: DataFrame, group_cols: list[str]) -> DataFrame:
    """``source, target``: every link once, from the end with fewer links to the other."""
    links = pairs.where("lo <> hi").select(*group_cols, "lo", "hi")
    for end in ("lo", "hi"):
        # With a shuffle of its own on either side, the join can split a hub.
        ends = vertices.select(*group_cols, F.col("id").alias(end),
                               F.struct("contacts", "vertex").alias(f"{end}_place")).hint("rebalance")
        links = links.join(ends, [*group_cols, end])
    return links.select(F.least("lo_place", "hi_place")["vertex"].alias("source"),
                        F.greatest("lo_place", "hi_place")["vertex"].alias("target")).checkpoint()


def open_pairs(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """``source, a, b`` with a < b: every pair of vertices that a vertex points at."""
    lists = (links.groupBy("source").agg(F.sort_array(F.collect_list("target")).alias("targets"))
             .where(F.size("targets") > 1))
    starts = F.sequence(F.lit(1), F.size("targets"), F.lit(block))
    blocks = (lists.select("source", "targets", F.explode(starts).alias("i"))
              .select("source", "targets", "i", F.explode(F.filter(starts, lambda j: j >= F.col("i"))).alias("j"))
              .select("source", "i", "j", F.slice("targets", F.col("i"), block).alias("left"),
                      F.slice("targets", F.col("j"), block).alias("right"))
              .repartition("source", "i", "j"))
    return (blocks.select("source", "right", F.explode("left").alias("a"))
            .select("source", "a", F.explode("right").alias("b")).where("a < b"))


def clustering(pairs: DataFrame, group_cols: list[str] | None = None, block: int = BLOCK) -> DataFrame:
    """``group..., id, contacts, triangles, clustering`` of every id in ``pairs``.

    ``pairs`` has each unordered pair ``lo, hi`` once per group; a pair of an id with itself is
    no contact.  ``clustering`` is the share of pairs of contacts that are linked to each other,
    null with fewer than two contacts.
    """
    g = list(group_cols or [])
    vertices = numbered_vertices(pairs, g)
    links = pointed_links(pairs, vertices, g)
    linked = links.select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b"))
    found = (open_pairs(links, block).join(linked, ["a", "b"])
             .select(F.explode(F.array("source", "a", "b")).alias("vertex"))
             .groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles")))
    possible = F.col("contacts") * (F.col("contacts") - 1) / 2
    return (vertices.join(found, "vertex", "left")
            .select(*g, "id", "contacts", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles"))
            .withColumn("clustering", F.when(F.col("contacts") > 1, F.col("triangles") / possible)))
