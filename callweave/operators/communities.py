"""Groups of vertices that are linked to each other more than their links would have it by chance.

The quality of a grouping is its modularity: over all groups, the share of the link weight that
is inside, less the square of the group's share of all link ends.  Starting from a given grouping,
vertices move to the group of a neighbour if that raises the quality, all at once but only half of
them in a round, picked anew by a hash: two neighbours that want to trade places would otherwise do
so for ever.  When few vertices have anything to gain, groups that have come apart are split, which
never lowers the quality, and the moves go on until they settle with every group in one piece.

Sums of whole weights, hashes of ids and their order decide everything, so a rerun gives the same
groups.

Vertices are numbered in the order of their ids.  Links stay where their first end is, so a round
shuffles one message of a few numbers per link.  When groups are split, only vertices whose name has
changed tell their neighbours.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from callweave.operators.graph import _fixed_partitioning, loop_partitions
from callweave.session import stored

# Moves stop when no graph has a larger share of vertices that would gain by one.
RESTLESS = 0.02
MOST_RESTLESS = 0.05
MAX_ROUNDS = 200
# In rounds joined to their own result, so often are rows written to files.
ROUNDS_PER_FILE = 5
# Above every vertex's number: the groups of the first grouping are numbered from here.
FIRST_GROUP = 1 << 62


@dataclass
class Graph:
    """Vertices and links by number, both placed by ``vertex``."""

    people: DataFrame  # vertex, id, strength, graph, everything (the strength of the whole graph)
    links: DataFrame  # vertex, other, weight: from both ends
    partitions: int


def kept(rows: DataFrame, number: int) -> DataFrame:
    """The rows of a round, written to shared storage.

    A checkpoint leaves them in place, but keeps Spark's guess of their size, which each round squares.
    Files have a known size, so every few rounds go there.
    """
    return stored(rows, "communities") if number % ROUNDS_PER_FILE == ROUNDS_PER_FILE - 1 else rows.checkpoint()


def numbered(rows: DataFrame, order: list[str], name: str, first: int = 0) -> DataFrame:
    """``rows`` with a whole number ``name`` that grows with ``order``."""
    return stored(rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id() + first), "communities")


def choices(groups: DataFrame, graph: Graph, number: int) -> DataFrame:
    """``vertex, graph, community, gains``: the groups after a round, and who would gain by a move."""
    picked = F.pmod(F.xxhash64("id", F.lit(number)), F.lit(2)) == 0
    own = graph.people.join(groups.select("vertex", "community"), "vertex")
    # Spark sees the size of the stored totals, and leaves vertices in place if they are few.
    totals = stored(own.groupBy("community").agg(F.sum("strength").alias("total")), "communities")
    sent = own.select("vertex", "community").join(totals, "community")
    near = (sent.join(graph.links, "vertex").select(F.col("other").alias("vertex"), "community", "total", "weight")
            .union(sent.select("vertex", "community", "total", F.lit(0).cast("long")))
            .repartition(graph.partitions, "vertex")
            .groupBy("vertex", "community").agg(F.sum("weight").alias("inside"), F.max("total").alias("total")))
    own = own.select("vertex", "graph", "strength", "everything", picked.alias("picked"),
                     F.col("community").alias("current"))
    stays = F.col("community") == F.col("current")
    others = F.col("total") - F.when(stays, F.col("strength")).otherwise(0)
    value = F.round(F.col("inside") - F.col("strength") * others / F.col("everything"), 9)
    moves = F.col("picked") & ~F.col("choice.stays")
    return (near.join(own, "vertex").groupBy("vertex", "graph", "picked", "current")
            .agg(F.max(F.struct(value.alias("value"), stays.alias("stays"), "community")).alias("choice"))
            .select("vertex", "graph", F.when(moves, F.col("choice.community")).otherwise(F.col("current"))
                    .alias("community"), (~F.col("choice.stays")).alias("gains")))


def restless(chosen: DataFrame) -> float:
    """The largest share of vertices of one graph that would gain by a move."""
    shares = chosen.groupBy("graph").agg(F.avg(F.col("gains").cast("int")).alias("share"))
    return shares.agg(F.max("share")).first()[0] or 0.0


def in_one_piece(groups: DataFrame, graph: Graph) -> DataFrame:
    """Groups split where no links of their own hold them together, named by their smallest vertex."""
    groups = stored(groups.select("vertex", "community"), "communities")
    own = groups.withColumnRenamed("community", "own")
    inner = (groups.join(graph.links, "vertex")
             .select(F.col("other").alias("vertex"), F.col("vertex").alias("other"), "community")
             .repartition(graph.partitions, "vertex").join(own, "vertex").where("community = own")
             .select("vertex", "other").sortWithinPartitions("vertex").checkpoint())
    named = groups.select("vertex", F.col("vertex").alias("community"), F.lit(True).alias("fell")).checkpoint()
    for number in itertools.count():
        changes = Observation()
        lowest = (named.where("fell").join(inner, "vertex").where("community < other")
                  .groupBy(F.col("other").alias("vertex")).agg(F.min("community").alias("lowest")))
        named = kept(named.select("vertex", "community").join(lowest, "vertex", "left")
                     .select("vertex", F.least("community", "lowest").alias("community"),
                             F.coalesce(F.col("lowest") < F.col("community"), F.lit(False)).alias("fell"))
                     .observe(changes, F.count_if("fell").alias("fell")), number)
        if not changes.get["fell"]:
            return stored(named, "communities")


def prepare(links: DataFrame, start: DataFrame, key: list[str]) -> tuple[DataFrame, Graph, DataFrame]:
    """``key..., id, vertex``, the graph by number, and the first groups ``vertex, community``."""
    spark = links.sparkSession
    people = numbered(links.groupBy(*key, "id").agg(F.sum("weight").alias("strength")), [*key, "id"], "vertex")
    names = numbered(start.select(*key, "community").distinct(), [*key, "community"], "number", FIRST_GROUP)
    graphs = people.groupBy(*key).agg(F.min("vertex").alias("graph"), F.sum("strength").alias("everything"))
    end = lambda name, number: people.select(*key, F.col("id").alias(name), F.col("vertex").alias(number))
    # Each link is numbered once and then turned round.
    sizes = Observation()
    once = stored(links.where("id <= other").join(end("id", "vertex").hint("rebalance"), [*key, "id"])
                  .join(end("other", "to").hint("rebalance"), [*key, "other"]).select("vertex", "to", "weight")
                  .observe(sizes, F.count(F.lit(1)).alias("rows")), "communities")
    partitions = loop_partitions(spark, 2 * sizes.get["rows"])
    both = once.union(once.where("vertex <> to").select("to", "vertex", "weight")).withColumnRenamed("to", "other")
    first = people.join(start.join(names, [*key, "community"]), [*key, "id"], "left")
    with _fixed_partitioning(spark, partitions):
        place = lambda rows: rows.repartition(partitions, "vertex").sortWithinPartitions("vertex").checkpoint()
        whole = people.join(graphs, key) if key else people.crossJoin(graphs)
        graph = Graph(place(whole.select("vertex", "id", "strength", "graph", "everything")), place(both), partitions)
        return people, graph, place(first.select("vertex", F.coalesce("number", "vertex").alias("community")))


def communities(links: DataFrame, start: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``group..., id, community`` of every linked vertex; a community is named by its smallest id.

    ``links`` has ``group..., id, other, weight`` from both ends, ``start`` the first grouping as
    ``group..., id, community``; vertices that it leaves out start alone.
    """
    key = list(group_cols or [])
    people, graph, groups = prepare(links, start, key)
    whole = False
    with _fixed_partitioning(links.sparkSession, graph.partitions):
        for number in range(MAX_ROUNDS):
            chosen = kept(choices(groups, graph, number), number)
            share = restless(chosen)
            if whole and share <= MOST_RESTLESS:
                break
            whole = share <= RESTLESS
            groups = in_one_piece(groups, graph) if whole else chosen
        else:
            raise RuntimeError(f"communities haven't settled after {MAX_ROUNDS} rounds")
    names = people.select(F.col("vertex").alias("smallest"), F.col("id").alias("community"))
    return stored(people.join(groups.select("vertex", F.col("community").alias("smallest")), "vertex")
                  .join(names, "smallest").select(*key, "id", "community"), "communities")


def modularity(groups: DataFrame, links: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``group..., quality`` of a grouping ``group..., id, community``; ``links`` are from both ends."""
    key = list(group_cols or [])
    of = lambda end: groups.select(*key, F.col("id").alias(end), F.col("community").alias(f"{end}_group"))
    once = (links.where("id <= other").join(of("id").hint("rebalance"), [*key, "id"])
            .join(of("other").hint("rebalance"), [*key, "other"]))
    ends = F.when(F.col("id") == F.col("other"), F.array("id_group")).otherwise(F.array("id_group", "other_group"))
    inside = F.when(F.col("id_group") == F.col("other_group"), F.col("weight")).otherwise(0)
    sums = (once.select(*key, "weight", inside.alias("inside"), F.explode(ends).alias("community"))
            .groupBy(*key, "community").agg(F.sum("weight").alias("ends"), F.sum("inside").alias("inside")))
    everything = sums.groupBy(*key).agg(F.sum("ends").alias("everything"))
    share = lambda column: F.col(column) / F.col("everything")
    return (sums.join(everything, key).groupBy(*key)
            .agg(F.sum(share("inside") - share("ends") * share("ends")).alias("quality")))
