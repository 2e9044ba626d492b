"""Graph operators over edge tables: PageRank, neighbour averages, degrees.

An edge table is a DataFrame with ``src`` and ``dst`` (plus optional group
columns such as ``month`` or ``district``); every row is one directed edge,
so parallel rows are parallel edges.  Every operator takes ``group_cols`` and
treats each group as its own graph, so all months (or all districts) are
computed in one distributed run instead of one run per group.

PageRank
--------
The recurrence, per group, with p(u, v) = rows u→v / rows leaving u::

    d0(v)    = reset
    dk+1(v)  = (1 - reset) * sum of dk(u) * p(u, v) over u with dk(u) > tol
    rank(v)  = sum over k of dk(v)          (stop when no delta exceeds tol)

Ranks are never rescaled: a vertex without incoming edges keeps ``reset``
and mass reaching a vertex without outgoing edges is lost.

How it runs:

* Vertices are numbered by blocks, so that the rounds work on arrays instead of
  group columns and text (``blocks``).
* Parallel edges collapse into a transition table with one row per source,
  which lists its targets.  It is packed by block of sources and checkpointed
  once, so no round shuffles it again.  Sources with very many targets (bulk
  senders) have their edges in buckets by a hash of the target, and only their
  blocks are copied to the buckets.
* Each round, a block sums what it was sent.  Only its *frontier* (vertices
  whose delta exceeds ``tol``) passes anything along, summed per target before
  the shuffle, so a target called by millions is combined early.
* The number of blocks and partitions follows from the number of transition
  rows, so a small graph doesn't start hundreds of empty tasks per round.
* What the blocks send is a reliable checkpoint under the shared folder
  ``spark.checkpoint.dir``; lineage never grows and a lost executor only
  repeats one round.  The number of messages comes back with the same job as
  an observed metric; nothing else reaches the driver.
* Blocks carry their ranks, the sum of all rounds, from round to round.
"""

from __future__ import annotations

import math
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callweave.operators import blocks as bl
from callweave.session import ensure_checkpoint_dir

DEFAULT_TOL = 1e-4
DEFAULT_RESET = 0.15
# A source with more distinct targets than this is split over several tasks.
ROWS_PER_SOURCE_BUCKET = 200_000
# Most and fewest transition rows of one partition of the loop.
ROWS_PER_PARTITION = 4_000_000
ROWS_WORTH_A_TASK = 25_000
# Into how many parts a hot source's rows are dealt while they are told from the others.
SALTS = 64


@contextmanager
def _fixed_partitioning(spark: SparkSession, partitions: int | None = None):
    """Run the loop with adaptive execution off, then restore the settings.

    The loop fixes its own partitioning (frontier and transition rows share
    one hash partitioning), so runtime re-planning has nothing to improve and
    would only add planning work to each of the many small rounds.  Jobs that
    run at the same time should have a session of their own.
    """
    wanted = {"spark.sql.adaptive.enabled": "false"}
    if partitions:
        wanted["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@dataclass
class Transitions:
    """The transition rows of a PageRank run, laid out for the rounds."""

    vertices: DataFrame  # group..., id, vertex: every vertex with its number
    by_source: DataFrame  # vertex, out_n, targets (dst, n): the sources that aren't hot
    heavy: DataFrame | None  # vertex, block, bucket, dst, w: the edges of hot sources
    hot: DataFrame | None  # block, buckets: the blocks of hot sources, placed by block
    packed: DataFrame  # the edges of both, packed by block and bucket and placed so
    partitions: int

    @property
    def light(self) -> DataFrame:
        """``by_source`` with the group and the name of each source."""
        return self.vertices.withColumnRenamed("id", "src").join(self.by_source, "vertex")


def number_vertices(counted: DataFrame, group_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """``group..., id, vertex`` of all ends, and ``vertex, to, n``: ``counted`` by its ends' numbers.

    A source that is null passes nothing along, so its rows are left out.
    """
    ensure_checkpoint_dir(counted.sparkSession)
    g = group_cols
    vertices = (counted.select(*g, F.explode(F.array("src", "dst")).alias("id")).distinct()
                .withColumn("vertex", F.monotonically_increasing_id()).checkpoint())
    sources = vertices.select(*g, F.col("id").alias("src"), "vertex")
    ends = vertices.select(*[F.col(c).alias(f"to_{c}") for c in g], F.col("id").alias("to_id"),
                           F.col("vertex").alias("to"))
    same = F.col("dst").eqNullSafe(F.col("to_id"))
    for c in g:
        same = same & (F.col(c) == F.col(f"to_{c}"))
    return vertices, counted.join(sources, [*g, "src"]).join(ends, same).select("vertex", "to", "n")


def loop_partitions(spark: SparkSession, rows: int) -> int:
    """The session's number of partitions; fewer for few rows, but one per core, and more for very many."""
    useful = max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_WORTH_A_TASK))
    return max(min(int(spark.conf.get("spark.sql.shuffle.partitions")), useful),
               math.ceil(rows / ROWS_PER_PARTITION))


def count_parallel(edges: DataFrame, group_cols: list[str], *more: Column) -> tuple[DataFrame, int]:
    """``group..., src, dst, n`` and the aggregates ``more``, each edge once, and the number of these rows."""
    sizes = Observation("pagerank_transition_rows")
    counted = (edges.groupBy(*group_cols, "src", "dst").agg(F.count(F.lit(1)).alias("n"), *more)
               .observe(sizes, F.count(F.lit(1)).alias("rows")).checkpoint())
    return counted, sizes.get["rows"]


def prepare_transitions(edges: DataFrame, group_cols: list[str],
                        rows_per_bucket: int = ROWS_PER_SOURCE_BUCKET) -> Transitions:
    """Count parallel edges and lay their shares out for the rounds."""
    return lay_out(*count_parallel(edges, group_cols), group_cols, rows_per_bucket)


def lay_out(counted: DataFrame, rows: int, group_cols: list[str],
            rows_per_bucket: int = ROWS_PER_SOURCE_BUCKET) -> Transitions:
    """The shares of ``count_parallel``'s edges, placed for the rounds.

    Sources with more than ``rows_per_bucket`` targets are found first, and
    told from the others by a salted join, so that no task has all rows of one.
    """
    spark = counted.sparkSession
    g = list(group_cols)
    partitions = loop_partitions(spark, rows)
    with _fixed_partitioning(spark, partitions):  # Each partition of vertices is a block.
        vertices, numbered = number_vertices(counted, g)
    numbered = numbered.checkpoint()
    hot = (numbered.groupBy("vertex")
           .agg(F.sum("n").alias("out_n"), F.count(F.lit(1)).alias("targets"))
           .where(F.col("targets") > rows_per_bucket)
           .withColumn("buckets", F.ceil(F.col("targets") / rows_per_bucket).cast("int"))
           .drop("targets").checkpoint())
    rest, heavy = numbered, None
    if hot.isEmpty():
        hot = None
    else:
        salted = hot.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        marked = (numbered.withColumn("salt", F.pmod(F.xxhash64("to"), F.lit(SALTS)).cast("int"))
                  .join(salted, ["vertex", "salt"], "left").checkpoint())
        rest = marked.where("buckets IS NULL")
        # Bucket 0 of a block is for its other sources.
        heavy = marked.where("buckets IS NOT NULL").select(
            "vertex", bl.block_of("vertex").alias("block"),
            (F.pmod(F.xxhash64("to"), "buckets") + 1).cast("int").alias("bucket"),
            F.col("to").alias("dst"), (F.col("n") / F.col("out_n")).alias("w"))
    with _fixed_partitioning(spark, partitions):
        targets = F.collect_list(F.struct(F.col("to").alias("dst"), "n"))
        by_source = (rest.withColumn("block", bl.block_of("vertex")).repartition(partitions, "block")
                     .groupBy("block", "vertex").agg(F.sum("n").alias("out_n"), targets.alias("targets")))
        packed = (by_source.withColumn("bucket", F.lit(0)).groupBy("block", "bucket")
                  .applyInArrow(bl.pack_sources, bl.PACKED))
        place = ["block"]
        if heavy is not None:
            place = ["block", "bucket"]
            heavy = heavy.repartition(partitions, *place)
            packed = packed.union(heavy.groupBy(*place).applyInArrow(bl.pack_edges, bl.PACKED))
            hot = (hot.groupBy(bl.block_of("vertex").alias("block")).agg(F.max("buckets").alias("buckets"))
                   .repartition(partitions, "block").checkpoint())
        packed = packed.repartition(partitions, *place).sortWithinPartitions(*place).checkpoint()
    return Transitions(vertices, by_source.drop("block"), heavy, hot, packed, partitions)


def start_deltas(t: Transitions) -> DataFrame:
    """The own row of every block, before it was sent anything; placed as the edges are."""
    return (t.vertices.groupBy(bl.block_of("vertex").alias("block")).agg(F.count(F.lit(1)).alias("size"))
            .select("block", "size", F.lit(None).cast("binary").alias("places"),
                    F.lit(None).cast("binary").alias("amounts"))
            .repartition(t.partitions, "block").checkpoint())


def next_deltas(sent: DataFrame, t: Transitions, tol: float = DEFAULT_TOL,
                reset: float = DEFAULT_RESET) -> DataFrame:
    """One round: deltas above ``tol`` pass ``(1 - reset)`` of themselves along."""
    place = ["block"]
    if t.hot is not None:
        # The blocks of hot sources are copied to the buckets of their edges.
        place = ["block", "bucket"]
        sent = sent.join(t.hot, "block", "left").withColumn(
            "bucket", F.explode(F.sequence(F.lit(0), F.coalesce("buckets", F.lit(0)))))

    def pass_on(key: tuple, sent: pa.Table, edges: pa.Table) -> pa.Table:
        return bl.pass_on(key, sent, edges, float(tol), float(reset))

    return (sent.groupBy(*place).cogroup(t.packed.groupBy(*place)).applyInArrow(pass_on, bl.SENT)
            .repartition(t.partitions, "block"))


def pagerank(edges: DataFrame, group_cols: list[str] | None = None,
             tol: float = DEFAULT_TOL, reset: float = DEFAULT_RESET,
             max_rounds: int = 1000,
             rows_per_bucket: int = ROWS_PER_SOURCE_BUCKET) -> DataFrame:
    """Unscaled PageRank per group: ``group..., id, pagerank``.

    Raises ``RuntimeError`` if ``max_rounds`` rounds do not converge (the
    total delta shrinks by at least ``1 - reset`` per round, so a billion
    vertices need under 200 rounds at the defaults).
    """
    ensure_checkpoint_dir(edges.sparkSession)
    g = list(group_cols or [])
    return sum_rounds(prepare_transitions(edges, g, rows_per_bucket), g, tol, reset, max_rounds)


def sum_rounds(t: Transitions, group_cols: list[str], tol: float = DEFAULT_TOL,
               reset: float = DEFAULT_RESET, max_rounds: int = 1000) -> DataFrame:
    """Run the rounds of ``pagerank`` until no delta exceeds ``tol``."""
    # Reliable checkpoints (spark.checkpoint.dir) keep the partitioning by block, so a
    # round shuffles only what the blocks send.
    with _fixed_partitioning(t.vertices.sparkSession, t.partitions):
        sent = start_deltas(t)
        for rounds in range(max_rounds + 1):
            obs = Observation(f"pagerank_round_{rounds}")
            sent = (next_deltas(sent, t, tol, reset)
                    .observe(obs, F.count("places").alias("messages")).checkpoint())
            if not obs.get["messages"]:
                break
        else:
            raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    ranks = sent.select("block", "amounts").mapInArrow(bl.unpack_ranks, "vertex long, pagerank double")
    return t.vertices.join(ranks, "vertex").select(*group_cols, "id", "pagerank").checkpoint()


def mean_incoming_calls(edges: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Mean ``calls`` over each vertex's incoming rows, with the row count."""
    g = list(group_cols or [])
    return (edges.groupBy(*g, F.col("dst").alias("id"))
            .agg(F.avg(F.col("calls").cast("double")).alias("mean_incoming_calls"),
                 F.count(F.lit(1)).alias("incoming_rows")))


def rank_scores(edges: DataFrame, group_cols: list[str] | None = None,
                tol: float = DEFAULT_TOL, reset: float = DEFAULT_RESET) -> DataFrame:
    """``group..., id, pagerank, mean_incoming_calls`` for every vertex."""
    g = list(group_cols or [])
    ensure_checkpoint_dir(edges.sparkSession)
    # Ranks and means both read the counted edges; the rows of the network are never stored.
    counted, rows = count_parallel(edges, g, F.sum(F.col("calls").cast("double")).alias("calls"),
                                   F.count("calls").alias("known"))
    ranks = sum_rounds(lay_out(counted, rows, g), g, tol, reset)
    means = (counted.groupBy(*g, F.col("dst").alias("id"))
             .agg(F.try_divide(F.sum("calls"), F.sum("known")).alias("mean_incoming_calls")))
    return ranks.join(means, g + ["id"], "left").select(*g, "id", "pagerank",
                                                        "mean_incoming_calls")


def mean_neighbor_pagerank(edges: DataFrame, ranks: DataFrame,
                           group_cols: list[str] | None = None) -> DataFrame:
    """Mean rank of the sources of each vertex's incoming rows (rows weigh)."""
    g = list(group_cols or [])
    # With a shuffle of its own on either side, the join can split a hot source.
    src_rank = ranks.select(*g, F.col("id").alias("src"), "pagerank").hint("rebalance")
    return (edges.select(*g, "src", "dst").join(src_rank, g + ["src"], "inner")
            .groupBy(*g, F.col("dst").alias("id"))
            .agg(F.avg("pagerank").alias("mean_neighbor_pagerank")))


def degree_from_pairs(pairs: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Distinct neighbours per id from a table of *distinct* unordered pairs.

    ``pairs`` holds ``group..., lo, hi`` with each unordered pair once; each
    pair adds one neighbour to each end, a self pair one to its only end.
    """
    g = list(group_cols or [])
    ends = F.when(F.col("lo") == F.col("hi"), F.array("lo")).otherwise(F.array("lo", "hi"))
    return (pairs.select(*g, F.explode(ends).alias("id"))
            .groupBy(*g, "id").agg(F.count(F.lit(1)).alias("degree")))


def degree(edges: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Distinct neighbours per id, links in either direction, from any edge rows."""
    g = list(group_cols or [])
    pairs = edges.select(*g, F.least("src", "dst").alias("lo"),
                         F.greatest("src", "dst").alias("hi")).distinct()
    return degree_from_pairs(pairs, g)


def undirected_edges(edges: DataFrame, order_cols: list[str],
                     group_cols: list[str] | None = None) -> DataFrame:
    """One row per unordered pair, in the orientation of its first row.

    "First" follows ``order_cols``.  This is a min-aggregation, not a window:
    partial aggregation folds a pair repeated millions of times on the map
    side, so no single task receives all its rows.  Tasks sort these rows, so
    they hold the two ids once, and a small number for the orientation.
    """
    g = list(group_cols or [])
    no_src, no_dst, forward, backward = range(4)
    way = (F.when(F.col("src").isNull(), no_src).when(F.col("dst").isNull(), no_dst)
           .when(F.col("src") <= F.col("dst"), forward).otherwise(backward))
    first = F.min(F.struct(*order_cols, "_way"))
    found = F.col("_first._way")
    return (edges.select(*g, *order_cols, F.least("src", "dst").alias("_lo"), F.greatest("src", "dst").alias("_hi"),
                         way.alias("_way"))
            .groupBy(*g, "_lo", "_hi").agg(first.alias("_first"))
            .select(*g, F.when(found == backward, F.col("_hi")).when(found != no_src, F.col("_lo")).alias("src"),
                    F.when(found == backward, F.col("_lo")).when(found != no_dst, F.col("_hi")).alias("dst")))
