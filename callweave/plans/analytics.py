"""Analyses built on the monthly flagship scores and the raw call graph.

These relate network position to reach, geography and migration.  The
flagship scores are computed once per call (one PageRank over all months)
and checkpointed, so each analysis below adds only joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.functions.text import previous_month
from callweave.operators import graph as gr
from callweave.operators import sketches
from callweave.plans import network_jobs as nj
from callweave.plans import reports
from callweave.sources import records as rec
from callweave.sources import tables as tab


# ------------------------------------------------------------ raw degree

def contact_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Distinct contacts per subscriber and month, calls in either direction.

    Built from the unordered pair counts, where each pair already occurs
    once, so a degree is a plain count: no distinct over a hot subscriber's
    rows is ever needed.
    """
    pairs = nj.unordered_pairs(spark, base).select("month", "lo", "hi")
    return gr.degree_from_pairs(pairs, ["month"]).select("month", "id", "degree")


def degree_distribution(spark: SparkSession, base: str) -> DataFrame:
    return (contact_degrees(spark, base).groupBy("month", "degree")
            .agg(F.count(F.lit(1)).alias("subscribers")))


def undirected_contacts(spark: SparkSession, base: str) -> DataFrame:
    """One row per unordered pair and month, oriented as its first call line."""
    calls = rec.parse_call_lines(tab.read_calls(spark, base), on_malformed="drop")
    edges = calls.select("month", "file_name", "line_no",
                         F.col("caller").alias("src"), F.col("callee").alias("dst"))
    return gr.undirected_edges(edges, ["file_name", "line_no"], ["month"])


# ------------------------------------------------- flagship score analyses

def pagerank_with_degree(spark: SparkSession, base: str,
                         district: str = nj.DEFAULT_DISTRICT) -> DataFrame:
    scores = reports.monthly_district_scores(spark, base, district)
    return (scores.join(contact_degrees(spark, base), ["month", "id"], "inner")
            .select("month", "id", "pagerank", "degree"))


def district_pagerank_summary(spark: SparkSession, base: str,
                              district: str = nj.DEFAULT_DISTRICT) -> DataFrame:
    """Scored subscribers per home district and month, with rank statistics."""
    scores = reports.monthly_district_scores(spark, base, district)
    homes = nj.home_locations(spark, base).select("month", "id", "district").distinct()
    return (scores.join(homes, ["month", "id"], "inner")
            .groupBy("month", "district")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.sum("pagerank").alias("rank_sum"),
                 F.avg("pagerank").alias("rank_mean"),
                 F.max("pagerank").alias("rank_max")))


def top_pagerank_subscribers(spark: SparkSession, base: str, k: int = 10,
                             district: str = nj.DEFAULT_DISTRICT) -> DataFrame:
    """The ``k`` highest ranks per month; ties go to the smaller id.

    ``row_number() <= k`` lets Spark insert a group limit on the map side,
    so each task ships at most ``k`` rows per month to the final ranking.
    """
    scores = reports.monthly_district_scores(spark, base, district)
    order = Window.partitionBy("month").orderBy(F.col("pagerank").desc(), F.col("id").asc())
    return (scores.withColumn("rank_pos", F.row_number().over(order))
            .where(F.col("rank_pos") <= k)
            .select("month", "rank_pos", "id", "pagerank"))


def monthly_pagerank_change(spark: SparkSession, base: str,
                            district: str = nj.DEFAULT_DISTRICT) -> DataFrame:
    scores = reports.monthly_district_scores(spark, base, district).select("month", "id", "pagerank")
    prev = scores.select(F.col("month").alias("prev_month"), "id",
                         F.col("pagerank").alias("prev_pagerank"))
    return (scores.withColumn("prev_month", previous_month("month"))
            .join(prev, ["prev_month", "id"], "inner")
            .select("month", "id", "prev_pagerank", "pagerank"))


def latest_labels(labels: DataFrame) -> DataFrame:
    """One status per (subscriber, month): the latest answer, if unanimous."""
    answered = labels.where(F.col("status").isNotNull())
    per_time = (answered.groupBy("subscriber", "month", "surveyed_at")
                .agg(F.min("status").alias("lo"), F.max("status").alias("hi")))
    latest = (per_time.groupBy("subscriber", "month")
              .agg(F.max(F.struct("surveyed_at", "lo", "hi")).alias("l")))
    return (latest.where(F.col("l.lo") == F.col("l.hi"))
            .select("subscriber", "month", F.col("l.lo").alias("status")))


def pagerank_by_migration_status(spark: SparkSession, base: str,
                                 district: str = nj.DEFAULT_DISTRICT) -> DataFrame:
    """Mean flagship rank in the month before a surveyed move, by status."""
    labels = latest_labels(tab.read_migration_labels(spark, base))
    scores = reports.monthly_district_scores(spark, base, district)
    prev = scores.select(F.col("month").alias("prev_month"),
                         F.col("id").alias("subscriber"), "pagerank")
    return (labels.withColumn("prev_month", previous_month("month"))
            .join(prev, ["prev_month", "subscriber"], "inner")
            .groupBy("month", "status")
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.avg("pagerank").alias("mean_prev_pagerank")))


# ------------------------------------------------------- geography

def district_call_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Distinct pairs and calls from each home district to each, per month."""
    counts = nj.monthly_pair_call_counts(spark, base)
    homes = nj.home_locations(spark, base).select("month", "id", "district").distinct()
    src_home = homes.select("month", F.col("id").alias("src"), F.col("district").alias("src_district"))
    dst_home = homes.select("month", F.col("id").alias("dst"), F.col("district").alias("dst_district"))
    return (counts.join(src_home, ["month", "src"], "inner")
            .join(dst_home, ["month", "dst"], "inner")
            .groupBy("month", "src_district", "dst_district")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("calls").alias("calls")))


def home_district_moves(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers with one home district in consecutive months that differ."""
    homes = nj.home_locations(spark, base).select("month", "id", "district").distinct()
    single = (homes.groupBy("month", "id")
              .agg(F.count(F.lit(1)).alias("n"), F.min("district").alias("district"))
              .where(F.col("n") == 1).drop("n"))
    before = single.select(F.col("month").alias("prev_month"), "id",
                           F.col("district").alias("from_district"))
    return (single.withColumn("prev_month", previous_month("month"))
            .join(before, ["prev_month", "id"], "inner")
            .where(F.col("from_district") != F.col("district"))
            .select("month", "id", "from_district", F.col("district").alias("to_district")))


# ------------------------------------------------------ approximate counts

def approx_contact_degree(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct contacts per subscriber and month (HLL sketches)."""
    return sketches.approx_degree(nj.valid_calls(spark, base))


def approx_district_reach(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct located callers and callees per home district and month."""
    return sketches.approx_reach(nj.valid_calls(spark, base), nj.home_locations(spark, base))
