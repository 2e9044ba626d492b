"""Running tables kept up to date month by month.

* Pair totals: calls per ordered pair over all months merged so far, with
  the number of months and the first and last month of contact.
* Current homes: the latest known home location(s) of every subscriber.

Each month is merged once; merging it again changes nothing (see
:mod:`callweave.sources.versioned`).  A merge writes the month's own rows; reading
the table folds them into one per pair, or into the latest homes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callweave.plans import network_jobs as nj
from callweave.session import scratch_dir
from callweave.sources.versioned import VersionedTable, as_of_month, months_in

PAIR_TOTALS = StructType([
    StructField("src", StringType()), StructField("dst", StringType()),
    StructField("calls", LongType()), StructField("months", LongType()),
    StructField("first_month", StringType()), StructField("last_month", StringType()),
])

CURRENT_HOMES = StructType([
    StructField("id", StringType()), StructField("district", StringType()),
    StructField("province", StringType()), StructField("month", StringType()),
])


def one_row_per_pair(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src", "dst").agg(
        F.sum("calls").alias("calls"), F.sum("months").alias("months"),
        F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month"))


def latest_homes(rows: DataFrame) -> DataFrame:
    """The homes of each subscriber's latest month."""
    latest = F.max("month").over(Window.partitionBy("id"))
    return rows.withColumn("latest", latest).where("month = latest").drop("latest")


def pair_totals(spark: SparkSession, root: str, **settings) -> VersionedTable:
    return VersionedTable(spark, root, PAIR_TOTALS, one_row_per_pair, **settings)


def current_homes(spark: SparkSession, root: str, **settings) -> VersionedTable:
    return VersionedTable(spark, root, CURRENT_HOMES, latest_homes, **settings)


def merge_pair_counts(table: VersionedTable, month_counts: DataFrame, month: str) -> bool:
    """Add one month's ``src, dst, calls`` to the pair totals."""
    return table.merge(month, month_counts.select(
        "src", "dst", "calls", F.lit(1).cast("long").alias("months"), F.lit(month).alias("first_month"),
        F.lit(month).alias("last_month")))


def merge_homes(table: VersionedTable, month_homes: DataFrame, month: str) -> bool:
    """A month's homes replace every older row of the subscribers it lists.

    Months may arrive out of order: a subscriber already known from a later
    month keeps those rows.
    """
    return table.merge(month, month_homes.select("id", "district", "province", F.lit(month).alias("month")))


def pair_counts_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge every month's pair counts in order into a running pair table."""
    table = pair_totals(spark, root or scratch_dir(spark, "pair-totals"))
    counts = nj.monthly_pair_call_counts(spark, base).checkpoint()
    for month in months_in(counts):
        merge_pair_counts(table, as_of_month(counts, month), month)
    return table.read()


def current_home_location(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge every month's homes in order; the latest month of an id wins."""
    table = current_homes(spark, root or scratch_dir(spark, "current-homes"))
    homes = nj.home_locations(spark, base).checkpoint()
    for month in months_in(homes):
        merge_homes(table, as_of_month(homes, month), month)
    return table.read()
