"""Data-quality reports on the landed call and location files.

They explain where rows go missing or multiply before ranking: late and
re-delivered call lines, parties the network drops for lack of a home,
subscribers with several homes, and district names outside the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.text import yymmdd_date
from callweave.plans import network_jobs as nj
from callweave.sources import records as rec
from callweave.sources import tables as tab


def file_date(file_name: str = "file_name"):
    """The day a call file covers, from its name 'cdr-YYMMDD-NNN'."""
    return yymmdd_date(F.regexp_extract(F.col(file_name), "cdr-([0-9]{6})-", 1))


def late_call_lines(spark: SparkSession, base: str) -> DataFrame:
    """Call lines that landed in the file of a later day than the call."""
    calls = rec.parse_call_lines(tab.read_calls(spark, base), on_malformed="drop")
    dated = calls.select("file_name", "line_no", "month",
                         yymmdd_date("call_date").alias("call_date"),
                         file_date().alias("file_date"))
    return (dated.where(F.col("call_date") < F.col("file_date"))
            .select("file_name", "line_no", "call_date", "file_date",
                    F.datediff("file_date", "call_date").alias("days_late"),
                    (F.date_format("call_date", "yyMM") != F.col("month")).alias("crosses_month")))


def repeated_call_lines(spark: SparkSession, base: str) -> DataFrame:
    """Exact line texts that occur more than once within one file."""
    return (tab.read_calls(spark, base)
            .groupBy("file_name", "line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
            .where(F.col("copies") > 1))


def unlocated_parties(spark: SparkSession, base: str) -> DataFrame:
    """Callers and callees with no home that month, with their call counts."""
    calls = nj.valid_calls(spark, base)
    roles = F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("made"), F.lit(0).alias("recv")),
                    F.struct(F.col("dst").alias("id"), F.lit(0).alias("made"), F.lit(1).alias("recv")))
    per_id = (calls.select("month", F.explode(roles).alias("r"))
              .groupBy("month", F.col("r.id").alias("id"))
              .agg(F.sum("r.made").cast("bigint").alias("calls_made"),
                   F.sum("r.recv").cast("bigint").alias("calls_received")))
    located = nj.home_locations(spark, base).select("month", "id")
    return per_id.join(located, ["month", "id"], "left_anti")


def multi_home_subscribers(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers with two or more distinct homes in a month."""
    return (nj.home_locations(spark, base)
            .groupBy("month", "id")
            .agg(F.count(F.lit(1)).alias("locations"),
                 F.array_sort(F.collect_set("district")).alias("districts"))
            .where(F.col("locations") >= 2))


def unknown_location_districts(spark: SparkSession, base: str) -> DataFrame:
    """District names in the home files that the district list lacks."""
    listed = rec.district_list(tab.read_districts(spark, base))
    return (nj.home_locations(spark, base)
            .join(listed, "district", "left_anti")
            .groupBy("month", "district")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("subscribers")))
