"""The monthly study from raw text files to written text reports.

Reads folders of call and home-location lines, one folder per month, and writes per
month the scores, the mean incoming calls and the edge list of the network touching a
district.  Lines that are too short are set aside beside the reports.  A rerun
replaces all that an earlier run wrote for the months it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.text import split_fields, strip_cr
from callweave.operators import geography as geo
from callweave.operators import network as net
from callweave.plans import network_jobs as nj
from callweave.plans import reports
from callweave.sources import records as rec
from callweave.sources import sinks
from callweave.sources import text_files as txt

# The month is the last four digits of the folder that a file is in.
MONTH_FOLDER = "([0-9]{4})/[^/]*$"


def write_text_study(spark: SparkSession, call_files: list[str], home_files: list[str], out_root: str,
                     district: str = nj.DEFAULT_DISTRICT, month_pattern: str = MONTH_FOLDER) -> None:
    """Rank every month of the files and write its reports under ``out_root``.

    ``scores``, ``mean_incoming_calls`` and ``edge_list`` hold tuple text by month,
    ``short_call_lines`` and ``short_home_lines`` the lines with fewer than four fields.
    """
    root = out_root.rstrip("/")
    calls = txt.with_month_from_path(txt.read_lines(spark, *call_files), month_pattern)
    homes = txt.with_month_from_path(txt.read_lines(spark, *home_files), month_pattern)
    months = [r.month for r in calls.select("month").union(homes.select("month")).distinct().collect()]
    for lines, delimiter, least, name in (
            (calls, "|", rec.CALL_MIN_FIELDS, "short_call_lines"),
            (homes, ",", rec.LOCATION_MIN_FIELDS, "short_home_lines")):
        short = lines.where(F.size(split_fields(strip_cr("line"), delimiter)) < least)
        sinks.replace_months(short.select("month", "line"), f"{root}/{name}", months)
    pairs = net.unordered_pair_counts(rec.calls(calls, on_malformed="drop"))
    edges = net.forward_located_edges(pairs, rec.parse_home_locations(homes, on_malformed="drop"))
    edges = geo.touching_district(edges, district).checkpoint()
    scores = reports.rank_edges(edges, ["month"]).checkpoint()
    for name, lines in reports.report_lines(edges, scores).items():
        sinks.replace_months(lines, f"{root}/{name}", months)


def read_text_study(spark: SparkSession, out_root: str) -> DataFrame:
    """``month, id, pagerank, mean_incoming_calls, edge_rows`` read from the written text."""
    root = out_root.rstrip("/")

    def tuples(name: str, first: str, second: str) -> DataFrame:
        lines = txt.with_month_from_path(txt.read_lines(spark, f"{root}/{name}"), MONTH_FOLDER)
        part = lambda group: F.regexp_extract("line", r"(?s)^\((.*),([^,]*)\)$", group)
        return lines.select("month", part(1).alias(first), part(2).alias(second))

    scores = tuples("scores", "id", "pagerank")
    means = tuples("mean_incoming_calls", "id", "mean_incoming_calls")
    edges = (tuples("edge_list", "id", "dst").groupBy("month", "id")
             .agg(F.count(F.lit(1)).alias("edge_rows")))
    return (scores.join(means, ["month", "id"], "left").join(edges, ["month", "id"], "left")
            .select("month", "id", F.col("pagerank").cast("double"),
                    F.col("mean_incoming_calls").cast("double"),
                    F.coalesce("edge_rows", F.lit(0)).alias("edge_rows")))
