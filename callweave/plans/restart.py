"""Restartable monthly reports.

The monthly flagship reports are written month-partitioned under an output
root, and a ledger ``<root>/_complete`` records each month once its
outputs are committed.  A run:

1. reads the ledger and skips months already complete, unless they are asked
   for by name;
2. ranks the remaining months, ``months_per_run`` of them together;
3. replaces their scores, mean incoming calls and edge lists in full, so a
   month that was interrupted while writing is never appended to, and one
   that has no rows left is cleared;
4. records the months in the ledger only after their outputs are committed.

A stop at any point therefore costs at most the months being processed,
and a rerun finishes them.  A month that is run again counts as open from
the start of that run to its end.  The ledger has a row per month and run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from callweave.operators import geography as geo
from callweave.operators import network as net
from callweave.plans import network_jobs as nj
from callweave.plans import reports
from callweave.session import scratch_dir
from callweave.sources import records as rec
from callweave.sources import sinks
from callweave.sources import tables as tab
from callweave.sources.versioned import months_in

MONTHS_PER_RUN = 6
LEDGER = "month string, number long, complete boolean"
SCORE_TABLE = StructType([
    StructField("id", StringType()), StructField("pagerank", DoubleType()),
    StructField("mean_incoming_calls", DoubleType()), StructField("month", StringType()),
])


def ledger_rows(spark: SparkSession, out_root: str) -> list:
    ledger = tab.read_if_written(spark, f"{out_root.rstrip('/')}/_complete", LEDGER)
    return sorted(ledger.collect(), key=lambda row: row.number)


def completed_months(spark: SparkSession, out_root: str) -> set[str]:
    """Months whose last entry in the ledger says that they are complete."""
    last = {row.month: row.complete for row in ledger_rows(spark, out_root)}
    return {month for month, complete in last.items() if complete}


def record(spark: SparkSession, out_root: str, months: list[str], complete: bool) -> None:
    number = max((row.number for row in ledger_rows(spark, out_root)), default=0) + 1
    (spark.createDataFrame([(month, number, complete) for month in months], LEDGER).coalesce(1)
     .write.mode("append").parquet(f"{out_root.rstrip('/')}/_complete"))


def run_monthly_reports(spark: SparkSession, base: str, out_root: str,
                        district: str = nj.DEFAULT_DISTRICT,
                        months_per_run: int = MONTHS_PER_RUN, on_malformed: str = "fail",
                        after_chunk: Callable[[list[str]], None] | None = None,
                        months: list[str] | None = None, lines: DataFrame | None = None) -> None:
    """Bring every month of the call table to a complete, written report.

    ``months`` are run whether or not they are complete, and no others.  ``lines`` are the call
    lines to report on, by default all.
    """
    root = out_root.rstrip("/")
    lines = tab.read_calls(spark, base) if lines is None else lines
    done = completed_months(spark, root)
    pending = sorted(months) if months else [m for m in months_in(lines) if m not in done]
    if done & set(pending):
        record(spark, root, sorted(done & set(pending)), complete=False)
    forward_all = net.forward_located_edges(
        net.unordered_pair_counts(rec.calls(lines, on_malformed)),
        nj.home_locations(spark, base, on_malformed))
    for i in range(0, len(pending), months_per_run):
        chunk = pending[i:i + months_per_run]
        forward = (geo.touching_district(forward_all.where(F.col("month").isin(chunk)), district)
                   .checkpoint())
        scores = reports.rank_edges(forward, ["month"]).checkpoint()
        sinks.replace_months(scores.select("month", *reports.SCORE_COLUMNS), f"{root}/score_table",
                             chunk, "parquet")
        for name, text in reports.report_lines(forward, scores).items():
            sinks.replace_months(text, f"{root}/{name}", chunk)
        record(spark, root, chunk, complete=True)
        if after_chunk:
            after_chunk(chunk)


def read_monthly_scores(spark: SparkSession, out_root: str) -> DataFrame:
    """Scores of the complete months, read back from the written table."""
    root = out_root.rstrip("/")
    done = list(completed_months(spark, root))
    # The explicit schema keeps the month partition as text ('0604', not 604).
    scores = spark.read.schema(SCORE_TABLE).parquet(f"{root}/score_table")
    return (scores.where(F.col("month").isin(done))
            .select("month", *reports.SCORE_COLUMNS))


def monthly_reports_restart(spark: SparkSession, base: str,
                            out_root: str | None = None) -> DataFrame:
    """Run (or resume) the monthly reports and return the written scores."""
    root = out_root or scratch_dir(spark, "monthly-reports")
    run_monthly_reports(spark, base, root, on_malformed="drop")
    return read_monthly_scores(spark, root)


def landed_in_time(lines: DataFrame) -> DataFrame:
    """Call lines that had landed at the midnight that ends the last day of their month."""
    first_day = F.to_date(F.concat(F.lit("20"), "month", F.lit("01")), "yyyyMMdd")
    return lines.where(F.col("landed_at") < F.add_months(first_day, 1).cast("timestamp"))


def late_month_rerun(spark: SparkSession, base: str, month: str = nj.DEFAULT_MONTH,
                     district: str = nj.DEFAULT_DISTRICT, out_root: str | None = None) -> DataFrame:
    """Report every month at its end, then ``month`` again with the lines that came late.

    Returns the scores as the outputs hold them afterwards.  Lines that are too short are set
    aside in ``short_lines``.
    """
    root = out_root or scratch_dir(spark, "late-month")
    nj.quarantine(spark, base, f"{root}/short_lines")
    run_monthly_reports(spark, base, root, district, on_malformed="drop",
                        lines=landed_in_time(tab.read_calls(spark, base)))
    run_monthly_reports(spark, base, root, district, on_malformed="drop", months=[month])
    return read_monthly_scores(spark, root)
