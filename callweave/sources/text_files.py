"""Readers for raw call-network text files, for data not yet landed as tables.

Each reader takes paths (folders or globs) and returns rows with the file
they came from (``_metadata.file_path``), so one distributed scan covers all
months, products or exports instead of one job per file.  Lines are read as
text and split by the functions in :mod:`callweave.functions.text`; the CSV
reader is never used because it honours quotes, turns empty fields into
nulls and pads short rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.text import field, rtrim_whitespace, split_fields
from callweave.sources import records as rec


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """``file_name, line`` for every line of the given text files, a carriage return included."""
    return (spark.read.text(list(paths), lineSep="\n")
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def with_month_from_path(lines: DataFrame, pattern: str) -> DataFrame:
    """Add ``month`` taken from the file path by the first group of ``pattern``."""
    return lines.withColumn("month", F.regexp_extract("file_name", pattern, 1))


def read_call_files(spark: SparkSession, paths: list[str],
                    month_pattern: str = "([0-9]{4})[^/]*$",
                    on_malformed: str = "fail") -> DataFrame:
    """``month, src, dst`` of pipe-delimited call files; month from the name."""
    lines = with_month_from_path(read_lines(spark, *paths), month_pattern)
    return rec.calls(lines, on_malformed=on_malformed)


def read_location_files(spark: SparkSession, paths: list[str],
                        month_pattern: str = "([0-9]{4})[^/]*$",
                        on_malformed: str = "fail") -> DataFrame:
    """Distinct ``month, id, district, province`` of comma-delimited home files."""
    lines = with_month_from_path(read_lines(spark, *paths), month_pattern)
    return rec.parse_home_locations(lines, on_malformed=on_malformed)


def read_edge_list(spark: SparkSession, path: str, sep: str = "\t",
                   on_malformed: str = "fail") -> DataFrame:
    """Two-field edge lists as ``src, dst, seq``; trailing white space removed.

    ``seq`` orders the rows as they were read (file, block, position), for
    operators that keep the first row of a pair.
    """
    lines = (spark.read.text(path)
             .select(F.col("value").alias("line"),
                     F.struct(F.col("_metadata.file_path").alias("file"),
                              F.col("_metadata.file_block_start").alias("block"),
                              F.monotonically_increasing_id().alias("pos")).alias("seq"))
             .withColumn("_f", split_fields("line", sep)))
    lines = rec.guard(lines, F.size("_f") == 2, "edge list", on_malformed)
    return lines.select(rtrim_whitespace(field("_f", 0)).alias("src"),
                        rtrim_whitespace(field("_f", 1)).alias("dst"), "seq")


def consolidate_part_files(spark: SparkSession, root: str, months: list[str],
                           products: list[str]) -> DataFrame:
    """Lines of ``<root>/<month>-Mobility-<product>/part-*`` in one scan.

    One glob covers every month and product; a pair without output is skipped.
    """
    glob = f"{root.rstrip('/')}/{{{','.join(months)}}}-Mobility-{{{','.join(products)}}}/part-*"
    pattern = "/([0-9]{4})-Mobility-([A-Za-z]+)/[^/]*$"
    return (read_lines(spark, glob)
            .select(F.regexp_extract("file_name", pattern, 1).alias("month"),
                    F.regexp_extract("file_name", pattern, 2).alias("product"),
                    "file_name", "line"))
