"""Ingest jobs: landed lines to typed records, plus their quarantine tables.

Thin by design: each job reads one landed table with its explicit schema and
applies the matching parser, so these are the entry points a pipeline calls
to get clean records (and the rejects it must keep).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callweave.sources import records as rec
from callweave.sources import sinks
from callweave.sources import tables as tab

DEFAULT_FIELD_INDEX = 4          # the duration field, 0-based
DEFAULT_TOKEN = "L99000230"      # the care line's number


def parse_call_lines(spark: SparkSession, base: str) -> DataFrame:
    return rec.parse_call_lines(tab.read_calls(spark, base), on_malformed="drop")


def rejected_call_lines(spark: SparkSession, base: str) -> DataFrame:
    return rec.rejected_call_lines(tab.read_calls(spark, base))


def parse_home_locations(spark: SparkSession, base: str) -> DataFrame:
    return rec.parse_home_locations(tab.read_homes(spark, base), on_malformed="drop")


def rejected_location_lines(spark: SparkSession, base: str) -> DataFrame:
    return rec.rejected_location_lines(tab.read_homes(spark, base))


def district_list(spark: SparkSession, base: str) -> DataFrame:
    return rec.district_list(tab.read_districts(spark, base))


def parse_edge_exports(spark: SparkSession, base: str) -> DataFrame:
    return rec.parse_edge_exports(tab.read_edge_exports(spark, base), on_malformed="drop")


def call_line_fields(spark: SparkSession, base: str) -> DataFrame:
    return rec.call_line_fields(tab.read_calls(spark, base))


def comma_call_records(spark: SparkSession, base: str) -> DataFrame:
    return rec.comma_call_records(tab.read_calls(spark, base))


def lines_with_field(spark: SparkSession, base: str,
                     index: int = DEFAULT_FIELD_INDEX) -> DataFrame:
    return rec.lines_with_field(tab.read_calls(spark, base), index)


def lines_without_token(spark: SparkSession, base: str,
                        text: str = DEFAULT_TOKEN) -> DataFrame:
    return rec.lines_without_token(tab.read_calls(spark, base), text)


def ingest_calls(spark: SparkSession, base: str, records_path: str,
                 quarantine_path: str) -> None:
    """Write valid call records and the quarantine of short lines, by month."""
    lines = tab.read_calls(spark, base)
    sinks.write_table(rec.parse_call_lines(lines, on_malformed="drop"), records_path, ["month"])
    sinks.write_table(rec.rejected_call_lines(lines), quarantine_path, ["month"])


def ingest_homes(spark: SparkSession, base: str, records_path: str,
                 quarantine_path: str) -> None:
    """Write distinct monthly homes and the quarantine of short lines."""
    lines = tab.read_homes(spark, base)
    sinks.write_table(rec.parse_home_locations(lines, on_malformed="drop"), records_path, ["month"])
    sinks.write_table(rec.rejected_location_lines(lines), quarantine_path, ["month"])
