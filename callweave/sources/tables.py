"""Explicit schemas of the landed tables and a reader that never infers.

The inputs are delimited text files that an ingest step lands as rows
(one row per line, with the file name and 1-based line number).  Each table
lives as Parquet under a base folder as ``<base>/<name>.parquet``.  Readers
always pass the schema, so nothing is inferred and a drifted file fails fast.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)

CALL_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("month", StringType()),
    StructField("landed_at", TimestampType()),
])

HOME_LOCATIONS = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("month", StringType()),
])

DISTRICT_LINES = StructType([
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

MOBILITY_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

EDGE_EXPORTS = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

MIGRATION_LABELS = StructType([
    StructField("survey_id", LongType()),
    StructField("subscriber", StringType()),
    StructField("month", StringType()),
    StructField("status", StringType()),
    StructField("surveyed_at", TimestampType()),
])

SCHEMAS = {
    "call_lines": CALL_LINES,
    "home_locations": HOME_LOCATIONS,
    "district_lines": DISTRICT_LINES,
    "mobility_lines": MOBILITY_LINES,
    "edge_exports": EDGE_EXPORTS,
    "migration_labels": MIGRATION_LABELS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "call_lines")


def read_homes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "home_locations")


def read_districts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "district_lines")


def read_mobility(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "mobility_lines")


def read_edge_exports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "edge_exports")


def read_migration_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "migration_labels")
