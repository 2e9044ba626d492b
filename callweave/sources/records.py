"""Parsing of landed call, home-location, district and edge-export lines.

Each parser takes the landed rows (``file_name``, ``line_no``, ``line`` ...)
and returns typed records.  Malformed lines are handled in one of three ways,
chosen by ``on_malformed``:

* ``"fail"`` (the default): the job stops with an error that quotes the line;
* ``"drop"``: such lines are left out (use the matching ``rejected_*``
  function to keep them in a quarantine table).

The checks are plain column expressions, so the parse, the check and the
downstream aggregation run in a single generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callweave.functions.text import (any_field_after_first_contains, field,
                                      first_fields, join_fields, rtrim_whitespace,
                                      split_fields, strip_cr, strip_parentheses)

CALL_MIN_FIELDS = 4
LOCATION_MIN_FIELDS = 4
DISTRICT_MIN_FIELDS = 2


def guard(df: DataFrame, ok: Column, what: str, on_malformed: str) -> DataFrame:
    """Keep rows where ``ok`` holds; fail on the others unless asked to drop."""
    if on_malformed == "drop":
        return df.where(ok)
    if on_malformed != "fail":
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    message = F.concat(F.lit(f"malformed {what} line: "), F.col("line"))
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


# ---------------------------------------------------------------- call lines

def call_line_fields(lines: DataFrame) -> DataFrame:
    """Every call line split at '|' into ``fields`` (quotes mean nothing)."""
    return lines.select("file_name", "line_no",
                        split_fields(strip_cr("line"), "|").alias("fields"))


def comma_call_records(lines: DataFrame) -> DataFrame:
    """Call lines rewritten with ',' between the fields; nothing is escaped."""
    return lines.select("file_name", "line_no",
                        join_fields(split_fields(strip_cr("line"), "|"), ",").alias("line"))


def lines_with_field(lines: DataFrame, index: int) -> DataFrame:
    """Call lines that have a field at ``index`` (an empty field counts)."""
    n = F.size(split_fields(strip_cr("line"), "|"))
    return lines.where(n > index).select("file_name", "line_no", "line")


def lines_without_token(lines: DataFrame, text: str) -> DataFrame:
    """Call lines in which no field after the first contains ``text``."""
    fields = split_fields(strip_cr("line"), "|")
    return (lines.where(~any_field_after_first_contains(fields, text))
            .select("file_name", "line_no", "line"))


def _with_call_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", split_fields(strip_cr("line"), "|"))


def parse_call_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Call records: caller, callee, call date and time, as exact text.

    A line needs at least four '|' fields; extra fields are ignored.
    """
    df = _with_call_fields(lines)
    df = guard(df, F.size("_f") >= CALL_MIN_FIELDS, "call", on_malformed)
    return df.select(
        "file_name", "line_no", "month",
        field("_f", 0).alias("caller"),
        field("_f", 1).alias("callee"),
        field("_f", 2).alias("call_date"),
        field("_f", 3).alias("call_time"),
        F.size("_f").alias("n_fields"),
    )


def has_call_fields() -> Column:
    """Whether ``line`` has enough fields to be a call, found without splitting it."""
    line = F.col("line")
    return F.length(first_fields(line, CALL_MIN_FIELDS - 1, "|")) < F.length(line)


def calls(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Just ``month, src, dst`` of every valid call line (pruned for counting).

    The line is cut at its first delimiters only: every count of calls starts here.
    """
    parties = first_fields("line", 2, "|")
    return guard(lines, has_call_fields(), "call", on_malformed).select(
        "month", first_fields(parties, 1, "|").alias("src"), F.substring_index(parties, "|", -1).alias("dst"))


def rejected_call_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: call lines with fewer than four fields, unchanged."""
    n = F.size(split_fields(strip_cr("line"), "|"))
    return lines.where(~has_call_fields()).select("file_name", "line_no", "month", "line", n.alias("n_fields"))


# ---------------------------------------------------------- home locations

def parse_home_locations(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Distinct (month, id, district, province) from comma-delimited home lines."""
    df = lines.withColumn("_f", split_fields(strip_cr("line"), ","))
    df = guard(df, F.size("_f") >= LOCATION_MIN_FIELDS, "location", on_malformed)
    return df.select(
        "month",
        field("_f", 0).alias("id"),
        field("_f", 2).alias("district"),
        field("_f", 3).alias("province"),
    ).distinct()


def rejected_location_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: home-location lines with fewer than four fields, unchanged."""
    n = F.size(split_fields(strip_cr("line"), ","))
    return (lines.withColumn("n_fields", n).where(F.col("n_fields") < LOCATION_MIN_FIELDS)
            .select("file_name", "line_no", "month", "line", "n_fields"))


# ------------------------------------------------------------ district list

def district_list(lines: DataFrame) -> DataFrame:
    """Distinct district names (field 1), skipping every line containing 'ID'."""
    fields = split_fields(strip_cr("line"), ",")
    return (lines.where(~F.contains(F.col("line"), F.lit("ID")))
            .withColumn("_f", fields)
            .where(F.size("_f") >= DISTRICT_MIN_FIELDS)
            .select(field("_f", 1).alias("district"))
            .distinct())


# ------------------------------------------------------------- edge exports

def export_name(file_name: str | Column) -> Column:
    """The export a part file belongs to: its path without '/part-...'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(c, "/part-[^/]*\\z", "")


def export_month(file_name: str | Column) -> Column:
    """The YYMM folder right after 'exports/'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, "exports/([0-9]{4})/", 1)


def parse_edge_exports(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Tuple-text edge lists '(src,dst)' read back as id pairs, ids kept whole."""
    df = lines.withColumn("_f", split_fields(strip_parentheses("line"), ","))
    df = guard(df, F.size("_f") == 2, "edge", on_malformed)
    return df.select(
        export_name("file_name").alias("export"),
        export_month("file_name").alias("month"),
        "file_name", "line_no",
        rtrim_whitespace(field("_f", 0)).alias("src"),
        rtrim_whitespace(field("_f", 1)).alias("dst"),
    )
