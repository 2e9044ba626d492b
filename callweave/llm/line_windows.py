"""Line dedup: passages of three lines that the corpus has had before.

Overlapping windows of three consecutive lines are hashed, and windows found more
than once in the corpus are looked up.  The first occurrence, by ``doc_id`` and then
by position, stays; the lines covered by a later one go, overlapping windows being
merged.  Lines are compared without white space at their ends, and blank lines are
skipped in windows: they go with the lines around them.

A window that a third of all documents share is folded before the shuffle when
occurrences are counted, and when they are looked up, both sides of the join have
a shuffle of their own, so that adaptive execution can split the frequent key.

Defined cases: texts with fewer than three lines that aren't blank have no window
and stay as they are, as do null texts; rows without ``doc_id`` count as earliest and
stay whole; a row repeated with its ``doc_id`` is treated like the first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LINES_PER_WINDOW = 3
WINDOW_HASHES = ["first_hash", "second_hash"]
ROW = ["doc_id", "version"]


def row_key(documents: DataFrame) -> DataFrame:
    """Documents as ``doc_id, version, text, document``; rows of one id differ in version.

    ``document`` has all columns but the text.
    """
    others = [F.col(c) for c in documents.columns if c != "text"]
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.xxhash64("text").alias("version"), "text",
                            F.struct(*others).alias("document"))


def line_windows(rows: DataFrame, width: int = LINES_PER_WINDOW) -> DataFrame:
    """``doc_id, version, start, stop`` and the hashes of every window of lines.

    ``start`` and ``stop`` are the positions of its first and last line in the text.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("at"), F.regexp_replace(line, r"^\s+|\s+$", "").alias("line")))
    lines = rows.select(*ROW, F.filter(lines, lambda x: x["line"] != "").alias("lines"))

    def window(i):
        part = F.slice("lines", i, width)
        text = F.transform(part, lambda x: x["line"])
        return F.struct(part[0]["at"].alias("start"), part[width - 1]["at"].alias("stop"),
                        F.xxhash64(text).alias("first_hash"),
                        F.xxhash64(F.lit(width), text).alias("second_hash"))

    return (lines.where(F.size("lines") >= width)
            .select(*ROW, F.explode(F.transform(
                F.sequence(F.lit(1), F.size("lines") - (width - 1)), window)).alias("w"))
            .select(*ROW, "w.*"))


def later_windows(windows: DataFrame) -> DataFrame:
    """``doc_id, version, start, stop`` of windows that have occurred before."""
    place = F.struct("doc_id", "version", "start")
    repeated = (windows.groupBy(*WINDOW_HASHES)
                .agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first < last").drop("last").hint("rebalance"))
    return (windows.join(repeated, WINDOW_HASHES)
            .where(place > F.col("first")).where("doc_id IS NOT NULL")
            .select(*ROW, "start", "stop"))


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Texts without the lines that any of their windows covers."""
    def cut(text, windows):
        if text is None or windows is None:
            return text
        covered = {i for w in windows for i in range(w["start"], w["stop"] + 1)}
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in covered)

    return pd.Series([cut(t, w) for t, w in zip(texts, removed)], dtype=object)


def drop_repeated_lines(documents: DataFrame, width: int = LINES_PER_WINDOW) -> DataFrame:
    """``doc_id, document, n_lines, n_removed, text``: every document without such lines."""
    rows = row_key(documents)
    removed = (later_windows(line_windows(rows, width)).groupBy(*ROW)
               .agg(F.collect_set(F.struct("start", "stop")).alias("removed")))
    n_lines = lambda text: F.when(F.coalesce(text, F.lit("")) == "", 0).otherwise(
        F.size(F.split(text, "\n"))).cast("long")
    cut = without_lines(F.when(F.col("removed").isNotNull(), F.col("text")), "removed")
    return (rows.join(removed, ROW, "left")
            .select("doc_id", "document", n_lines(F.col("text")).alias("n_lines"), "removed", "text",
                    cut.alias("cut"))
            .select("doc_id", "document", "n_lines",
                    F.when(F.col("removed").isNull(), 0).otherwise(
                        F.col("n_lines") - n_lines(F.col("cut"))).cast("long").alias("n_removed"),
                    F.when(F.col("removed").isNull(), F.col("text"))
                    .otherwise(F.col("cut")).alias("text")))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the three-line passages that an earlier one has."""
    found = drop_repeated_lines(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_removed", "text")
