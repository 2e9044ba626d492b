"""Licence scan: entire texts looked up among the digests of known licences.

Texts are brought to a canonical form before they are digested: lower case, every
run of punctuation and white space one space, copyright lines and titles dropped,
equivalent spellings made one.  Entire texts get their spellings after their lines are
joined, so it doesn't matter how they are wrapped.  What is looked up is a document's
entire text and, because notices are pasted into pages, each of its lines as a text of
its own.

Defined cases: a null text is an empty one and carries no licence, as does a text
that is empty in canonical form; rows that repeat a ``doc_id`` pool their
licences; a row without ``doc_id`` has those of its own text; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.licence_texts import KNOWN_LICENCES
from callweave.session import stored

# Spellings that licence guidelines treat as the same word, in canonical form.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial",
    "organisation": "organization",
    "authorised": "authorized", "favour": "favor", "honour": "honor", "https": "http",
    "copyright holder": "copyright owner", "per cent": "percent",
}
# A year, a sign or a holder follows; wrapped sentences go on with the other words.
COPYRIGHT_LINE = (
    r"^\W*(?:©|(?i:\(c\)\s*(?:copyright\b|\d{4}))|(?i:copyright)\s*(?:(?i:\(c\))|[©\d\[<{]|"
    r"(?!(?i:and|or|holders?|owners?|notices?|licen[sc]es?|laws?|treaty|statement|interest|"
    r"permission|disclaimer|rights?|protection|status|in|on|to|for|of|by|is|the)\b)\p{Lu})).*$")
# Lines that stand above or below a licence in many of its copies, in canonical form.
TITLE_LINE = (
    r"^(?:all rights reserved|(?:the )?(?:mit|isc|(?:new |modified |simplified |revised )?bsd|"
    r"bsd [023] clause(?: (?:new or revised|simplified))?|[023] clause bsd|"
    r"(?:bsd )?zero clause bsd|bsd zero clause) license(?: (?:mit|isc|0bsd|bsd [23] clause))?)$")
# The organisation that a licence forbids to name; names of over 100 characters stay as they are.
NAMED_HOLDER = r"neither the name of .{1,100}? nor the names of (?:its|any) contributors"


def spelled(words: Column) -> Column:
    """Canonical words with equivalent spellings made one."""
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def canonical(line: Column) -> Column:
    """Canonical form of one line; empty for a copyright line or a title."""
    words = spelled(F.trim(F.regexp_replace(
        F.lower(F.regexp_replace(line, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}]+", " ")))
    return F.regexp_replace(words, TITLE_LINE, "")


def canonical_lines(text: str) -> Column:
    """Canonical forms of the lines of a text column, without empty ones."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    return F.filter(F.transform(lines, canonical), lambda line: line != "")


def canonical_text(lines: Column) -> Column:
    """Canonical form of an entire text, from that of its lines."""
    return F.regexp_replace(spelled(F.array_join(lines, " ")), NAMED_HOLDER,
                            "neither the name of copyright owner nor the names of its contributors")


def licence_digests(licences: DataFrame) -> DataFrame:
    """``digest, licence`` of a table of known ``licence`` names and ``text``."""
    return (licences.select("licence", canonical_text(canonical_lines("text")).alias("text"))
            .where("text != ''")
            .groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("licence").alias("licence")))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences and notices that come with the library: ``licence, text``."""
    return spark.createDataFrame(KNOWN_LICENCES, "licence string, text string")


def scan_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """``doc_id, text_licence, line_licences`` for every document.

    ``text_licence`` names the licence that is the document's entire text, or is
    null; ``line_licences`` lists, in order of name, the notices found as lines.
    """
    key = [F.col("doc_id").cast("long").alias("doc_id"),
           F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("nameless")]
    lines = documents.select(*key, canonical_lines("text").alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"),
                     F.sha2(canonical_text(F.col("lines")), 256).alias("digest"))
    each = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"),
                                                      F.sha2(line, 256).alias("digest")))
    # Spark knows the size of files, and sends a short list to the lines instead of shuffling them.
    digests = stored(licence_digests(licences), "licence-digests")
    found = (lines.select("doc_id", "nameless", F.explode(F.concat(F.array(whole), each)).alias("unit"))
             .select("doc_id", "nameless", "unit.*").join(digests, "digest")
             .groupBy(F.col("doc_id").alias("found_id"), F.col("nameless").alias("found_nameless"))
             .agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"),
                  F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence"))))
                  .alias("line_licences")))
    same = (F.col("doc_id").eqNullSafe(F.col("found_id"))
            & F.col("nameless").eqNullSafe(F.col("found_nameless")))
    return (documents.select(*key).join(found, same, "left")
            .select("doc_id", "text_licence",
                    F.coalesce("line_licences", F.array().cast("array<string>"))
                    .alias("line_licences")))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licence that each document is, and the licence notices that it carries."""
    return scan_licences(spark.read.parquet(f"{base}/documents.parquet"), known_licences(spark))
