"""Keeping benchmark items out of training texts.

Items and documents are normalised alike: A-Z in lower case, and words are runs of digits, letters
and characters beyond ASCII.  Every ``WINDOW_WORDS`` consecutive words of an item are a window; a
shorter item is one window.  The windows' hashes go to every task.  A task hashes each window of a
document, looks it up, and compares the words themselves where a hash is known.

Benchmarks are small beside a corpus, but nothing bounds them.  So items are dealt into parts of
at most about ``WORDS_AT_ONCE`` words, and the documents are scanned once for each part: no task
and no driver holds more than one part, and no window is left out.

Defined cases: a null text has no words; texts of any length are scanned whole; rows may repeat;
an item without ``item_id`` counts as an occurrence but can't be named; without items nothing is
found; other columns of the items are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from callweave.llm.hashing import run_hashes, word_hashes

WINDOW_WORDS = 10
WORDS_AT_ONCE = 4_000_000
WINDOWS_REMEMBERED = 100_000
FOUND = "n_words long, spans array<struct<first: int, end: int>>, item_ids array<string>"
# Bytes of words, A-Z in lower case; every other byte becomes a space.
NORMAL = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def spans_of(marked: np.ndarray) -> np.ndarray:
    """``first, end`` of every stretch of marked places, as rows."""
    return np.flatnonzero(np.diff(marked.view(np.int8), prepend=0, append=0)).reshape(-1, 2)


class Windows:
    """The windows of some items."""

    def __init__(self, items: list[tuple[str | None, str]], length: int):
        self.items, self.length = items, length

    def __reduce__(self):
        return Windows, (self.items, self.length)

    @cached_property
    def words(self) -> list[list[bytes]]:
        return [text.encode().translate(NORMAL).split() for _, text in self.items]

    @cached_property
    def by_length(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length in words: the sorted hashes, the item of each and its place there."""
        found = defaultdict(list)
        for item, (_, text) in enumerate(self.items):
            hashes = word_hashes(text.encode().translate(NORMAL))
            if len(hashes):
                length = min(len(hashes), self.length)
                own = run_hashes(hashes, length)
                found[length].append((own, np.full(len(own), item), np.arange(len(own))))
        tables = []
        for length, parts in found.items():
            hashes, item, place = map(np.concatenate, zip(*parts))
            order = np.argsort(hashes, kind="stable")
            tables.append((length, hashes[order], item[order], place[order]))
        return tables

    @cached_property
    def remembered(self) -> dict[tuple[bytes, ...], frozenset[int]]:
        """The items that have a window, for windows that were looked up and are known."""
        return {}

    def find(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        """Number of words, the spans of words in known windows, and the ids of their items."""
        normal = (text or "").encode().translate(NORMAL)
        hashes, words, items = word_hashes(normal), [], set()
        marked = np.zeros(len(hashes), bool)
        for length, known, item, place in self.by_length:
            own = run_hashes(hashes, length)
            at = np.searchsorted(known, own)
            for start in np.flatnonzero(known[np.minimum(at, len(known) - 1)] == own):
                words = words or normal.split()
                window = tuple(words[start:start + length])
                if window not in self.remembered:
                    same = slice(at[start], np.searchsorted(known, own[start], "right"))
                    having = frozenset(i for i, k in zip(item[same].tolist(), place[same].tolist())
                                       if tuple(self.words[i][k:k + length]) == window)
                    if not having:
                        continue
                    if len(self.remembered) >= WINDOWS_REMEMBERED:
                        self.remembered.clear()
                    self.remembered[window] = having
                items |= self.remembered[window]
                marked[start:start + length] = True
        ids = {self.items[i][0] for i in items} - {None}
        return (len(hashes), [{"first": a, "end": b} for a, b in spans_of(marked).tolist()], sorted(ids))


def parts_of(items: DataFrame, length: int, words_at_once: int) -> Iterator[Windows]:
    """The items in parts, which are made one at a time."""
    known = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text <> ''")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word and the space after it take two bytes at least.
    parts = 1 + size // (2 * words_at_once)
    dealt = known.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    for part in range(parts):
        rows = dealt.where(F.col("part") == part).select("item_id", "text").distinct().collect()
        yield Windows([tuple(row) for row in rows], length)


def scanner(spark: SparkSession, windows: Windows):
    """A function of a text column that gives ``FOUND``."""
    sent = spark.sparkContext.broadcast(windows)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.find(text) for text in texts],
                            columns=["n_words", "spans", "item_ids"])

    return scan


def find_items(documents: DataFrame, items: DataFrame, length: int = WINDOW_WORDS,
               words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """``document, n_words, spans, item_ids``: where the texts have windows of which items.

    ``document`` has all columns of a row; ``spans`` are the first word and the end of each
    stretch found, numbered from 0.  Spans of items from different parts may overlap.
    """
    found = documents.select(F.struct("*").alias("document"), F.lit(0).cast("long").alias("n_words"),
                             F.array().cast("array<struct<first: int, end: int>>").alias("spans"),
                             F.array().cast("array<string>").alias("item_ids"))
    for number, windows in enumerate(parts_of(items, length, words_at_once)):
        if number:
            found = found.checkpoint()
        scan = scanner(documents.sparkSession, windows)
        found = found.withColumn("new", scan("document.text")).select(
            "document", "new.n_words", F.concat("spans", "new.spans").alias("spans"),
            F.array_union("item_ids", "new.item_ids").alias("item_ids"))
    return found


def words_in(spans: str) -> Column:
    """How many different words the spans have."""
    words = F.transform(spans, lambda span: F.sequence(span["first"], span["end"] - 1))
    return F.size(F.array_distinct(F.flatten(words))).cast("long")


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the words of the spans and what stands between them."""
    def cut(text: str | None, own) -> str | None:
        if text is None or not len(own):
            return text
        raw = text.encode()
        inside = np.frombuffer(raw.translate(NORMAL), np.uint8) != 0x20
        words, kept = spans_of(inside), np.ones(len(raw), bool)
        for span in own:
            kept[words[span["first"], 0]:words[span["end"] - 1, 1]] = False
        return np.frombuffer(raw, np.uint8)[kept].tobytes().decode()

    return pd.Series([cut(*row) for row in zip(texts, spans)], dtype=object)


def decontaminated(documents: DataFrame, items: DataFrame, whole_documents: bool = False,
                   length: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without the passages of items, or without the documents that have any."""
    found = find_items(documents, items, length)
    if whole_documents:
        return found.where(F.size("spans") == 0).select("document.*")
    clean: dict[str, Column] = {"text": without_spans("document.text", "spans").alias("text")}
    return found.select(*(clean.get(c, F.col("document")[c].alias(c)) for c in documents.columns))


def contamination_report(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document the number of words found in items, and which items they are from."""
    return find_items(documents, items).select(
        F.col("document.doc_id").cast("long").alias("doc_id"), "n_words",
        words_in("spans").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stands in the benchmark items."""
    return contamination_report(spark.read.parquet(f"{base}/documents.parquet"),
                                spark.read.parquet(f"{base}/benchmark.parquet"))
