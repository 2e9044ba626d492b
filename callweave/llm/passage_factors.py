"""Substring dedup: passages of 50 words and more that an earlier document has.

Documents are parsed against each other in the manner of relative Lempel-Ziv
compression: a text becomes a sequence of factors, copied from a document with a
smaller ``doc_id``, and of words of its own.

1. Texts are cut into reference blocks of ``BLOCK_WORDS`` words, placed by content:
   every window of ``MIN_WORDS`` words is represented by the block in it with the
   smallest hash, so equal windows have equal blocks wherever they stand.
2. The blocks of all documents are indexed.  Only where a block is known from more
   than one document can a factor begin; everything else is left aside.
3. There, the words at each position are looked up in the index of all such windows,
   which names the first document of each.
4. Each document is factored greedily from left to right: a factor opens at a window
   that an earlier document has and grows word by word while the next window is known
   too.  Windows are tested at every word, so nothing is lost where factors, perhaps
   from different documents, meet or overlap.

Frequent passages are folded before each shuffle, and looked up in joins whose two
sides are both shuffled, so that adaptive execution can split a frequent key.

Defined cases: a null text has no words; texts under ``MIN_WORDS`` words are kept; rows
without ``doc_id`` are kept whole and are no reference; of rows that share a
``doc_id`` none is a reference for another; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.hashing import run_hashes, smallest_of_runs, word_hashes

MIN_WORDS = 50
BLOCK_WORDS = 16
ROW = ["doc_id", "version"]
ROW_SCHEMA = "doc_id long, version int"


def row_key(documents: DataFrame) -> DataFrame:
    """Documents as ``doc_id, version, text``; rows of one id differ in version."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.hash(text).alias("version"), text.alias("text"))


def blocks_of_windows(words: np.ndarray, min_words: int) -> np.ndarray:
    """The representative block of every window of ``min_words`` words."""
    size = min(BLOCK_WORDS, min_words)
    if len(words) < min_words:
        return np.zeros(0, np.int64)
    return smallest_of_runs(run_hashes(words, size), min_words - size + 1).view(np.int64)


def repeated(batch: pa.RecordBatch, counts: list[int]) -> list[pa.Array]:
    """The row key, each row as often as it is counted."""
    rows = pa.array(np.repeat(np.arange(len(counts)), counts))
    return [batch[name].take(rows) for name in ROW]


def document_blocks(rows: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, version, block``: the distinct reference blocks of every document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(blocks_of_windows(word_hashes(text.as_buffer()), min_words))
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*repeated(batch, [len(x) for x in found]), pa.array(np.concatenate(found))],
                [*ROW, "block"])

    return rows.where("doc_id IS NOT NULL").mapInArrow(cut, f"{ROW_SCHEMA}, block long")


def in_several(found: DataFrame, key: str) -> DataFrame:
    """Keys found in more than one document, with the first of these."""
    return (found.groupBy(key).agg(F.min("doc_id").alias("first_doc"),
                                   F.max("doc_id").alias("last_doc"))
            .where("first_doc < last_doc").select(key, "first_doc").hint("rebalance"))


def candidate_windows(rows: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, version, start, window, earlier`` where the window's block is known elsewhere.

    ``earlier`` says that an earlier document has the block, so that it may have the window.
    """
    blocks = document_blocks(rows, min_words)
    known = (blocks.join(in_several(blocks, "block"), "block").groupBy(*ROW)
             .agg(F.collect_set("block").alias("blocks"),
                  F.collect_set(F.when(F.col("first_doc") < F.col("doc_id"), F.col("block")))
                  .alias("earlier")))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, windows, earlier = [], [], []
            for text, blocks, known in zip(batch["text"], batch["blocks"], batch["earlier"]):
                if not blocks.is_valid:
                    starts.append(np.zeros(0, np.int32))
                    windows.append(np.zeros(0, np.int64))
                    earlier.append(np.zeros(0, bool))
                    continue
                words = word_hashes(text.as_buffer())
                own = blocks_of_windows(words, min_words)
                at = np.flatnonzero(np.isin(own, blocks.values.to_numpy()))
                earlier.append(np.isin(own[at], known.values.to_numpy()))
                starts.append(at.astype(np.int32))
                windows.append(run_hashes(words, min_words)[at].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*repeated(batch, [len(x) for x in starts]), pa.array(np.concatenate(starts)),
                 pa.array(np.concatenate(windows)), pa.array(np.concatenate(earlier))],
                [*ROW, "start", "window", "earlier"])

    # The same left join as in drop_copied_passages: Spark shuffles the texts once for both.
    return (rows.join(known, ROW, "left")
            .mapInArrow(look, f"{ROW_SCHEMA}, start int, window long, earlier boolean"))


def factors(starts: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Greedy parse: (first word, end) of each copied factor, from the known windows."""
    found: list[tuple[int, int]] = []
    for start in np.sort(starts).tolist():
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], start + min_words
        else:
            found.append((start, start + min_words))
    return found


def drop_copied_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, version, n_words, n_removed, factors, text`` of every document.

    ``factors`` lists the first word and the end of each removed passage; ``text`` has
    the words that stay, joined by one space.
    """
    rows = row_key(documents)
    windows = candidate_windows(rows, min_words)
    copied = (windows.where("earlier").join(in_several(windows, "window"), "window")
              .where("first_doc < doc_id").groupBy(*ROW)
              .agg(F.collect_list("start").alias("starts")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, spans, texts = [], [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = text.as_buffer().to_pybytes().split()
                own = factors(starts.values.to_numpy(), min_words) if starts.is_valid else []
                ends = [0, *(x for span in own for x in span), len(words)]
                kept = [w for a, b in zip(ends[::2], ends[1::2]) for w in words[a:b]]
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                spans.append([{"first": a, "end": b} for a, b in own])
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["version"], pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                [*ROW, "n_words", "n_removed", "factors", "text"])

    return rows.join(copied, ROW, "left").mapInArrow(
        parse, f"{ROW_SCHEMA}, n_words long, n_removed long, "
               "factors array<struct<first: int, end: int>>, text string")


def documents_without_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the long passages that an earlier one has."""
    found = drop_copied_passages(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2("text", 256).alias("kept_sha256"), "factors")
