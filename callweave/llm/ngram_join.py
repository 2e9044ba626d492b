"""Similarity join of texts on the Jaccard similarity of their sets of word n-grams.

1. Each text becomes a set of five-word n-grams.  Texts with equal sets form one class and
   go on as one.
2. The set is reduced to minimum hashes, in bands of rows.  The numbers of bands and rows
   follow from the similarity and the share of links that may be missed.  Classes that agree
   in a band are candidates; a bucket only ties its members to its first one, so a bucket of
   thousands makes thousands of rows and not millions.
3. Candidates that hang together form a group, in which every pair is verified on the full
   sets.  A large group is cut into blocks, and each pair of blocks is one piece of work of a
   bounded size.  Only counts and ties leave it, never the pairs.

Defined cases: a text of one to four words has one n-gram, all of it; a null text or one
without words is similar to nothing but rows that repeat both it and its ``doc_id``; rows that
repeat a text are links of each other; a class takes the smallest ``doc_id`` in it, null if none
has one; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.hashing import mix, powers, run_hashes, word_hashes
from callweave.llm.links import components
from callweave.session import ensure_checkpoint_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
MOST_HASHES = 160
# The size of a block of a group: n-grams, and a few hundred more for each text.
BLOCK_SIZE = 600_000
SIZE_OF_TEXT = 300
COLUMNS_AT_ONCE = 2048
PAIRS_AT_ONCE = 4_000_000
ROW = ["doc_id", "version"]


def band_shape(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """(bands, rows): as many rows as the hashes allow at the wanted recall.

    A pair of the given similarity agrees in a band of r rows with chance similarity ** r.
    """
    shape = 1, 1
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows > most_hashes:
            break
        shape = bands, rows
    return shape


def ngrams(text, words: int) -> np.ndarray:
    """The set of n-grams of a text, as sorted hashes."""
    hashes = word_hashes(text)
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


class MinHashes:
    """Band hashes of a set of n-grams."""

    def __init__(self, bands: int, rows: int):
        random = np.random.default_rng(11)
        self.bands, self.rows = bands, rows
        self.factors = random.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
        self.terms = random.integers(0, 2**32, bands * rows, np.uint32)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        lowest = np.full(self.bands * self.rows, 2**32 - 1, np.uint32)
        for start in range(0, len(grams), 1024):
            part = (grams[start:start + 1024] >> np.uint64(32)).astype(np.uint32)[:, None]
            lowest = np.minimum(lowest, (part * self.factors + self.terms).min(axis=0))
        rows = lowest.reshape(self.bands, self.rows).astype(np.uint64) + np.uint64(1)
        number = np.arange(self.bands, dtype=np.uint64)
        return mix(mix((mix(rows) * powers(0x9E3779B97F4A7C15, self.rows)).sum(axis=1)) + number)


def signatures(documents: DataFrame, words: int, shape: tuple[int, int]) -> DataFrame:
    """``doc_id, version, class, n_grams, bands`` of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_hashes = MinHashes(*shape)
        for batch in batches:
            classes, sizes, bands = [], [], []
            for row, text in enumerate(batch["text"]):
                grams = ngrams(text.as_buffer(), words)
                # Without words a text is a class of its own.
                own = grams.tobytes() or repr([batch[c][row].as_py() for c in ROW]).encode()
                classes.append(hashlib.blake2b(own, digest_size=16).digest())
                sizes.append(len(grams))
                bands.append(band_hashes(grams).view(np.int64) if len(grams) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["version"], pa.array(classes, pa.binary()),
                 pa.array(sizes, pa.int32()), pa.array(bands, pa.list_(pa.int64()))],
                [*ROW, "class", "n_grams", "bands"])

    return keyed(documents).mapInArrow(
        sign, "doc_id long, version long, class binary, n_grams int, bands array<long>")


def keyed(documents: DataFrame) -> DataFrame:
    """Documents as ``doc_id, version, text``; rows of one id differ in version."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.xxhash64(text).alias("version"), text.alias("text"))


def candidate_links(classes: DataFrame) -> DataFrame:
    """``node, root``: every class of a bucket beside the bucket's first."""
    banded = classes.select("class", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("class").alias("root"), F.max("class").alias("last"))
               .where("root < last").select("band", "root").hint("rebalance"))
    return (banded.join(buckets, "band").where("class <> root")
            .select(F.col("class").alias("node"), "root").distinct())


def in_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Members of groups, once for every pair of blocks (``low``, ``high``) that they are in."""
    size = F.col("n_grams") + SIZE_OF_TEXT
    groups = (members.groupBy("group").agg(F.ceil(F.sum(size) / block_size).cast("int")
                                           .alias("blocks")).hint("rebalance"))
    return (members.join(groups, "group")
            .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other")).drop("other"))


def shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each left set shares with each right set.

    N-grams of many sets are counted by multiplying 0/1 matrices, a few columns at a time;
    the others by going through the sets that have them.
    """
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    owners = [np.repeat(np.arange(len(n)), n) for n in sizes]
    every, codes = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    codes = codes[:len(owners[0])], codes[len(owners[0]):]
    counts = [np.bincount(c, minlength=len(every)) for c in codes]
    total = np.zeros((len(left), len(right)), np.float32)
    pairs = counts[0] * counts[1]
    common = pairs > total.size // 32
    number = np.cumsum(common) - 1
    inside = [common[c] for c in codes]
    for start in range(0, int(common.sum()), COLUMNS_AT_ONCE):
        matrices = []
        for own, code, n, keep in zip(owners, codes, total.shape, inside):
            column = number[code] - start
            keep = keep & (column >= 0) & (column < COLUMNS_AT_ONCE)
            matrix = np.zeros((n, COLUMNS_AT_ONCE), np.float32)
            matrix[own[keep], column[keep]] = 1
            matrices.append(matrix)
        total += matrices[0] @ matrices[1].T
    by_code = np.argsort(codes[1], kind="stable")
    firsts = np.cumsum(counts[1]) - counts[1]
    rare = np.flatnonzero(~inside[0] & (counts[1][codes[0]] > 0))
    partners = counts[1][codes[0][rare]]
    ends = np.cumsum(partners)
    while len(rare):
        take = max(1, int(np.searchsorted(ends, ends[0] - partners[0] + PAIRS_AT_ONCE)))
        code, n = codes[0][rare[:take]], partners[:take]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(firsts[code], n)
        np.add.at(total, (np.repeat(owners[0][rare[:take]], n), owners[1][by_code[place]]), 1)
        rare, partners, ends = rare[take:], partners[take:], ends[take:]
    return total


def verified(texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """``node, root, links, whole`` for each pair of blocks: ties and numbers of links.

    ``whole`` says that the pair is all of its group, which makes the roots final.
    """

    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("class")
        names, copies = rows["class"].to_pylist(), rows["copies"].to_numpy()
        grams = [ngrams(text.as_buffer(), words) for text in rows["text"]]
        sizes, block = np.array([len(g) for g in grams]), rows["block"].to_numpy()
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        common = shared([grams[i] for i in left], [grams[i] for i in right])
        # common / union >= similarity
        near = common * (1 + similarity) >= similarity * np.add.outer(sizes[left], sizes[right]) - 1e-6
        links = np.zeros(len(names), np.int64)
        links[left] = near @ copies[right]
        if low == high:
            links -= copies
        else:
            links[right] = copies[left] @ near
        roots, before = np.arange(len(names)), None
        while before is None or (roots != before).any():
            before = roots.copy()
            for side, other, tie in ((left, right, near), (right, left, near.T)):
                if len(side) and len(other):
                    lowest = np.where(tie, roots[other], len(names)).min(axis=1)
                    roots[side] = np.minimum(roots[side], lowest)
        return pa.table({"node": pa.array(names, pa.binary()), "links": links,
                         "root": pa.array([names[i] for i in roots], pa.binary()),
                         "whole": pa.array([rows["blocks"][0].as_py() == 1] * len(names))})

    return texts.groupBy("group", "low", "high").applyInArrow(
        verify, "node binary, links long, root binary, whole boolean")


def similar_texts(documents: DataFrame, similarity: float = SIMILARITY, words: int = WORDS,
                  recall: float = RECALL, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``doc_id, version, root, class_id, n_links, copies`` for every row.

    ``root`` is one for all texts that links connect, and ``class_id`` the smallest doc_id among
    them, which other texts may have too if ids repeat; ``n_links`` is the
    number of other rows at the similarity or above, ``copies`` that of rows with its n-grams.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = signatures(documents, words, band_shape(similarity, recall, MOST_HASHES)).checkpoint()
    classes = (rows.groupBy("class")
               .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"),
                    F.min(F.struct(*ROW)).alias("row"), F.any_value("n_grams").alias("n_grams"),
                    F.any_value("bands").alias("bands")).checkpoint())
    groups = components(candidate_links(classes))
    groups = groups.union(groups.select("root", "root").distinct()).toDF("class", "group")
    members = groups.join(classes.select("class", "copies", "n_grams", "row"), "class")
    pieces = in_blocks(members, block_size).select(
        "group", "low", "high", "block", "blocks", "class", "copies",
        F.coalesce("row.doc_id", F.lit(-1)).alias("doc_id"), F.col("row.version").alias("version"))
    # Equal versions of equal ids are equal texts, so one of them will do.
    texts = keyed(documents).withColumn("doc_id", F.coalesce("doc_id", F.lit(-1)))
    found = (verified(pieces.join(texts, ROW).dropDuplicates(["low", "high", "class"]), words,
                      similarity).checkpoint())
    ties = (components(found.where("NOT whole").select("node", "root"))
            .union(found.where("whole").select("node", "root")))
    links = found.groupBy(F.col("node").alias("class")).agg(F.sum("links").alias("links"))
    tied = (classes.select("class", "copies", "first_id").join(links, "class", "left")
            .join(ties.withColumnRenamed("node", "class"), "class", "left")
            .withColumn("root", F.coalesce("root", "class")))
    ids = tied.groupBy("root").agg(F.min("first_id").alias("class_id")).hint("rebalance")
    answers = (tied.join(ids, "root")
               .select("class", "root", "class_id", "copies",
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
               .hint("rebalance"))
    return rows.select(*ROW, "class").join(answers, "class").select(
        *ROW, "root", "class_id", "n_links", "copies")


def one_of_each(documents: DataFrame, **settings) -> DataFrame:
    """The documents without near duplicates: the smallest ``doc_id`` of each class stays.

    Where no text of a class has a ``doc_id``, only rows with the very same text are merged.
    """
    nameless = F.when(F.col("class_id").isNull(), F.col("version"))
    first = (similar_texts(documents, **settings).where("doc_id <=> class_id")
             .groupBy("root", "class_id", nameless.alias("text")).agg(F.min("version").alias("version"))
             .select(F.coalesce("class_id", F.lit(-1)).alias("_id"), F.col("version").alias("_version")))
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"),
                            F.xxhash64(text).alias("_version"), F.struct("*").alias("document"))
    return (rows.join(first, ["_id", "_version"]).dropDuplicates(["_id", "_version"])
            .select("document.*"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The class of near duplicates of every document, and the number of its links."""
    found = similar_texts(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", "class_id", "n_links", "copies")
