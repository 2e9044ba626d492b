"""Which tokens of two tokenizers cover the same text, and how usual each pairing is.

The tokens of a text end at byte offsets, in two sorted lists.  Merging the lists walks
through the text: at each step one token of either tokenizer is open, and the two overlap.
Where both end together, a group of tokens closes that covers the same bytes.

The merge is cut by the merge-path method.  The steps are dealt into pieces of
``STEPS_PER_PIECE``; a binary search along the diagonal of a piece's first step finds how
many tokens of either list come before it.  So pieces have equal work however the offsets lie,
and need nothing of each other: all of them advance together, one step at a time.  A group that
runs over the border of two pieces is stitched when the closed groups are counted up in order.

How many documents have a pairing of tokens is counted over the whole corpus.  Texts are
encoded once: the alignments are written to the shared folder of ``spark.checkpoint.dir``, and
so are the counts.  Their size is then known, so Spark sends small counts to all tasks and
shuffles large ones, splitting the pairings that nearly every document has.

Defined cases: a text that is null or empty, or that a tokenizer doesn't give back byte for
byte, has no tokens; rows may repeat, and each counts; ``doc_id`` may be null; other columns
are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.llm import byte_pair
from callweave.llm.batches import by_text_size
from callweave.session import scratch_dir

STEPS_PER_PIECE = 64
ALIGNED = ("doc_id long, n_first long, n_second long, n_groups long, n_links long, groups string, "
           "pairs array<struct<first: int, second: int, links: int>>")


class Tokenizers:
    """A byte-level BPE file and a sentencepiece model; each is built once in a process."""

    def __init__(self, pairs: byte_pair.BytePairs, pieces: bytes):
        self.pairs, self.pieces = pairs, pieces

    def __reduce__(self):
        return Tokenizers, (self.pairs, self.pieces)

    @cached_property
    def first(self) -> tiktoken.Encoding:
        ordinary = {text: i for i, text in enumerate(self.pairs.strings)
                    if text and i not in self.pairs.added.values()}
        return tiktoken.Encoding("first", pat_str=byte_pair.PIECE, mergeable_ranks=ordinary,
                                 special_tokens={})

    @cached_property
    def second(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def second_strings(self) -> list[bytes]:
        own = self.second
        return [bytes([int(piece[1:-1], 16)]) if own.is_byte(i)
                else piece.replace("▁", " ").encode()
                for i, piece in enumerate(own.id_to_piece(list(range(own.vocab_size()))))]

    @cached_property
    def vocabularies(self) -> tuple[int, int]:
        return len(self.pairs.strings), len(self.second_strings)

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of every token."""
        return tuple(np.array([len(token) for token in strings])
                     for strings in (self.pairs.strings, self.second_strings))

    @cached_property
    def labels(self) -> list[str]:
        """Every id with the mark that follows it inside a group and at its end."""
        first, second = (range(size) for size in self.vocabularies)
        return [f"{i}{mark}" for ids, marks in ((first, ",|"), (second, ",;"))
                for mark in marks for i in ids]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none if the second doesn't give the text back.

        Byte-level tokens always give it back.  A space goes before the text, which the
        second tokenizer adds by itself.
        """
        second = self.second.encode(text)
        if not text or b"".join(map(self.second_strings.__getitem__, second)) != f" {text}".encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self.first.encode_to_numpy(f" {text}").astype(np.int64), np.array(second)


def starts_of_pieces(first: np.ndarray, second: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many of the first ``steps`` entries of the merged lists are from ``first``.

    Both lists are sorted; of equal entries, that of ``first`` comes before.
    """
    low, high = np.maximum(steps - len(second), 0), np.minimum(steps, len(first))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        here = np.flatnonzero(open_)
        goes_on = first[middle[here]] <= second[steps[here] - middle[here] - 1]
        low[here] = np.where(goes_on, middle[here] + 1, low[here])
        high[here] = np.where(goes_on, high[here], middle[here])
    return low


def overlaps(first: np.ndarray, second: np.ndarray,
             steps_per_piece: int = STEPS_PER_PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of two lists of token ends that end together.

    Returns the place of either token and the number of the group they are in, in text order.
    """
    total = len(first) + len(second)
    begins = np.arange(0, total, steps_per_piece)
    i = starts_of_pieces(first, second, begins)
    j = begins - i
    shape = (steps_per_piece, len(begins))
    links_i, links_j = np.empty(shape, np.int32), np.empty(shape, np.int32)
    linked, closes = np.zeros(shape, bool), np.zeros(shape, bool)
    # The last piece steps on past the end; what it finds there is cut off below.
    first, second = (np.pad(ends, (0, steps_per_piece), constant_values=np.iinfo(np.int64).max)
                     for ends in (first, second))
    for step in range(steps_per_piece):
        end_i, end_j = first[i], second[j]
        links_i[step], links_j[step] = i, j
        takes_first = end_i <= end_j
        # After the first of two equal ends, the second token only closes: nothing overlaps it.
        closes[step] = (first[i - 1] == end_j) & (i > 0)
        i = i + takes_first
        j = j + ~takes_first
    linked = ~closes
    in_order = lambda values: values.T.reshape(-1)[:total]
    linked, group = in_order(linked), np.cumsum(in_order(closes), dtype=np.int32)
    return in_order(links_i)[linked], in_order(links_j)[linked], group[linked]


class Alignment:
    """Aligned tokens of several texts, which are laid end to end."""

    def __init__(self, tokenizers: Tokenizers, texts: list[str]):
        self.tokenizers = tokenizers
        encoded = [tokenizers.encode(text) for text in texts]
        self.n_first, self.n_second = (np.array([len(ids[k]) for ids in encoded]) for k in (0, 1))
        self.first, self.second = (np.concatenate([ids[k] for ids in encoded]) for k in (0, 1))
        sizes, second_sizes = tokenizers.sizes
        self.at_first, self.at_second, group = overlaps(np.cumsum(sizes[self.first]),
                                                        np.cumsum(second_sizes[self.second]))
        self.first_group, self.second_group = (np.zeros(len(ids), np.int32)
                                               for ids in (self.first, self.second))
        self.first_group[self.at_first] = group
        self.second_group[self.at_second] = group
        self.document = np.repeat(np.arange(len(texts)), self.n_first)
        self.first_closes, self.second_closes = (np.diff(groups, append=-1) != 0
                                                 for groups in (self.first_group, self.second_group))

    def per_document(self, places: np.ndarray) -> np.ndarray:
        """How many of these places in ``first`` each text has."""
        return np.bincount(self.document[places], minlength=len(self.n_first))

    def groups(self) -> list[str]:
        """``a1,a2|b1;a3|b2,b3``: the ids of each group, those of the first tokenizer before '|'."""
        before = np.cumsum(np.bincount(self.second_group)) - np.bincount(self.second_group)
        through = np.cumsum(np.bincount(self.first_group))
        labels = np.empty(len(self.first) + len(self.second), np.int32)
        n_first, n_second = self.tokenizers.vocabularies
        labels[np.arange(len(self.first)) + before[self.first_group]] = (
            self.first + n_first * self.first_closes)
        labels[np.arange(len(self.second)) + through[self.second_group]] = (
            2 * n_first + self.second + n_second * self.second_closes)
        text = self.tokenizers.labels
        ends = np.cumsum(self.n_first + self.n_second)
        return ["".join(map(text.__getitem__, part.tolist()))[:-1]
                for part in np.split(labels, ends[:-1])]

    def pairs(self) -> pa.ListArray:
        """The different pairs of overlapping ids of each text, and how often they overlap."""
        n_first, n_second = self.tokenizers.vocabularies
        found = self.document[self.at_first] * (n_first * n_second)
        found += self.first[self.at_first].astype(np.int64) * n_second + self.second[self.at_second]
        found, links = np.unique(found, return_counts=True)
        document, pair = np.divmod(found, n_first * n_second)
        ends = np.cumsum(np.bincount(document, minlength=len(self.n_first)))
        columns = [pa.array(column.astype(np.int32)) for column in (*np.divmod(pair, n_second), links)]
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)),
                                        pa.StructArray.from_arrays(columns, ["first", "second", "links"]))


def load(folder: str | None = None) -> Tokenizers:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of a folder, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return Tokenizers(byte_pair.load(os.path.join(folder, "byte_bpe_50k.json")), file.read())


def align_texts(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``doc_id, n_first, n_second, n_groups, n_links, groups, pairs`` of every text."""
    sent = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            found = Alignment(sent.value, [text or "" for text in batch["text"].to_pylist()])
            counts = [found.n_first, found.n_second, found.per_document(found.first_closes),
                      found.per_document(found.at_first)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, counts), pa.array(found.groups(), pa.string()),
                 found.pairs()],
                ["doc_id", "n_first", "n_second", "n_groups", "n_links", "groups", "pairs"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(align, ALIGNED))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``first, second, documents, best``: how many documents have a pair of overlapping ids.

    ``best`` marks the pairs that no other pair of the same first id surpasses.
    """
    most = F.max("documents").over(Window.partitionBy("first"))
    return (aligned.select(F.inline("pairs")).groupBy("first", "second")
            .agg(F.count(F.lit(1)).alias("documents"))
            .withColumn("best", F.col("documents") == most))


def alignment_scores(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Alignment of every text as counts and a digest, weighed by the pairs' counts in the corpus."""
    spark = documents.sparkSession
    folder = scratch_dir(spark, "token-alignment")
    (align_texts(documents, tokenizers)
     .withColumn("groups_sha256", F.when(F.col("n_links") == 0, "").otherwise(F.sha2("groups", 256)))
     .drop("groups").withColumn("row", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/aligned"))
    aligned = spark.read.parquet(f"{folder}/aligned")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    weights = (aligned.select("row", F.inline("pairs")).join(counts, ["first", "second"])
               .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"),
                                   F.sum(F.col("links") * F.col("documents")).alias("count_sum")))
    or_none = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    return aligned.join(weights, "row", "left").select(
        "doc_id", "n_first", "n_second", "n_groups", "n_links", or_none("n_best"),
        or_none("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document lie on each other."""
    scores = alignment_scores(spark.read.parquet(f"{base}/documents.parquet"), load())
    return scores.withColumnsRenamed({"n_first": "n_a", "n_second": "n_b"})
