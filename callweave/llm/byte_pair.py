"""Byte-pair encoding of whole texts, and decoding back.

A tokenizer file (byte-level BPE in the JSON format of the ``tokenizers`` library)
gives the vocabulary and the ranked merges.  Texts are cut at the file's added
tokens and then into pieces by the byte-level split pattern.  A piece starts as a
doubly linked list of one-byte symbols; a priority queue hands out adjacent pairs
by merge rank, and an entry whose pair has changed since is stale and skipped.
Decoding concatenates the vocabulary strings.

The file is read once and sent to the tasks (one or two MB).  Each task remembers
the pieces it has encoded, up to ``PIECES_REMEMBERED``, because words repeat.

Defined cases: a null text is an empty one; an empty text has no tokens; texts of
any length are encoded whole; ``doc_id`` may repeat or be null; other columns are
ignored.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES_REMEMBERED = 400_000
ROWS_AT_ONCE = 500
# The split pattern of byte-level BPE.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary.

    Bytes that are printable in Latin-1 stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, specification: str):
        self.specification = specification

    def __reduce__(self):
        return BytePairs, (self.specification,)

    @cached_property
    def model(self) -> dict:
        model = json.loads(self.specification)["model"]
        if model["type"] != "BPE":
            raise ValueError(f"not a byte-pair model: {model['type']}")
        return model

    @cached_property
    def added(self) -> dict[str, int]:
        tokens = json.loads(self.specification)["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in tokens):
            raise ValueError("added tokens that take in neighbouring characters are not supported")
        return {t["content"]: t["id"] for t in tokens}

    @cached_property
    def first_ids(self) -> list[int]:
        return [self.model["vocab"][c] for _, c in sorted(byte_characters().items())]

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """(left id, right id) to (rank, id of the merged symbol)."""
        ids = self.model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in self.model["merges"])
        return {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}

    @cached_property
    def strings(self) -> list[bytes]:
        """The bytes of every id."""
        byte_of = {c: b for b, c in byte_characters().items()}
        found = {i: bytes(byte_of[c] for c in token) for token, i in self.model["vocab"].items()}
        found |= {i: token.encode() for token, i in self.added.items()}
        return [found.get(i, b"") for i in range(max(found) + 1)]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        ids = [self.first_ids[b] for b in piece]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merges = self.merges
        queue = [(found[0], i, found[1]) for i in range(end - 1)
                 if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, i, merged = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j == end or merges.get((ids[i], ids[j]), (-1,))[0] != rank:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((merged, ids[k])):
                    heapq.heappush(queue, (found[0], i, found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], merged))):
                heapq.heappush(queue, (found[0], h, found[1]))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        parts = self.added_pattern.split(text) if self.added else [text]
        packed = []
        for n, part in enumerate(parts):
            packed += ([np.int32(self.added[part]).tobytes()] if n % 2
                       else map(self.remembered.__getitem__, self.pattern.findall(part)))
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode(errors="replace")

    @cached_property
    def added_pattern(self):
        longest_first = sorted(self.added, key=len, reverse=True)
        return regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")

    @cached_property
    def pattern(self):
        return regex.compile(PIECE)

    @cached_property
    def remembered(self) -> Remembered:
        return Remembered(self)


class Remembered(dict):
    """Packed ids by piece; starts afresh when it is full."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= PIECES_REMEMBERED:
            self.clear()
        found = self[piece] = np.array(self.pairs.merge(piece.encode()), np.int32).tobytes()
        return found


def load(tokenizer_file: str | None = None) -> BytePairs:
    """The tokenizer file; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())


def encode_texts(documents: DataFrame, pairs: BytePairs) -> DataFrame:
    """``doc_id, token_ids`` of every text."""
    sent = documents.sparkSession.sparkContext.broadcast(pairs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = [own.encode(text.as_py() or "") for text in rows["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids))],
                    ["doc_id", "token_ids"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(encode, "doc_id long, token_ids array<int>"))


def decode_tokens(encoded: DataFrame, pairs: BytePairs) -> DataFrame:
    """``doc_id, token_ids, text``: the encoded rows with their decoded text."""
    sent = encoded.sparkSession.sparkContext.broadcast(pairs)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                texts = [own.decode(ids.values.to_numpy()) for ids in rows["token_ids"]]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["token_ids"], pa.array(texts, pa.string())],
                    ["doc_id", "token_ids", "text"])

    return (encoded.select("doc_id", "token_ids")
            .mapInArrow(decode, "doc_id long, token_ids array<int>, text string"))


def token_digests(documents: DataFrame, pairs: BytePairs) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: an encoding to compare with another."""
    return decode_tokens(encode_texts(documents, pairs), pairs).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded whole."""
    return token_digests(spark.read.parquet(f"{base}/documents.parquet"), load())
