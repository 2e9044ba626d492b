"""Language-model scores from a weighted backoff automaton.

The training texts are counted into n-grams.  The model predicts a word from the words
before it; what a history has not seen, it passes on to the next shorter history:

    p(w | h) = max(c(h w) - D, 0) / c(h) + D * types(h .) / c(h) * p(w | shorter h)
    p(w)     = (c(w) + 1) / (N + V + 1)

As an automaton, histories are states, n-grams are arcs with a weight, and passing on is
a failure arc with a weight.  The last words of a text say which state it is in, so all
positions of many texts take their arcs at once.

All n-grams of all training texts are counted, under 64-bit hashes.  No task holds the whole
model.  Documents are dealt into groups of a bounded number of bytes.  A group counts its own
n-grams and sends each once, packed by ranges of hashes; where a range comes together, every
group learns how often its n-grams occur elsewhere.  In the same way the groups then add up
by how many different words a history is followed.

A text ends with one more token, ``END``.  Defined cases: a null or empty text is only
this token; rows may repeat; a row without ``doc_id`` counts as training text; with no
training text every token is unseen; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.hashing import BASE, mix, word_hashes

ORDER = 3
DISCOUNT = 0.75
BYTES_PER_GROUP = 6_000_000
END = np.array([BASE], np.uint64)
# What a group learns of an n-gram besides its count elsewhere.
COUNTED_HERE, IN_OTHERS = 1, 2
PACKED = "part long, range long, keys binary, counts binary"
ANSWERS = "part long, step int, range long, elsewhere binary, kinds binary"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
          "score double")


def tokens(text: bytes) -> np.ndarray:
    """Hashes of the words of a text with A-Z in lower case, and the end."""
    return np.concatenate([word_hashes(text.lower()), END])


def packed(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers, first all lowest bytes: high bytes of zero compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


class TextGroup:
    """The n-grams of a group of texts.

    ``keys`` has the hash of each n-gram once, in order.  Other arrays have, for each of them,
    its ``size`` in words, its ``count`` in training texts, and the places in ``keys`` of its
    ``history`` and of its ``shorter`` form without the first word.  ``longest`` and ``words``
    have the places of the longest n-gram and of the word that end at each token.
    """

    def __init__(self, texts: list[bytes], held_out: np.ndarray, order: int):
        found = [tokens(text) for text in texts]
        self.lengths = np.array([len(words) for words in found])
        self.starts = np.cumsum(self.lengths) - self.lengths
        hashes = [np.concatenate(found)]
        position = np.arange(len(hashes[0])) - np.repeat(self.starts, self.lengths)
        ends = [np.arange(len(position))]
        for size in range(2, order + 1):
            last = np.flatnonzero(position >= size - 1)
            longer = np.zeros_like(hashes[0])
            longer[last] = mix(hashes[-1][last - 1] * np.uint64(BASE) + hashes[0][last]
                               + np.uint64(size))
            hashes.append(longer)
            ends.append(last)
        self.keys, place = np.unique(np.concatenate([h[e] for h, e in zip(hashes, ends)]),
                                     return_inverse=True)
        training = np.repeat(~held_out, self.lengths)
        self.count = np.bincount(place, training[np.concatenate(ends)], len(self.keys))
        self.size = np.ones(len(self.keys), np.int8)
        self.history, self.shorter = np.zeros((2, len(self.keys)), np.int64)
        self.words = self.longest = place[:len(position)]
        start = len(position)
        for size, last in enumerate(ends[1:], 2):
            grams = place[start:start + len(last)]
            start += len(last)
            self.size[grams] = size
            # Before a token that ends n words, at least n - 1 end at the one before it.
            self.history[grams] = self.longest[last - 1]
            self.shorter[grams] = self.longest[last]
            self.longest = self.longest.copy()
            self.longest[last] = grams
        self.order = order

    def followers(self, counted_here: np.ndarray) -> np.ndarray:
        """By how many words each n-gram is followed, as far as they are counted here."""
        return np.bincount(self.history[counted_here & (self.size > 1)], minlength=len(self.keys))


class Automaton:
    """Arcs and failure arcs over the n-grams of a group; a history that was seen is a state."""

    def __init__(self, group: TextGroup, count: np.ndarray, followers: np.ndarray, n_tokens: int,
                 n_words: int, discount: float):
        """``count`` and ``followers``: of each n-gram of the group, in all training texts."""
        self.group, self.known = group, count > 0
        chance = (count + 1) / (n_tokens + n_words + 1)
        # No text goes on after END, so a history is followed as often as it occurs.
        passed_on = np.where(self.known & (followers > 0),
                             discount * followers / np.maximum(count, 1), 1.0)
        for size in range(2, group.order + 1):
            grams = np.flatnonzero(self.known & (group.size == size))
            history = group.history[grams]
            chance[grams] = (np.maximum(count[grams] - discount, 0) / count[history]
                             + passed_on[history] * chance[group.shorter[grams]])
        self.arcs, self.failure = np.log10(chance), np.log10(passed_on)

    def weights(self) -> np.ndarray:
        """Log10 probability of every token after those before it."""
        group, gram = self.group, self.group.longest.copy()
        total = np.zeros(len(gram))
        for size in range(group.order, 1, -1):
            failing = np.flatnonzero((group.size[gram] == size) & ~self.known[gram])
            total[failing] += self.failure[group.history[gram[failing]]]
            gram[failing] = group.shorter[gram[failing]]
        return total + self.arcs[gram]


def in_ranges(part: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """Sorted ``keys`` and their counts, in a row for each range of hashes that has any."""
    number = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(number, prepend=np.uint64(ranges)))
    counts = counts.astype(np.uint64)
    pieces = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]
    return pa.table({
        "part": pa.array([part] * len(pieces), pa.int64()),
        "range": pa.array(number[starts].astype(np.int64)),
        "keys": pa.array([packed(np.diff(keys[p], prepend=np.uint64(0))) for p in pieces], pa.binary()),
        "counts": pa.array([packed(counts[p]) for p in pieces], pa.binary())})


def added_up(sent: DataFrame, step: int) -> DataFrame:
    """For each row sent, in its order: the counts of other groups, and the kinds of n-grams."""

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        keys = [np.cumsum(unpacked(k.as_py()), dtype=np.uint64) for k in rows["keys"]]
        counts = np.concatenate([unpacked(c.as_py()) for c in rows["counts"]]).astype(np.int64)
        every, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, counts, len(every)).astype(np.int64)
        # The first group that has an n-gram in training counts it; the last assignment holds.
        first, counted = np.full(len(every), -1), np.flatnonzero(counts)[::-1]
        first[place[counted]] = counted
        kinds = (COUNTED_HERE * (first[place] == np.arange(len(place)))
                 + IN_OTHERS * (np.bincount(place)[place] > 1)).astype(np.uint8)
        elsewhere = (total[place] - counts).astype(np.uint64)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        return pa.table({
            "part": rows["part"], "step": pa.array([step] * len(keys), pa.int32()),
            "range": rows["range"],
            "elsewhere": pa.array([packed(e) for e in np.split(elsewhere, cuts)], pa.binary()),
            "kinds": pa.array([k.tobytes() for k in np.split(kinds, cuts)], pa.binary())})

    return sent.groupBy("range").applyInArrow(add, ANSWERS)


def answered(answers: pa.Table, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts elsewhere and kinds, in the order of the keys that a group sent in a step."""
    rows = answers.filter(pa.compute.equal(answers["step"], step)).sort_by("range")
    empty = np.zeros(0, np.int64)
    return (np.concatenate([empty, *(unpacked(e.as_py()).astype(np.int64) for e in rows["elsewhere"])]),
            np.frombuffer(b"".join(rows["kinds"].to_pylist()), np.uint8))


def vocabulary_size(training: DataFrame) -> tuple[int, int]:
    """Number of tokens and of different tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                words, counts = np.unique(np.concatenate(
                    [tokens(text.as_buffer().to_pybytes()) for text in batch["text"]]),
                    return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)],
                                                 ["word", "count"])

    words = (training.select("text").mapInArrow(count, "word long, count long")
             .groupBy("word").agg(F.sum("count").alias("count")))
    return tuple(words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first())


def score_texts(documents: DataFrame, held_out: Column, order: int = ORDER,
                discount: float = DISCOUNT, bytes_per_group: int = BYTES_PER_GROUP) -> DataFrame:
    """Score all texts by a model of those that aren't ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``;
    ``base_score`` is that of single words alone.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             F.coalesce("text", F.lit("")).alias("text"))
    n_tokens, n_words = vocabulary_size(texts.where("NOT held_out"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + n_bytes // bytes_per_group
    # Spark deals out the texts once for all three uses.
    dealt = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))).groupBy("part")

    def group_of(texts: pa.Table) -> TextGroup:
        return TextGroup([text.as_buffer().to_pybytes() for text in texts["text"]],
                         texts["held_out"].to_numpy(), order)

    def histories(group: TextGroup, kinds: np.ndarray) -> np.ndarray:
        """Which n-grams may be followed by words in other groups too."""
        return np.flatnonzero((kinds & IN_OTHERS > 0) & (group.size < order))

    def send_counts(texts: pa.Table) -> pa.Table:
        group = group_of(texts)
        return in_ranges(texts["part"][0].as_py(), group.keys, group.count, groups)

    def send_followers(texts: pa.Table, answers: pa.Table) -> pa.Table:
        group, (_, kinds) = group_of(texts), answered(answers, 1)
        shared = histories(group, kinds)
        return in_ranges(texts["part"][0].as_py(), group.keys[shared],
                         group.followers(kinds & COUNTED_HERE > 0)[shared], groups)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        group, (elsewhere, kinds) = group_of(texts), answered(answers, 1)
        followers = group.followers(kinds & COUNTED_HERE > 0)
        followers[histories(group, kinds)] += answered(answers, 2)[0]
        automaton = Automaton(group, group.count + elsewhere, followers, n_tokens, n_words, discount)
        by_text = lambda values: np.add.reduceat(values, group.starts)
        return pa.table([texts["doc_id"], texts["held_out"], pa.array(group.lengths),
                         pa.array(by_text(automaton.known[group.words].astype(np.int64))),
                         pa.array(by_text(automaton.arcs[group.words])),
                         pa.array(by_text(automaton.weights()))],
                        ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    counts = added_up(dealt.applyInArrow(send_counts, PACKED), 1)
    followers = added_up(dealt.cogroup(counts.groupBy("part")).applyInArrow(send_followers, PACKED), 2)
    return (dealt.cogroup(counts.union(followers).groupBy("part")).applyInArrow(score, SCORES)
            .withColumn("train_tokens", F.lit(n_tokens).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score",
                    "score"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{base}/documents.parquet"), held_out)
