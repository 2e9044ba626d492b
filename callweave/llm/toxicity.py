"""Toxicity scores: boosted trees over dense text features, calibrated.

A document is described by a few numbers: how dense it is in words of a lexicon, how
often these stand near a word of address, how much is capitals, punctuation or disguised
spelling.  Gradient-boosted trees turn them into a score, which an isotonic regression
brings to the scale of a probability.

The lexicon has a part that is given and a part that is learnt: words and word beginnings
found far more often in toxic documents.  The labelled documents are divided in three, for
the lexicon, the trees and the calibration, so none of them judges its own examples.

All learning takes at most about ``TRAINING_DOCUMENTS`` labelled documents, chosen by a
hash of their id; every document is scored, over its whole text.  The learnt part of the
lexicon has at most ``LEARNT_ENTRIES`` entries, the surest ones.

Defined cases: a null or empty text has features of zero and is scored by them; labels that
are null or have no document are left out, a document labelled twice counts for each; if
the trees' third or the calibration's lacks a kind of label, every score is the share of toxic
documents in both (0 without labels); rows may repeat and other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from callweave.llm.ngram_join import MinHashes, band_shape, ngrams
from callweave.session import ensure_checkpoint_dir

TRAINING_DOCUMENTS = 24_000
LEARNT_ENTRIES = 2_000
BEGINNINGS = (4, 5)
TREES = 20
DEPTH = 3
REJECT_FROM = 0.7
NEAR = 5
# How many standard errors the log odds of a learnt entry must be above even odds.
CERTAINTY = 4.0
# Training texts are copies if they share this much of their runs of words.
COPY_WORDS = 3
COPY_SIMILARITY = 0.7
COPY_RECALL = 0.95
COPY_HASHES = 96
WORDS_REMEMBERED = 300_000

# Common insults.
INSULTS = frozenset("""
    idiot idiots moron morons imbecile fool stupid dumb loser losers scum trash garbage clown
    pathetic worthless disgusting ugly freak creep coward liar pig bastard bitch asshole shit
    fuck fucking crap damn
    dumm dummkopf arschloch scheisse abschaum versager
    imbécile connard salaud merde débile
    idiota estúpido imbécil basura mierda cabrón
""".split())
# Words that address the reader.
ADDRESS = frozenset("""
    you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre
    tú ti usted ustedes vosotros
""".split())
# Signs written in place of letters.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
GIVEN, LEARNT, ADDRESSED, CAPITALS, DISGUISED = 1, 2, 4, 8, 16
FEATURES = ("given", "learnt", "near_address", "capital_words", "disguised", "given_count",
            "learnt_count", "capital_letters", "punctuation", "exclamations")


def plain_word(token: str) -> str:
    """A token in lower case, without signs at its ends."""
    return token.lower().strip("\"'.,;:!?()[]{}<>*&%$#-_|")


def entries(word: str) -> set[str]:
    """A word as it may stand in the learnt lexicon: whole, and its beginnings."""
    return {word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)} if word else set()


class WordKinds(dict):
    """What a token is, as a sum of the kinds above; remembers the tokens it has seen."""

    def __init__(self, learnt: frozenset[str]):
        super().__init__()
        self.learnt = learnt

    def __missing__(self, token: str) -> int:
        word = plain_word(token)
        undisguised = re.sub(r"[\W_]", "", word.translate(DISGUISES))
        hidden = word != undisguised and any(c.isalpha() for c in word)
        kind = (GIVEN * (word in INSULTS or undisguised in INSULTS)
                + LEARNT * (not self.learnt.isdisjoint(entries(word)))
                + ADDRESSED * (word in ADDRESS) + CAPITALS * (len(word) > 1 and token.isupper())
                + DISGUISED * hidden)
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[token] = kind
        return kind


def describe(text: str, kinds: WordKinds) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    found = np.frombuffer(bytes(map(kinds.__getitem__, text.split())), np.uint8)
    if not len(found):
        return [0.0] * len(FEATURES)
    share = lambda kind: np.count_nonzero(found & kind) / len(found)
    bad = np.flatnonzero(found & (GIVEN | LEARNT))
    address = np.flatnonzero(found & ADDRESSED)
    near = (np.searchsorted(address, bad - NEAR) < np.searchsorted(address, bad + NEAR, "right"))
    letters = np.frombuffer(text.encode(), np.uint8)
    per_byte = lambda low, high: np.count_nonzero((letters >= low) & (letters <= high)) / len(letters)
    return [share(GIVEN), share(LEARNT), np.count_nonzero(near) / len(found), share(CAPITALS),
            share(DISGUISED), math.log1p(np.count_nonzero(found & GIVEN)),
            math.log1p(np.count_nonzero(found & LEARNT)), per_byte(0x41, 0x5A),
            per_byte(0x21, 0x2F), per_byte(0x21, 0x21)]


def described(rows: DataFrame, learnt: frozenset[str]) -> DataFrame:
    """Rows with a vector of ``features`` in place of ``text``."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = WordKinds(learnt)
        for texts in batches:
            yield pd.Series([describe(text or "", kinds) for text in texts], dtype=object)

    return rows.withColumn("features", array_to_vector(features("text"))).drop("text")


def with_bands(examples: DataFrame) -> DataFrame:
    """Examples and their ``bands``: near copies have one of these hashes in common."""

    @F.pandas_udf(ArrayType(LongType()))
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = MinHashes(*band_shape(COPY_SIMILARITY, COPY_RECALL, COPY_HASHES))
        for texts in batches:
            grams = (ngrams((text or "").encode(), COPY_WORDS) for text in texts)
            yield pd.Series([hashes(g).view(np.int64) if len(g) else [0] for g in grams], dtype=object)

    return examples.withColumn("bands", bands("text"))


def without_copies(examples: DataFrame) -> DataFrame:
    """One example of each group of copies, else their chance words would seem telling.

    Near copies share most of their runs of words.  An example goes if an earlier one of its
    label agrees with it in a band of minimum hashes.
    """
    examples = (with_bands(examples).withColumn("row", F.monotonically_increasing_id())
                .checkpoint())
    banded = examples.select("label", F.struct("doc_id", "row").alias("place"),
                             F.explode("bands").alias("band"))
    firsts = banded.groupBy("label", "band").agg(F.min("place").alias("first"))
    # As many rows at most as there are examples, whose number is bounded.
    copies = (banded.join(firsts, ["label", "band"]).where("first < place")
              .select("place.row").distinct().checkpoint())
    return examples.join(F.broadcast(copies), "row", "left_anti").drop("row", "bands")


def learnt_lexicon(examples: DataFrame) -> frozenset[str]:
    """Entries whose log odds of a toxic document are surely above even."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = set(map(plain_word, set((text.as_py() or "").split())))
                found = set().union(*map(entries, words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array([label.as_py()] * len(found),
                                                                  pa.float64())],
                    ["entry", "label"])

    toxic, other = examples.agg(F.coalesce(F.sum("label"), F.lit(0.0)),
                                F.coalesce(F.sum(1 - F.col("label")), F.lit(0.0))).first()
    n_toxic, n_other = F.sum("label") + 0.5, F.sum(1 - F.col("label")) + 0.5
    surely = (F.log(n_toxic / (toxic + 1)) - F.log(n_other / (other + 1))
              - CERTAINTY * F.sqrt(1 / n_toxic + 1 / n_other))
    found = (examples.select("text", "label").mapInArrow(cut, "entry string, label double")
             .groupBy("entry").agg(surely.alias("surely")).where("surely > 0")
             .orderBy(F.desc("surely"), "entry").limit(LEARNT_ENTRIES))
    return frozenset(r.entry for r in found.collect())


class ToxicityModel:
    """Lexicon, trees and calibration, learnt from labelled documents."""

    def __init__(self, documents: DataFrame, labels: DataFrame,
                 training_documents: int = TRAINING_DOCUMENTS):
        """``labels``: doc_id and ``toxic``, 0 or 1."""
        ensure_checkpoint_dir(documents.sparkSession)
        labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"),
                               F.col("toxic").cast("double").alias("label")).dropna()
        share = min(1.0, training_documents / max(1, labels.count()))
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
        # The number of chosen labels is bounded, so they may go to every task.
        chosen = labels.where(place < share)
        texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        examples = (without_copies(texts.join(F.broadcast(chosen), "doc_id"))
                    .withColumn("third", F.pmod(F.xxhash64("doc_id", F.lit("third")), F.lit(3))))
        self.learnt = learnt_lexicon(examples.where("third = 0"))
        rest = described(examples.where("third > 0"), self.learnt).coalesce(4).checkpoint()
        kinds = {(r.third, r.label): r["count"] for r in rest.groupBy("third", "label").count()
                 .collect()}
        self.share = (sum(n for (_, label), n in kinds.items() if label) /
                      max(1, sum(kinds.values())))
        self.trees = self.scale = None
        if len(kinds) == 4:
            self.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
                rest.where("third = 1"))
            self.scale = IsotonicRegression(featuresCol="raw").fit(
                self.raw_scores(rest.where("third = 2")))

    def raw_scores(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(rows)
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop(
            "rawPrediction", "probability", "prediction")

    def score(self, documents: DataFrame) -> DataFrame:
        """``document, score``: every row as it was, in a struct, and its score."""
        rows = documents.select(F.struct("*").alias("document"), "text")
        if self.trees is None:
            return rows.select("document", F.lit(float(self.share)).alias("score"))
        scored = self.scale.transform(self.raw_scores(described(rows, self.learnt)))
        return scored.select("document", F.least(F.greatest(
            F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is to be toxic; a third is held out of the learning."""
    documents = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out(F.col("doc_id")))
    return (ToxicityModel(documents, labels).score(documents.select("doc_id", "text"))
            .select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
                    (F.col("score") >= REJECT_FROM).cast("int").alias("predicted")))
