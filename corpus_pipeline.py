"""From raw documents to training tokens.

    toxicity         documents that the toxicity model rejects go
    line_dedup       lines of passages that an earlier document has go
    near_duplicates  one document of each group of similar texts stays
    source_mix       documents are repeated or left out until sources have their share
    tokens           whole texts become token ids, and are decoded again as a check

Each stage takes ``(spark, docs, base)``, ``base`` being the folder of the input tables, and
its result is written before the next begins: a stage that fails can be repeated alone.  All
stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm import byte_pair, line_windows, ngram_join, source_mix, toxicity
from callweave.session import scratch_dir


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents scored below the limit; the model learns from ``base``'s labelled ones."""
    model = toxicity.ToxicityModel(spark.read.parquet(f"{base}/documents.parquet"),
                                   spark.read.parquet(f"{base}/labels.parquet"))
    return model.score(docs).where(F.col("score") < toxicity.REJECT_FROM).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that earlier ones have; those left empty by this go."""
    cleaned = line_windows.drop_repeated_lines(docs).where(
        (F.col("n_removed") == 0) | (F.trim("text") != ""))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") == 0, F.col("document.n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose word n-grams are much the same, and all others."""
    return ngram_join.one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as their source's weight asks for: not at all, once or twice."""
    return source_mix.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens, decoded_sha256``."""
    pairs = byte_pair.load()
    return byte_pair.decode_tokens(byte_pair.encode_texts(docs, pairs), pairs).select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("source_mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``base``'s documents, each written to the shared folder and read again."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
