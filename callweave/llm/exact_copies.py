"""Exact duplicates: a tree merge of sorted digest runs.

Every partition of the input becomes a run: its texts' digests in order, one entry per
text with the identifier that survives and the number of rows it stands for.  Runs then
merge ``fan_in`` at a time, round after round, until one is left.  A merged run is cut by
digest over all tasks, so that the last one is no single task's work.  The answer travels
back by (text, run): the copies of one text, even a third of all rows, stay spread over
all runs and no task ever holds them together.

Only digests move.  Two rows count as copies when their SHA-256, their length and
a second, unrelated hash all agree.

Defined cases: a null text equals an empty one; rows without ``doc_id`` count in
``group_size`` and are kept only if no copy has an id; a row repeated with its
``doc_id`` gives the same answer each time; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.session import ensure_checkpoint_dir

FAN_IN = 16
TEXT_KEY = ["digest", "n_bytes", "second_hash"]


def digest_rows(documents: DataFrame) -> DataFrame:
    """``doc_id``, the three parts of the text key and the run of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("second_hash"),
        F.spark_partition_id().alias("run"))


def merge_runs(level: DataFrame, keep: str, fan_in: int) -> DataFrame:
    """Merge every ``fan_in`` neighbouring runs, keeping one entry per text.

    Spark has no hash table for survivors that are structs.  It sorts the entries of each task,
    folds equal neighbours, exchanges the shorter runs and merges them the same way.
    """
    if keep == "largest":
        survivor = F.max(F.struct(F.col("keep_id").isNotNull(), "keep_id"))
    else:
        survivor = F.min(F.struct(F.col("keep_id").isNull(), "keep_id"))
    return (level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", *TEXT_KEY)
            .agg(survivor.getField("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))


def find_copies(documents: DataFrame, keep: str = "largest", fan_in: int = FAN_IN) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    ``keep`` says whose row stays of equal texts: the ``largest`` or the
    ``smallest`` doc_id.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    ensure_checkpoint_dir(documents.sparkSession)
    rows = digest_rows(documents).checkpoint()
    leaves = merge_runs(rows.select(*TEXT_KEY, "run", F.col("doc_id").alias("keep_id"),
                                    F.lit(1).cast("long").alias("group_size")), keep, 1)
    root, width = leaves, (rows.agg(F.max("run")).first()[0] or 0) + 1
    while width > 1:
        root, width = merge_runs(root, keep, fan_in), -(-width // fan_in)
    repeated = root.where("group_size > 1").drop("run")
    answers = leaves.select(*TEXT_KEY, "run").join(repeated, TEXT_KEY)
    return (rows.join(answers, [*TEXT_KEY, "run"], "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.lower(F.hex("digest")).alias("text_sha256"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat another's whole text, and which copy stays."""
    return find_copies(spark.read.parquet(f"{base}/documents.parquet"))


DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
