"""Mix a corpus from its sources to target weights, by systematic sampling.

Each source gets a target number of words.  Its documents all expect the same
number of copies, ``target / source_size``; a running sum of these expectations,
started at one random offset per source, crosses an integer boundary now and then,
and each crossing emits the document once.  Documents are passed in order of size,
so the words taken differ from the target by about one document at most.

The running sum is cut over tasks: documents are ordered over range partitions,
the number of a source's documents in earlier partitions is where a partition
starts to count.  A source with most of the corpus is spread like any other.

Targets: sources in code point order (null last) take the ``weights`` in turn and
share ``share`` times the words of all; no target exceeds ``cap`` times its
source's words, and what is cut off is shared among the others by weight.

Defined cases: a null or empty text has size 0 and may be taken at no cost; a source
without words has target 0; null is a source of its own; rows that repeat a
``doc_id`` or have none are sampled one by one; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.llm.words import word_count
from callweave.session import ensure_checkpoint_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
CAP = 2.0
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   cap: float = CAP) -> DataFrame:
    """``source, source_size, target``: one row per source.

    Sources fill like vessels of different height: in order of ``cap / weight``,
    ``level`` is what a unit of weight would get if all earlier ones were full; the
    first that isn't filled by its level fixes the level of all later ones.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(cap))
    by_height = Window.orderBy("height", F.asc_nulls_last("source"))
    earlier = by_height.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = (F.sum("source_size").over(everyone) * F.lit(float(share))
            - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
    weight_left = (F.sum("weight").over(everyone)
                   - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return (sources.withColumn("weight", weight).withColumn("most", most)
            .withColumn("height", F.col("most") / F.col("weight"))
            .withColumn("level", left / weight_left)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("height"), F.col("level")))
                        .over(everyone))
            .select("source", "source_size",
                    F.least("most", F.col("weight") * F.col("level")).alias("target")))


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
             cap: float = CAP, seed: int = SEED) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row."""
    ensure_checkpoint_dir(documents.sparkSession)
    sizes = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                             word_count("text").alias("size")).checkpoint()
    ordered = (sizes.repartitionByRange("source", "size", "doc_id")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (ordered.groupBy("source", "part").agg(F.count(F.lit(1)).alias("rows"))
              .select("source", "part",
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    targets = source_targets(sizes, weights, share, cap)
    per_part = (starts.alias("s")
                .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
                .select("s.source", "part", "start", "source_size", "target",
                        offset_of("s.source", seed).alias("offset"),
                        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
                        .alias("expected")))
    in_part = Window.partitionBy("source", "part").orderBy("size", "doc_id")
    rank = F.col("start") + F.col("place")
    crossed = (F.floor(F.col("offset") + rank * F.col("expected"))
               - F.floor(F.col("offset") + (rank - 1) * F.col("expected")))
    placed = ordered.withColumn("place", F.row_number().over(in_part))
    return (placed.alias("d")
            .join(per_part.alias("p"), (F.col("d.part") == F.col("p.part"))
                  & F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "d.source", "size", "source_size", "target",
                    crossed.cast("long").alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def offset_of(source: str, seed: int):
    """One offset in [0, 1) per source; few binary digits keep whole sums exact."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(1 << 20)) / F.lit(1 << 20)


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as it was taken, with all its columns.

    Rows that repeat a ``doc_id`` divide the copies of that id evenly.
    """
    copies = (plan_mix(documents, **settings).groupBy("doc_id")
              .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.struct("*").alias("document"))
    nth = F.row_number().over(Window.partitionBy("r.doc_id").orderBy(F.lit(1)))
    share = (F.floor(F.col("copies") * F.col("nth") / F.col("rows"))
             - F.floor(F.col("copies") * (F.col("nth") - 1) / F.col("rows")))
    return (rows.alias("r").join(copies.alias("c"),
                                 F.col("r.doc_id").eqNullSafe(F.col("c.doc_id")))
            .select("document", "copies", "rows", nth.alias("nth"))
            .select("document", F.explode(F.array_repeat(F.lit(1), share.cast("int"))))
            .select("document.*"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How often each document enters the weighted mix, in words."""
    return plan_mix(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
