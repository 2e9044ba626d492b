"""Exact top-k inner products, with norm-bucketed retrieval.

Vectors are ordered by length and packed into buckets of neighbours in that order.
The bucket of the longest vectors answers every query first; the k-th score found
there is the query's threshold from then on.  For each other bucket the threshold
becomes a cosine that a vector of the bucket must reach to matter:

* above 1, the bucket is skipped;
* from ``COORDINATE_FROM`` on, the query's largest coordinate tells in which narrow
  range a vector's same coordinate must lie, and only those are multiplied;
* below, the vectors long enough to reach the threshold are multiplied.

What remains is verified by its exact product.  Queries are packed into blocks, and
blocks and buckets meet in a grid of cells: a row of either side is copied along one
side of the grid, so neither is ever gathered in one place.

Defined cases: vectors that are null, or hold null or a non-finite component, take
no part, nor do rows without ``vec_id``; rows that share a ``vec_id`` count once, with
the smallest of their vectors; only vectors of the same dimension are compared; equal
scores rank by smaller ``vec_id``; products beyond a long end at its limits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.session import ensure_checkpoint_dir

K = 5
SCALE = 256
QUERY_EVERY = 50
ROWS_PER_BUCKET = 1024
COORDINATE_FROM = 0.9
# Rounding of norms and cosines never excludes a vector that is this close.
SLACK = 1e-9
EXACT_BELOW = 2.0**53
PACKED = "dimension int, longest double, ids binary, vectors binary"
HITS = "query_id long, vec_id long, score long"


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector, length``: components floor(scale * x), held as doubles."""
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    scaled = lambda x: x.cast("double") * scale
    # floor() returns a long; doubles beyond its range are whole numbers already.
    whole = F.transform("embedding", lambda x: F.when(F.abs(scaled(x)) >= EXACT_BELOW, scaled(x))
                        .otherwise(F.floor(scaled(x)).cast("double")))
    return (embeddings.where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0),
                                                     lambda total, x: total + x * x))))


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors in order of length, ``rows`` to a row; a row has one dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimension = batch["dimension"].to_numpy()
            starts = np.flatnonzero(np.diff(dimension, prepend=-1))
            for first, end in zip(starts, [*starts[1:], len(dimension)]):
                for start in range(first, end, rows):
                    part = batch.slice(start, min(rows, end - start))
                    yield pa.RecordBatch.from_pydict({
                        "dimension": pa.array([dimension[start]], pa.int32()),
                        "longest": [part["length"][0].as_py()],
                        "ids": [part["vec_id"].to_numpy().tobytes()],
                        "vectors": [part["vector"].flatten().to_numpy().tobytes()]})

    order = ["dimension", F.desc("length"), "vec_id"]
    return (vectors.select(F.size("vector").alias("dimension"), "length", "vec_id", "vector")
            .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, PACKED))


def matrix(ids: bytes, vectors: bytes, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), dimension)


def products(query: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products as longs; ``bound`` is the product of the largest lengths."""
    if bound < EXACT_BELOW:
        return (vectors @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(query, v)) for v in vectors]
    return np.array([max(-2**63, min(2**63 - 1, x)) for x in exact], np.int64)


def candidates(query: np.ndarray, length: float, threshold: float, vectors: np.ndarray,
               lengths: np.ndarray, by_coordinate) -> np.ndarray | slice:
    """Rows of a bucket that may reach the threshold; rows are in order of length."""
    if threshold <= 0 or length == 0:
        return slice(None)
    cosine = threshold / (length * lengths[0]) if lengths[0] else math.inf
    if cosine > 1 + SLACK:
        return slice(0)
    if cosine < COORDINATE_FROM:
        return slice(int(np.searchsorted(-lengths, -threshold / length * (1 - SLACK), "right")))
    # Angles: a vector within ``reach`` of the query, which is ``own`` from an axis,
    # is between own - reach and own + reach from that axis.
    focus = int(np.argmax(np.abs(query)))
    own, reach = math.acos(max(-1.0, min(1.0, query[focus] / length))), math.acos(min(cosine, 1.0))
    order, values = by_coordinate(focus)
    low = math.cos(min(math.pi, own + reach)) - math.sqrt(SLACK)
    high = math.cos(max(0.0, own - reach)) + math.sqrt(SLACK)
    return order[np.searchsorted(values, low):np.searchsorted(values, high, "right")]


def best_of_bucket(queries, vectors, thresholds: np.ndarray, k: int):
    """For each query of a block, its k best rows of a bucket that reach the threshold."""
    (query_ids, block), (ids, bucket) = queries, vectors
    block_lengths, lengths = (np.sqrt((m * m).sum(axis=1)) for m in (block, bucket))
    sorted_by: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def by_coordinate(focus: int):
        if focus not in sorted_by:
            values = bucket[:, focus] / np.maximum(lengths, 1e-300)
            order = np.argsort(values)
            sorted_by[focus] = order, values[order]
        return sorted_by[focus]

    for query_id, query, length, threshold in zip(query_ids, block, block_lengths, thresholds):
        rows = candidates(query, length, threshold, bucket, lengths, by_coordinate)
        near = ids[rows]
        scores = products(query, bucket[rows], length * lengths[0] if len(near) else 0)
        keep = (scores >= threshold) & (near != query_id)
        near, scores = near[keep], scores[keep]
        if len(near) > k:
            reach = np.partition(scores, -k)[-k]
            near, scores = near[scores >= reach], scores[scores >= reach]
        best = np.lexsort((near, -scores))[:k]
        yield int(query_id), near[best], scores[best]


def meet(blocks: DataFrame, buckets: DataFrame, n_blocks: int, n_buckets: int) -> DataFrame:
    """Every block beside every bucket of its dimension, dealt over a grid of cells."""
    cells = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = max(1, min(n_blocks, round(math.sqrt(cells * n_blocks / max(1, n_buckets)))))
    rows = max(1, min(n_buckets, -(-cells // columns)))
    along = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    blocks = blocks.withColumn("column", place(columns)).withColumn("row", along(rows))
    buckets = (buckets.withColumnsRenamed({"ids": "bucket_ids", "vectors": "bucket_vectors"})
               .withColumn("row", F.pmod(F.xxhash64("bucket_ids"), F.lit(rows)).cast("int"))
               .withColumn("column", along(columns)))
    return blocks.drop("longest").join(buckets, ["dimension", "row", "column"])


def top_products(embeddings: DataFrame, is_query, k: int = K, scale: int = SCALE,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other rows of each query row.

    ``is_query`` is a condition on ``vec_id``.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vectors = integer_vectors(embeddings, scale).checkpoint()
    buckets = packed(vectors, rows_per_bucket).checkpoint()
    blocks = packed(vectors.where(is_query), rows_per_bucket).checkpoint()
    n_buckets, n_blocks = buckets.count(), blocks.count()
    longest = (buckets.groupBy("dimension")
               .agg(F.max_by(F.struct("longest", "ids", "vectors"), "longest").alias("bucket"))
               .select("dimension", "bucket.*"))

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries = matrix(row["ids"], row["vectors"], row["dimension"])
                bucket = matrix(row["bucket_ids"], row["bucket_vectors"], row["dimension"])
                none = np.full(len(queries[0]), -math.inf)
                found = [float(scores[-1]) if len(scores) == k else -math.inf
                         for _, _, scores in best_of_bucket(queries, bucket, none, k)]
                yield pa.RecordBatch.from_pydict({
                    "dimension": pa.array([row["dimension"]], pa.int32()), "ids": [row["ids"]],
                    "vectors": [row["vectors"]], "thresholds": [np.array(found).tobytes()]})

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries = matrix(row["ids"], row["vectors"], row["dimension"])
                bucket = matrix(row["bucket_ids"], row["bucket_vectors"], row["dimension"])
                reach = np.frombuffer(row["thresholds"], np.float64)
                found = list(best_of_bucket(queries, bucket, reach, k))
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat([q for q, _, _ in found], [len(n) for _, n, _ in found]),
                    "vec_id": np.concatenate([n for _, n, _ in found]),
                    "score": np.concatenate([s for _, _, s in found])})

    known = (meet(blocks, longest, n_blocks, 1)
             .mapInArrow(thresholds, "dimension int, ids binary, vectors binary, thresholds binary")
             .withColumn("longest", F.lit(0.0)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (meet(known, buckets, n_blocks, n_buckets).mapInArrow(hits, HITS)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(spark.read.parquet(f"{base}/embeddings.parquet"),
                        F.col("vec_id") % QUERY_EVERY == 0)


NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
  FROM embeddings
  WHERE embedding IS NOT NULL
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id,
         list_inner_product(q.vector, c.vector)::BIGINT AS score
  FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
  WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""
