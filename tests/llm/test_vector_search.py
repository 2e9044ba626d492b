import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from callweave.llm import vector_search


def brute_force(vectors, k=5, every=5):
    """Every product of whole numbers, exactly."""
    whole = {i: [int(np.floor(np.float64(np.float32(x)) * 256)) for x in v]
             for i, v in vectors.items()}
    rows = []
    for q in (i for i in whole if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i)
                        for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        rows += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(rows)


def search(spark, rows, **settings):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_products(table.withColumn("row", F.lit("clash")),
                                       F.col("vec_id") % 5 == 0, **settings)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("kind", ["equal lengths", "many lengths", "clusters", "one vector"])
def test_same_as_brute_force(spark, kind):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)) * 0.3
    if kind == "equal lengths":
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    elif kind == "many lengths":
        vectors *= rng.pareto(1, 400)[:, None]
    elif kind == "clusters":
        vectors = vectors[rng.integers(0, 30, 400)] + rng.normal(size=(400, 8)) * 0.01
    else:
        vectors[50:350] = vectors[0]
    vectors = {i: v.tolist() for i, v in enumerate(vectors)}
    assert search(spark, list(vectors.items()), rows_per_bucket=16) == brute_force(vectors)


def test_odd_rows(spark):
    good = {0: [1.0, 2.0], 1: [0.5, -1.0], 5: [0.0, 0.0], 6: [1e30, 1.0], 10: [1.0], 11: []}
    bad = {15: None, 20: [None, 1.0], 25: [float("nan"), 1.0], 2: [float("inf"), 0.0]}
    rows = [*good.items(), *bad.items(), (0, [1.0, 2.0]), (None, [1.0, 1.0])]
    got = search(spark, rows)
    top = 2**63 - 1
    assert [r for r in got if r[0] == 0] == [(0, 1, 6, top), (0, 2, 5, 0), (0, 3, 1, -98304)]
    assert [r[2:] for r in got if r[0] == 5] == [(0, 0), (1, 0), (6, 0)]
    assert {r[0] for r in got} == {0, 5}
    assert search(spark, [(0, None)]) == []


def test_matches_sql(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{base}/embeddings.parquet'")
    want = sorted(con.execute(vector_search.NEAREST_EMBEDDINGS_SQL).fetchall())
    assert sorted(map(tuple, vector_search.nearest_embeddings(spark, base).collect())) == want
