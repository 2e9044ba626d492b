import duckdb
import pytest
from corpus_tables import DOCUMENTS, by_id, documents
from pyspark.sql import functions as F

from callweave.llm import exact_copies


def test_largest_id_of_equal_texts_stays(spark):
    got = by_id(exact_copies.find_copies(documents(spark, ["a", "b", "a", "A", "", None, "a "])))
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        0: (2, 2, False), 1: (1, 1, True), 2: (2, 2, True), 3: (3, 1, True),
        4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True)}


@pytest.mark.parametrize("runs,fan_in", [(1, 2), (5, 2), (64, 8), (10, 16)])
def test_every_tree_gives_one_survivor(spark, runs, fan_in):
    table = documents(spark, ["same"] * 200 + ["other"] * 3).repartition(runs)
    got = exact_copies.find_copies(table, "smallest", fan_in)
    assert sorted((r.doc_id, r.group_size) for r in got.where("kept").collect()) == [
        (0, 200), (200, 3)]


def test_runs_are_merged_in_order(spark):
    level = spark.range(9).selectExpr(
        "unhex(sha2(string(id % 3), 256)) AS digest", "1 AS n_bytes", "id % 3 AS second_hash",
        "int(id) AS run", "id AS keep_id", "1L AS group_size")
    merged = exact_copies.merge_runs(level, "smallest", 9)
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortAggregate") == 2 and "HashAggregate" not in plan
    assert sorted((r.run, r.keep_id, r.group_size) for r in merged.collect()) == [
        (0, 0, 3), (0, 1, 3), (0, 2, 3)]


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_a_row_with_an_id_stays(spark, keep):
    table = documents(spark, ["x", "x"]).union(spark.createDataFrame([(None, "x", None, None, None)], DOCUMENTS))
    got = exact_copies.find_copies(table, keep).where("kept").collect()
    assert [r.keep_id for r in got] == [1 if keep == "largest" else 0]


def test_very_long_text(spark):
    long = "word " * 1_000_000
    got = by_id(exact_copies.find_copies(documents(spark, [long, long + "x", long])))
    assert [got[i].keep_id for i in range(3)] == [2, 1, 2]


def test_odd_rows(spark):
    rows = [(None, "x", None, None, None), (7, "x", None, None, None), (7, "x", None, None, None),
            (None, "alone", None, None, None)]
    table = spark.createDataFrame(rows, DOCUMENTS).withColumn("run", F.lit("clash"))
    got = sorted(map(tuple, exact_copies.find_copies(table).drop("text_sha256").collect()), key=str)
    assert got == [(7, 7, 3, True), (7, 7, 3, True), (None, 7, 3, False), (None, None, 1, True)]
    assert exact_copies.find_copies(table.limit(0)).count() == 0


def test_matches_sql(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{base}/documents.parquet'")
    want = sorted(con.execute(exact_copies.DOCUMENT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_copies.document_copies(spark, base).collect())) == want
