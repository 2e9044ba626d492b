import corpus_pipeline
from corpus_tables import DOCUMENTS
from pyspark.sql import functions as F


def test_every_stage_on_odd_rows(spark, data_dir):
    # Made-up rows beside the copy of the tables that has nulls and repeated rows.
    base = f"{data_dir}/odd"
    more = spark.createDataFrame([(None, "a\nb\nc", None, None, None), (-5, "x " * 30_000, None, "s", 1)],
                                 DOCUMENTS)
    docs = spark.read.parquet(f"{base}/documents.parquet").unionByName(more).withColumn(
        "score", F.lit("clash"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, base).checkpoint()
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= docs.count() * 2, name
        assert stage(spark, docs.limit(0), base).count() == 0, name
        docs = left
    assert corpus_pipeline.tokens(spark, docs, base).count() == docs.count()


def test_decisions_take_effect(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    lines = corpus_pipeline.without_repeated_lines(spark, docs, base)
    assert lines.where("length(text) <> n_chars").count() == docs.where(
        "length(text) <> n_chars").count()
    once = corpus_pipeline.without_near_duplicates(spark, docs, base)
    assert once.count() == once.select("text").distinct().count() < docs.count()
    final = corpus_pipeline.run(spark, base)
    assert final.where("n_tokens <> size(token_ids)").count() == 0 < final.count()
