"""Written reports read back to the same numbers; the model scores held-out months."""

from pyspark.sql import functions as F

from callweave.plans import  network_jobs, reports


def read_tuples(spark, path):
    lines = spark.read.text(path)
    body = F.regexp_replace("value", "^\\(|\\)$", "")
    return lines.select(F.regexp_extract(body, "^(.*),[^,]*$", 1).alias("id"),
                        F.regexp_extract(body, ",([^,]*)$", 1).cast("double").alias("value"))


def test_district_report_round_trip_and_rerun(spark, data_dir, tmp_path):
    base, out = f"{data_dir}/sf0.001", str(tmp_path / "reports")
    scores = reports.write_district_report(spark, base, out, on_malformed="drop")
    reports.write_district_report(spark, base, out, on_malformed="drop")
    back = {r.id: r.value for r in read_tuples(spark, f"{out}/0604/scores").collect()}
    want = {r.id: r.pagerank for r in scores.collect()}
    assert back.keys() == want.keys()
    assert all(abs(back[k] - want[k]) <= 1e-9 * want[k] for k in want)
    edges = spark.read.text(f"{out}/0604/edge_list")
    assert edges.count() == network_jobs.district_network_edge_list(spark, base).count()
    means = read_tuples(spark, f"{out}/0604/mean_incoming_calls").count()
    assert means == scores.where(F.col("mean_incoming_calls").isNotNull()).count()


def test_quarantine_instead_of_failure(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.01"
    out, quarantine = str(tmp_path / "r"), str(tmp_path / "q")
    reports.write_district_report(spark, base, out, quarantine_path=quarantine)
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() > 0
    assert rejected.where(F.col("n_fields") >= 4).count() == 0
