"""Physical plans stay on the JVM, never pair everything, and prune the scans."""

import pytest
from pyspark.sql import functions as F

from callweave.operators import geography as geo
from callweave.plans import network_jobs, quality

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_and_columns_reach_the_scans(spark, data_dir, capsys):
    forward = network_jobs.forward_edges(spark, f"{data_dir}/sf0.001")
    cut = geo.touching_district(forward.where(F.col("month") == "0604"), "Mukora")
    cut.explain("formatted")
    text = capsys.readouterr().out
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len(pushed) >= 2
    assert all("EqualTo(month,0604)" in line for line in pushed)
    assert all(line == "ReadSchema: struct<line:string,month:string>" for line in schemas)


def test_top_k_is_limited_per_task(spark, data_dir):
    scores = spark.createDataFrame([("0601", f"L{i:08d}", float(i % 97)) for i in range(500)],
                                   "month string, id string, pagerank double")
    from pyspark.sql import Window
    order = Window.partitionBy("month").orderBy(F.col("pagerank").desc(), F.col("id"))
    top = scores.withColumn("rank_pos", F.row_number().over(order)).where("rank_pos <= 10")
    assert "WindowGroupLimit" in plan_text(top)
    assert top.count() == 10


@pytest.mark.parametrize("rows_per_bucket", [200_000, 1])
def test_a_pagerank_round_shuffles_only_its_messages(spark, rows_per_bucket):
    from callweave.operators import graph as gr
    edges = spark.createDataFrame([("m", "a", "b"), ("m", "a", "c"), ("m", "b", "a"),
                                   ("m", "c", "a")], "month string, src string, dst string")
    t = gr.prepare_transitions(edges, ["month"], rows_per_bucket)
    with gr._fixed_partitioning(spark):
        start = gr.start_deltas(t)
        text = plan_text(gr.next_deltas(start, t))
    # Only the messages move; a split run also places the fanned-out frontier.
    assert text.count("Exchange") == (1 if t.hot is None else 2)


def test_undirected_rows_hold_each_id_once(spark):
    from callweave.operators import graph as gr
    rows = [(1, "b", "a"), (2, "a", "b"), (3, "c", "c"), (4, None, "d"), (5, "e", None), (0, "f", "g")]
    found = gr.undirected_edges(spark.createDataFrame(rows, "seq int, src string, dst string"), ["seq"])
    # The first row of a pair is kept as a struct: it names the orientation, not the ids again.
    assert "src, src#" not in found._jdf.queryExecution().optimizedPlan().toString()
    kept = {(r.src, r.dst) for r in found.collect()}
    assert kept == {("b", "a"), ("c", "c"), (None, "d"), ("e", None), ("f", "g")}
