"""A twelve-call graph small enough to check every number by hand.

Subscriber n is the id 'L0000000n'.  The graph holds an unequal reciprocal
pair (1, 2), an equal one (1, 3), one-way pairs, a self-call (2), a party
without a home (6) and a home without calls (7).
"""

import pytest
from pyspark.sql import functions as F

from callweave.operators import geography as geo
from callweave.operators import graph as gr
from callweave.operators import network as net


def L(n):
    return f"L0000000{n}"


CALLS = [(2, 1), (1, 2), (1, 2), (1, 3), (3, 1), (4, 1), (4, 1), (4, 1), (3, 4), (2, 2),
         (1, 6), (5, 3)]
HOMES = [(1, "Metro", "Capital"), (2, "Metro", "Capital"), (3, "Lake", "West"),
         (4, "Lake", "West"), (5, "Suburb", "Capital"), (7, "Hill", "North")]


@pytest.fixture(scope="module")
def calls(spark):
    return spark.createDataFrame([("0604", L(a), L(b)) for a, b in CALLS],
                                 "month string, src string, dst string")


@pytest.fixture(scope="module")
def homes(spark):
    return spark.createDataFrame([("0604", L(i), d, p) for i, d, p in HOMES],
                                 "month string, id string, district string, province string")


@pytest.fixture(scope="module")
def network(calls, homes):
    return net.build_network(calls, homes).cache()


def test_row_counts_through_the_network(calls, homes, network):
    counts = net.pair_counts(calls)
    assert counts.count() == 9
    assert net.both_direction_counts(counts).count() == 18
    assert net.forward_located_edges(net.unordered_pair_counts(calls), homes).count() == 13
    assert network.count() == 26
    assert geo.to_province(network, "Capital").count() == 16
    assert geo.outside_province(network, "Capital").count() == 10
    assert geo.same_district(network).count() == 14
    assert geo.within_district(network, "Metro").count() == 10
    assert geo.touching_district(network, "Metro").count() == 18


def test_network_rows_come_in_pairs_and_mirror(network):
    rows = network.groupBy(*network.columns).count()
    assert rows.where("count != 2").count() == 0
    mirrored = network.select("month", F.col("dst").alias("src"), F.col("src").alias("dst"),
                              "calls", F.col("dst_district").alias("src_district"),
                              F.col("dst_province").alias("src_province"),
                              F.col("src_district").alias("dst_district"),
                              F.col("src_province").alias("dst_province"))
    assert mirrored.exceptAll(network).count() == 0


def test_touching_network_keeps_each_edge_twice(network):
    f5 = geo.touching_district(network, "Metro").select("src", "dst", "calls")
    expected = [(1, 2, 1), (1, 2, 2), (1, 3, 1), (1, 4, 3), (2, 1, 1), (2, 1, 2), (2, 2, 1),
                (3, 1, 1), (4, 1, 3)]
    got = sorted((r.src, r.dst, r.calls) for r in f5.collect())
    assert got == sorted([(L(a), L(b), c) for a, b, c in expected] * 2)


def test_flagship_scores(network):
    f5 = geo.touching_district(network, "Metro")
    scores = {r.id: r for r in gr.rank_scores(f5, ["month"]).collect()}
    expected = {1: (1.728169, 1.75), 2: (1.234071, 1.333333), 3: (0.517221, 1.0),
                4: (0.517221, 3.0)}
    assert set(scores) == {L(i) for i in expected}
    for i, (rank, mean) in expected.items():
        assert scores[L(i)].pagerank == pytest.approx(rank, abs=1e-6)
        assert scores[L(i)].mean_incoming_calls == pytest.approx(mean, abs=1e-6)


def test_mean_neighbor_pagerank_and_degree(network):
    f5 = geo.touching_district(network, "Metro")
    ranks = gr.pagerank(f5, ["month"])
    neighbor = {r.id: r.mean_neighbor_pagerank
                for r in gr.mean_neighbor_pagerank(f5, ranks, ["month"]).collect()}
    for i, value in {1: 0.875646, 2: 1.563470, 3: 1.728169, 4: 1.728169}.items():
        assert neighbor[L(i)] == pytest.approx(value, abs=1e-6)
    degree = {r.id: r.degree for r in gr.degree(f5, ["month"]).collect()}
    assert degree == {L(1): 3, L(2): 2, L(3): 1, L(4): 1}


def test_per_district_ranks_are_not_rescaled(network):
    inside = geo.same_district(network).withColumn("district", F.col("src_district"))
    ranks = {(r.district, r.id): r.pagerank
             for r in gr.pagerank(inside, ["month", "district"]).collect()}
    assert ranks[("Metro", L(1))] == pytest.approx(0.818696, abs=1e-6)
    assert ranks[("Metro", L(2))] == pytest.approx(1.180091, abs=1e-6)
    assert ranks[("Lake", L(3))] == pytest.approx(0.999433, abs=1e-6)
    assert ranks[("Lake", L(4))] == pytest.approx(0.999433, abs=1e-6)
    assert not any(d in ("Suburb", "Hill") for d, _ in ranks)


def test_source_and_sink_chain(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    ranks = {r.id: r.pagerank for r in gr.pagerank(edges).collect()}
    assert ranks["a"] == pytest.approx(0.15)
    assert ranks["b"] == pytest.approx(0.2775)
    assert ranks["c"] == pytest.approx(0.385875)


def test_ranks_ignore_uniform_duplication(network):
    f5 = geo.touching_district(network, "Metro")
    once = {r.id: r.pagerank for r in gr.pagerank(f5, ["month"]).collect()}
    thrice = f5.unionByName(f5).unionByName(f5)
    again = {r.id: r.pagerank for r in gr.pagerank(thrice, ["month"]).collect()}
    assert once.keys() == again.keys()
    for k in once:
        assert again[k] == pytest.approx(once[k], abs=1e-12)


def test_grouped_run_equals_separate_runs(network):
    both = network.withColumn("g", F.lit("x")).unionByName(
        geo.touching_district(network, "Metro").withColumn("g", F.lit("y")))
    grouped = {(r.g, r.id): r.pagerank for r in gr.pagerank(both, ["g"]).collect()}
    alone = {r.id: r.pagerank for r in gr.pagerank(geo.touching_district(network, "Metro")).collect()}
    for k, v in alone.items():
        assert grouped[("y", k)] == pytest.approx(v, abs=1e-12)


def test_undirected_first_seen_and_degree(spark, calls):
    ordered = spark.createDataFrame(
        [(i, L(a), L(b)) for i, (a, b) in enumerate(CALLS)], "seq int, src string, dst string")
    kept = sorted((r.src, r.dst) for r in gr.undirected_edges(ordered, ["seq"]).collect())
    expected = [(2, 1), (1, 3), (4, 1), (3, 4), (2, 2), (1, 6), (5, 3)]
    assert kept == sorted((L(a), L(b)) for a, b in expected)
    degree = {r.id: r.degree for r in gr.degree(ordered).collect()}
    assert degree == {L(1): 4, L(2): 2, L(3): 3, L(4): 2, L(5): 1, L(6): 1}
    undirected = gr.undirected_edges(ordered, ["seq"])
    assert {r.id: r.degree for r in gr.degree(undirected).collect()} == degree


def test_second_home_fans_out(spark, calls, homes):
    extra = spark.createDataFrame([("0604", L(4), "Hill", "North")], homes.schema)
    assert net.build_network(calls, homes.unionByName(extra)).count() == 34


def test_colliding_ids_stay_apart(spark):
    # These two ids share a 32-bit string hash; they must remain two vertices.
    edges = spark.createDataFrame([("L71000710", "x"), ("L00721006", "x")],
                                  "src string, dst string")
    ids = {r.id for r in gr.pagerank(edges).collect()}
    assert ids == {"L71000710", "L00721006", "x"}


def test_split_hot_sources_give_the_same_ranks(network):
    f5 = geo.touching_district(network, "Metro")
    plain = {r.id: r.pagerank for r in gr.pagerank(f5, ["month"]).collect()}
    split = {r.id: r.pagerank for r in gr.pagerank(f5, ["month"], rows_per_bucket=1).collect()}
    assert plain.keys() == split.keys()
    for k in plain:
        assert split[k] == pytest.approx(plain[k], abs=1e-12)


def test_a_hot_source_is_spread_over_tasks(spark):
    edges = spark.range(4000).select(F.lit("bulk").alias("src"), F.col("id").cast("string").alias("dst"))
    edges = edges.union(edges.select("dst", "src").limit(50))
    t = gr.prepare_transitions(edges, [], rows_per_bucket=100)
    sizes = [r["count"] for r in t.heavy.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and max(sizes) < 2000
    assert t.light.where("src = 'bulk'").count() == 0


def test_rounds_read_one_row_per_source(spark):
    edges = spark.createDataFrame([("m", "a", "b"), ("m", "a", "c"), ("m", "a", "c"), ("n", "a", "b")],
                                  "month string, src string, dst string")
    t = gr.prepare_transitions(edges, ["month"])
    assert sorted((r.month, r.src, r.out_n, len(r.targets)) for r in t.light.collect()) == [
        ("m", "a", 3, 2), ("n", "a", 1, 1)]


def test_round_guard_raises(network):
    f5 = geo.touching_district(network, "Metro")
    with pytest.raises(RuntimeError, match="did not converge"):
        gr.pagerank(f5, ["month"], max_rounds=2)


def test_empty_graph_and_high_tolerance(spark):
    empty = spark.createDataFrame([], "src string, dst string")
    assert gr.pagerank(empty).count() == 0
    edges = spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")
    ranks = {r.id: r.pagerank for r in gr.pagerank(edges, tol=0.2).collect()}
    assert ranks == {"a": 0.15, "b": 0.15}


def test_edges_are_numbered_without_their_names(spark):
    rows = [("m", "a", "b", 1), ("m", "a", "b", 4), ("m", "c", "b", None), ("m", "b", "a", None)]
    edges = spark.createDataFrame(rows, "month string, src string, dst string, calls long")
    _, numbered = gr.number_vertices(gr.count_parallel(edges, ["month"])[0], ["month"])
    assert numbered.columns == ["vertex", "to", "n"]
    means = {r.id: r.mean_incoming_calls for r in gr.rank_scores(edges, ["month"]).collect()}
    assert means == {"a": None, "b": 2.5, "c": None}


@pytest.mark.parametrize("rows_per_bucket", [200_000, 100])
def test_a_round_sends_packed_rows(spark, rows_per_bucket):
    edges = spark.range(3000).select(F.lit("hub").alias("src"), F.col("id").cast("string").alias("dst"))
    t = gr.prepare_transitions(edges.union(edges.select("dst", "src")), [], rows_per_bucket)
    with gr._fixed_partitioning(spark, t.partitions):
        sent = gr.next_deltas(gr.start_deltas(t), t).groupBy(F.col("places").isNull().alias("own"))
        rows = {r.own: r["count"] for r in sent.count().collect()}
    # One row for each block, and from each block or bucket of edges one for each block it reaches.
    assert rows[True] <= t.partitions
    assert rows[False] <= t.partitions * t.packed.count() < 3000
