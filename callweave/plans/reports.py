"""PageRank reports on cuts of the contact network.

The flagship report ranks the network of one month's calls touching one
district (the capital by default) and publishes three outputs:

* scores: ``(id,pagerank)`` per subscriber;
* the mean incoming call count per subscriber (published as the neighbour
  average);
* the edge list ``(src,dst)``, every network row, duplicates kept.

Ranking uses the located edges once each instead of the doubled network:
every network row appears exactly twice, and doubling every row changes
neither the transition shares nor a mean, so the results are identical for
half the work.  Every grouped variant (per month, per month and district)
runs as one PageRank over all groups, never one job per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.operators import geography as geo
from callweave.operators import graph as gr
from callweave.operators import network as net
from callweave.plans import network_jobs as nj
from callweave.sources import records as rec
from callweave.sources import sinks
from callweave.sources import tables as tab
from callweave.sources.versioned import months_in

SCORE_COLUMNS = ["id", "pagerank", "mean_incoming_calls"]


def rank_edges(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    return gr.rank_scores(edges.select(*group_cols, "src", "dst", "calls"), group_cols)


def district_scores(forward: DataFrame, district: str,
                    group_cols: list[str] | None = None) -> DataFrame:
    """Scores of the network touching ``district``, per group (default month)."""
    g = list(group_cols or ["month"])
    return rank_edges(geo.touching_district(forward, district), g)


# --------------------------------------------------------------- flagship

def district_network_scores(spark: SparkSession, base: str, month: str = nj.DEFAULT_MONTH,
                            district: str = nj.DEFAULT_DISTRICT) -> DataFrame:
    """PageRank and mean incoming calls of one month's district network."""
    forward = nj.forward_edges(spark, base).where(F.col("month") == F.lit(month))
    return district_scores(forward, district).select(*SCORE_COLUMNS)


def monthly_district_scores(spark: SparkSession, base: str,
                            district: str = nj.DEFAULT_DISTRICT) -> DataFrame:
    """The flagship scores of every month, each month ranked on its own."""
    return district_scores(nj.forward_edges(spark, base), district).select("month", *SCORE_COLUMNS)


def mean_neighbor_pagerank(spark: SparkSession, base: str, month: str = nj.DEFAULT_MONTH,
                           district: str = nj.DEFAULT_DISTRICT) -> DataFrame:
    """Mean rank of the sources of each subscriber's incoming network rows."""
    edges = (geo.touching_district(nj.forward_edges(spark, base), district)
             .where(F.col("month") == F.lit(month)).select("month", "src", "dst").checkpoint())
    ranks = gr.pagerank(edges, ["month"])
    return gr.mean_neighbor_pagerank(edges, ranks, ["month"]).select("id", "mean_neighbor_pagerank")


def score_tuple_lines(spark: SparkSession, base: str, month: str = nj.DEFAULT_MONTH,
                      district: str = nj.DEFAULT_DISTRICT) -> DataFrame:
    """``(id,pagerank)`` text of the flagship scores, as the job writes them."""
    scores = district_network_scores(spark, base, month, district)
    return sinks.score_lines(scores.select("id", "pagerank"), "pagerank")


# ---------------------------------------------------- other network cuts

def per_district_internal_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every listed district's internal network, per month."""
    return rank_edges(per_district_internal_edges(spark, base, forward_only=True),
                   ["month", "district"]).select("month", "district", *SCORE_COLUMNS)


def per_district_internal_edges(spark: SparkSession, base: str, forward_only: bool = False,
                                on_malformed: str = "drop") -> DataFrame:
    """Rows with both ends at home in the same listed district, per month."""
    districts = rec.district_list(tab.read_districts(spark, base))
    rows = nj.forward_edges(spark, base, on_malformed)
    if not forward_only:
        rows = net.contact_network(rows)
    inside = (geo.same_district(rows)
              .withColumn("district", F.col("src_district"))
              .join(districts, "district", "left_semi"))
    return inside


def per_district_internal_edge_lists(spark: SparkSession, base: str) -> DataFrame:
    return per_district_internal_edges(spark, base).select("month", "district", "src", "dst")


def province_inbound_pagerank(spark: SparkSession, base: str,
                              province: str = nj.DEFAULT_PROVINCE) -> DataFrame:
    """Scores of the calls into a province; one-way rows make sources and sinks."""
    rows = geo.to_province(nj.forward_edges(spark, base), province)
    return rank_edges(rows, ["month"]).select("month", *SCORE_COLUMNS)


def outside_province_pagerank(spark: SparkSession, base: str,
                              province: str = nj.DEFAULT_PROVINCE) -> DataFrame:
    rows = geo.outside_province(nj.forward_edges(spark, base), province)
    return rank_edges(rows, ["month"]).select("month", *SCORE_COLUMNS)


def contact_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every located subscriber over the whole monthly network."""
    return rank_edges(nj.forward_edges(spark, base), ["month"]).select("month", *SCORE_COLUMNS)


def home_district_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """Scores over calls within a home district, all districts in one graph."""
    rows = geo.same_district(nj.forward_edges(spark, base))
    return rank_edges(rows, ["month"]).select("month", *SCORE_COLUMNS)


def mean_incoming_calls(spark: SparkSession, base: str) -> DataFrame:
    """Mean call count of each subscriber's incoming network rows, per month."""
    return gr.mean_incoming_calls(nj.network(spark, base), ["month"])


# ----------------------------------------------------------- report jobs

def write_district_report(spark: SparkSession, base: str, out_root: str,
                          month: str = nj.DEFAULT_MONTH,
                          district: str = nj.DEFAULT_DISTRICT,
                          on_malformed: str = "fail",
                          quarantine_path: str | None = None) -> DataFrame:
    """Run the flagship job for one month and write its three outputs.

    Outputs go to ``<out_root>/<month>/{scores,mean_incoming_calls,edge_list}``
    and replace the month's earlier outputs.  Call and home lines with fewer
    than four fields stop the job (quoting the line) unless ``on_malformed='drop'``;
    with ``quarantine_path`` they are written there instead (``nj.quarantine``).
    Returns the scores.
    """
    lines = tab.read_calls(spark, base).where(F.col("month") == F.lit(month))
    if quarantine_path:
        nj.quarantine(spark, base, quarantine_path, month)
        on_malformed = "drop"
    calls = rec.calls(lines, on_malformed=on_malformed)
    homes = rec.parse_home_locations(
        tab.read_homes(spark, base).where(F.col("month") == F.lit(month)), on_malformed)
    forward = (geo.touching_district(
        net.forward_located_edges(net.unordered_pair_counts(calls), homes), district)
        .checkpoint())
    scores = rank_edges(forward, ["month"]).checkpoint()
    out = f"{out_root.rstrip('/')}/{month}"
    sinks.write_tuples(sinks.score_lines(scores.select("id", "pagerank"), "pagerank"),
                       f"{out}/scores")
    sinks.write_tuples(sinks.score_lines(scores.select("id", "mean_incoming_calls")
                                         .where(F.col("mean_incoming_calls").isNotNull()),
                                         "mean_incoming_calls"), f"{out}/mean_incoming_calls")
    sinks.write_tuples(sinks.edge_lines(net.doubled(forward.select("src", "dst"))),
                       f"{out}/edge_list")
    return scores.select(*SCORE_COLUMNS)


def report_lines(forward: DataFrame, scores: DataFrame) -> dict[str, DataFrame]:
    """The text of the three monthly outputs, by name: ``month`` and ``line``."""
    means = scores.select("month", "id", "mean_incoming_calls").where(
        F.col("mean_incoming_calls").isNotNull())
    lines = {"scores": sinks.score_lines(scores.select("month", "id", "pagerank"), "pagerank"),
             "mean_incoming_calls": sinks.score_lines(means, "mean_incoming_calls"),
             "edge_list": sinks.edge_lines(net.doubled(forward.select("month", "src", "dst")))}
    return {name: text.select("month", "line") for name, text in lines.items()}


def write_per_district_reports(spark: SparkSession, base: str, out_root: str,
                               on_malformed: str = "fail") -> DataFrame:
    """Scores, averages and edge lists per month and listed district.

    The output of every month of the call table is replaced in full: a district
    or a month that no longer has calls of its own leaves nothing behind.
    """
    months = months_in(tab.read_calls(spark, base))
    forward = per_district_internal_edges(spark, base, forward_only=True,
                                          on_malformed=on_malformed).checkpoint()
    scores = rank_edges(forward, ["month", "district"]).checkpoint()
    root = out_root.rstrip("/")
    parts = ["month", "district"]
    means = scores.select(*parts, "id", "mean_incoming_calls").where(
        F.col("mean_incoming_calls").isNotNull())
    sinks.write_tuples_by_month(sinks.score_lines(scores.select(*parts, "id", "pagerank"),
                                                  "pagerank"), f"{root}/scores", ["district"], months)
    sinks.write_tuples_by_month(sinks.score_lines(means, "mean_incoming_calls"),
                                f"{root}/mean_incoming_calls", ["district"], months)
    sinks.write_tuples_by_month(sinks.edge_lines(net.doubled(forward.select(*parts, "src", "dst"))),
                                f"{root}/edge_list", ["district"], months)
    return scores.select(*parts, *SCORE_COLUMNS)
