"""The located contact network and the call counts it is built from.

Everything here is keyed by ``month``: a month's calls are only ever located
with that month's home locations.

Shape of the work
-----------------
The central aggregate is :func:`unordered_pair_counts`: one hash aggregation
(partial on the map side, final after one shuffle) that counts, for every
unordered pair {lo, hi}, the calls lo→hi and hi→lo.  Directed counts, the
bag union of both directions, the pair-shape profile and the located network
are all derived from it without another pass over the raw calls.

The located network joins that (half-sized) unordered table to home locations
twice, once per end, and only then explodes both orientations.  Both joins
are equi-joins on (month, id); adaptive execution splits the partition of a
hot subscriber (a bulk sender, a care line) instead of leaving one task with
a third of the rows.  Locations grow with the subscriber base, so they are
never forced into a broadcast; adaptive execution broadcasts them only when
their measured size is small.

Multiplicity (it decides PageRank, so it is kept exactly):

* a pair with n calls one way and m the other gives rows with n and with m
  in both orientations, merged into one when n = m;
* each row of the network appears exactly twice;
* a party with k home locations multiplies the rows by k; an unlocated party
  removes the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NETWORK_COLUMNS = ["month", "src", "dst", "calls", "src_district", "src_province",
                   "dst_district", "dst_province"]


def unordered_pair_counts(calls: DataFrame) -> DataFrame:
    """Calls per month and unordered pair: ``month, lo, hi, n_lo_hi, n_hi_lo``.

    ``lo`` is the smaller id in code-point order.  A self-call counts in
    ``n_lo_hi`` only.  Input: ``month, src, dst`` (one row per call).
    """
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return (calls.select("month", lo.alias("lo"), hi.alias("hi"),
                         (F.col("src") == lo).alias("_fwd"))
            .groupBy("month", "lo", "hi")
            .agg(F.count_if("_fwd").alias("n_lo_hi"),
                 F.count_if(~F.col("_fwd")).alias("n_hi_lo")))


def pair_counts(calls: DataFrame) -> DataFrame:
    """Calls per month and ordered pair ``month, src, dst, calls``."""
    return directed_from_unordered(unordered_pair_counts(calls))


def directed_from_unordered(pairs: DataFrame) -> DataFrame:
    """Turn ``unordered_pair_counts`` back into one row per ordered pair."""
    both = F.array(
        F.struct(F.col("lo").alias("src"), F.col("hi").alias("dst"),
                 F.col("n_lo_hi").alias("calls")),
        F.struct(F.col("hi").alias("src"), F.col("lo").alias("dst"),
                 F.col("n_hi_lo").alias("calls")))
    return (pairs.select("month", F.explode(both).alias("e"))
            .where(F.col("e.calls") > 0)
            .select("month", "e.src", "e.dst", "e.calls"))


def received_counts(pair_counts_df: DataFrame) -> DataFrame:
    """Counts keyed by the called party first (the pair counts, swapped)."""
    return pair_counts_df.select("month", F.col("dst").alias("src"),
                                 F.col("src").alias("dst"), "calls")


def both_direction_counts(pair_counts_df: DataFrame) -> DataFrame:
    """Bag union of caller-keyed and callee-keyed counts; nothing is summed."""
    return pair_counts_df.unionByName(received_counts(pair_counts_df))


def located_sources(pair_counts_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Both-direction counts with the source's home; distinct rows.

    The bag union holds, for an ordered pair (a, b), the count a→b and the
    count b→a; as a set that is one row when they are equal.
    """
    dist = both_direction_counts(pair_counts_df).distinct()
    loc = locations.select("month", F.col("id").alias("src"),
                           F.col("district").alias("src_district"),
                           F.col("province").alias("src_province"))
    return dist.join(loc, ["month", "src"], "inner")


def _count_set(pairs: DataFrame) -> DataFrame:
    """Distinct positive counts of each unordered pair as ``counts`` array."""
    counts = F.array_distinct(F.filter(F.array("n_lo_hi", "n_hi_lo"), lambda c: c > 0))
    return pairs.select("month", "lo", "hi", counts.alias("counts"))


def forward_located_edges(pairs: DataFrame, locations: DataFrame) -> DataFrame:
    """The set of located edges: both ends' homes attached, each row once.

    ``pairs`` is :func:`unordered_pair_counts`.  The result is closed under
    swapping the two ends together with their homes.
    """
    loc = locations.select("month", "id", "district", "province")
    lo_loc = loc.select("month", F.col("id").alias("lo"),
                        F.col("district").alias("lo_district"),
                        F.col("province").alias("lo_province"))
    hi_loc = loc.select("month", F.col("id").alias("hi"),
                        F.col("district").alias("hi_district"),
                        F.col("province").alias("hi_province"))
    located = (_count_set(pairs)
               .join(lo_loc, ["month", "lo"], "inner")
               .join(hi_loc, ["month", "hi"], "inner"))
    forward = F.struct(F.col("lo").alias("src"), F.col("hi").alias("dst"),
                       F.col("lo_district").alias("src_district"),
                       F.col("lo_province").alias("src_province"),
                       F.col("hi_district").alias("dst_district"),
                       F.col("hi_province").alias("dst_province"))
    backward = F.struct(F.col("hi").alias("src"), F.col("lo").alias("dst"),
                        F.col("hi_district").alias("src_district"),
                        F.col("hi_province").alias("src_province"),
                        F.col("lo_district").alias("dst_district"),
                        F.col("lo_province").alias("dst_province"))
    # A self pair located at (x, y) already has its mirror image (y, x) among
    # the located rows, so it keeps one orientation only.
    orientations = F.when(F.col("lo") == F.col("hi"), F.array(forward)) \
                    .otherwise(F.array(forward, backward))
    return (located
            .select("month", F.explode("counts").alias("calls"),
                    orientations.alias("_o"))
            .select("month", "calls", F.explode("_o").alias("e"))
            .select("month", "e.src", "e.dst", "calls", "e.src_district",
                    "e.src_province", "e.dst_district", "e.dst_province"))


def doubled(rows: DataFrame) -> DataFrame:
    """Every row exactly twice (a narrow generate; no second scan)."""
    return (rows.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("_copy"))
            .drop("_copy"))


def contact_network(forward_edges: DataFrame) -> DataFrame:
    """The mirrored network: every located edge exactly twice."""
    return doubled(forward_edges.select(*NETWORK_COLUMNS))


def build_network(calls: DataFrame, locations: DataFrame) -> DataFrame:
    """Raw calls (``month, src, dst``) and homes to the doubled contact network."""
    return contact_network(forward_located_edges(unordered_pair_counts(calls), locations))


def network_vertices(edges: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Every id at either end of an edge row, once per group."""
    g = list(group_cols or [])
    return (edges.select(*g, F.explode(F.array("src", "dst")).alias("id"))
            .distinct())


def pair_profile(pairs: DataFrame) -> DataFrame:
    """Per month, the count of self, one-way, and reciprocal pairs by equality."""
    self_pair = F.col("lo") == F.col("hi")
    both = (F.col("n_lo_hi") > 0) & (F.col("n_hi_lo") > 0)
    return (pairs.groupBy("month").agg(
        F.count_if(self_pair).alias("self_pairs"),
        F.count_if(~self_pair & ~both).alias("one_way_pairs"),
        F.count_if(~self_pair & both & (F.col("n_lo_hi") == F.col("n_hi_lo")))
        .alias("reciprocal_equal_pairs"),
        F.count_if(~self_pair & both & (F.col("n_lo_hi") != F.col("n_hi_lo")))
        .alias("reciprocal_unequal_pairs")))
