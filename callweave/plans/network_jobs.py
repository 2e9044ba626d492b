"""Jobs that read the landed tables and return parts of the contact network.

Every job takes the session and the folder holding the landed tables
(``<base>/call_lines.parquet`` and so on) and returns a lazy DataFrame; the
caller decides where it goes.  Parameters default to the standard
run: month ``0604``, the capital district ``Mukora``, its province
``Centre``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.operators import geography as geo
from callweave.operators import network as net
from callweave.sources import records as rec
from callweave.sources import sinks
from callweave.sources import tables as tab

DEFAULT_MONTH = "0604"
DEFAULT_DISTRICT = "Mukora"
DEFAULT_PROVINCE = "Centre"


# ------------------------------------------------------------------ inputs

def valid_calls(spark: SparkSession, base: str, on_malformed: str = "drop") -> DataFrame:
    """``month, src, dst`` of every call line with at least four fields."""
    return rec.calls(tab.read_calls(spark, base), on_malformed)


def home_locations(spark: SparkSession, base: str, on_malformed: str = "drop") -> DataFrame:
    """Distinct monthly homes of lines with at least four fields."""
    return rec.parse_home_locations(tab.read_homes(spark, base), on_malformed)


def quarantine(spark: SparkSession, base: str, path: str, month: str | None = None) -> None:
    """Write the call lines that are too short to ``path``, such home lines to ``path_homes``."""
    wanted = F.lit(True) if month is None else F.col("month") == month
    sinks.write_table(rec.rejected_call_lines(tab.read_calls(spark, base).where(wanted)), path)
    sinks.write_table(rec.rejected_location_lines(tab.read_homes(spark, base).where(wanted)),
                      f"{path.rstrip('/')}_homes")


def unordered_pairs(spark: SparkSession, base: str) -> DataFrame:
    return net.unordered_pair_counts(valid_calls(spark, base))


def forward_edges(spark: SparkSession, base: str, on_malformed: str = "drop") -> DataFrame:
    """Located edges, once each; ``on_malformed='fail'`` stops at a line that is too short."""
    return net.forward_located_edges(
        net.unordered_pair_counts(valid_calls(spark, base, on_malformed)),
        home_locations(spark, base, on_malformed))


def network(spark: SparkSession, base: str, on_malformed: str = "drop") -> DataFrame:
    """The doubled, located contact network of every month."""
    return net.contact_network(forward_edges(spark, base, on_malformed))


# ------------------------------------------------------------ call counts

def monthly_pair_call_counts(spark: SparkSession, base: str) -> DataFrame:
    return net.directed_from_unordered(unordered_pairs(spark, base))


def monthly_received_call_counts(spark: SparkSession, base: str) -> DataFrame:
    return net.received_counts(monthly_pair_call_counts(spark, base))


def both_direction_counts(spark: SparkSession, base: str) -> DataFrame:
    return net.both_direction_counts(monthly_pair_call_counts(spark, base))


def located_sources(spark: SparkSession, base: str) -> DataFrame:
    return net.located_sources(monthly_pair_call_counts(spark, base), home_locations(spark, base))


def forward_located_edges(spark: SparkSession, base: str) -> DataFrame:
    return forward_edges(spark, base)


def contact_network(spark: SparkSession, base: str) -> DataFrame:
    return network(spark, base)


def write_contact_network(edges: DataFrame, out_root: str) -> None:
    """The network as a table partitioned by month; a rerun replaces the months it writes."""
    sinks.write_table(edges, out_root, ["month"])


def network_pair_profile(spark: SparkSession, base: str) -> DataFrame:
    return net.pair_profile(unordered_pairs(spark, base))


# ------------------------------------------------------- geographic cuts

def calls_into_province(spark: SparkSession, base: str,
                        province: str = DEFAULT_PROVINCE) -> DataFrame:
    return geo.to_province(network(spark, base), province)


def calls_outside_province(spark: SparkSession, base: str,
                           province: str = DEFAULT_PROVINCE) -> DataFrame:
    return geo.outside_province(network(spark, base), province)


def same_district_contacts(spark: SparkSession, base: str) -> DataFrame:
    return geo.same_district(network(spark, base))


def within_district_contacts(spark: SparkSession, base: str,
                             district: str = DEFAULT_DISTRICT) -> DataFrame:
    return geo.within_district(network(spark, base), district)


def touching_district_contacts(spark: SparkSession, base: str,
                               district: str = DEFAULT_DISTRICT) -> DataFrame:
    return geo.touching_district(network(spark, base), district)


def district_subnetwork(spark: SparkSession, base: str, month: str | None = DEFAULT_MONTH,
                        district: str = DEFAULT_DISTRICT) -> DataFrame:
    """Network rows touching ``district``, of one month (or all when None)."""
    rows = geo.touching_district(network(spark, base), district)
    if month is not None:
        rows = rows.where(F.col("month") == F.lit(month))
    return rows


def network_vertices(spark: SparkSession, base: str, month: str = DEFAULT_MONTH,
                     district: str = DEFAULT_DISTRICT) -> DataFrame:
    rows = district_subnetwork(spark, base, month, district)
    return net.network_vertices(rows)


def district_network_edge_count(spark: SparkSession, base: str,
                                district: str = DEFAULT_DISTRICT) -> DataFrame:
    """Touching rows per month; months of the call table without any give 0."""
    months = tab.read_calls(spark, base).select("month").distinct()
    counts = (geo.touching_district(forward_edges(spark, base), district)
              .groupBy("month").agg((F.count(F.lit(1)) * 2).alias("edge_rows")))
    return (months.join(counts, "month", "left")
            .select("month", F.coalesce("edge_rows", F.lit(0)).cast("bigint").alias("edge_rows")))


def network_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the contact network (a quick look, not a sample)."""
    return network(spark, base).limit(n)


def district_network_edge_list(spark: SparkSession, base: str, month: str = DEFAULT_MONTH,
                               district: str = DEFAULT_DISTRICT) -> DataFrame:
    return district_subnetwork(spark, base, month, district).select("src", "dst")


def monthly_district_edge_lists(spark: SparkSession, base: str,
                                district: str = DEFAULT_DISTRICT) -> DataFrame:
    return district_subnetwork(spark, base, None, district).select("month", "src", "dst")
