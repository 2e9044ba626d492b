"""Exported edge lists beside the networks that today's call and home files give.

Late files, corrected homes and lost part files make an old export differ from its month's
network.  The audit names every pair of subscribers that has another number of rows now.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.plans import ingest, reference_sql
from callweave.plans import network_jobs as nj
from callweave.sources import sinks

LOG = logging.getLogger(__name__)
EXPORT_NAME = r"/EdgeList_([^/]*)\.csv$"
TOUCHING = "network-"

EDGE_EXPORT_AUDIT_SQL = f"""
WITH edges AS (SELECT *, regexp_extract(export, '{EXPORT_NAME}', 1) AS name
               FROM ({reference_sql.PARSE_EDGE_EXPORTS})
               WHERE regexp_matches(export, '{EXPORT_NAME}')),
old AS (SELECT export, month, src, dst, count(*) AS n FROM edges GROUP BY ALL),
now AS (SELECT x.export, x.month, n.src, n.dst, count(*) AS n
        FROM (SELECT DISTINCT export, month, name FROM edges) x
        JOIN ({reference_sql.CONTACT_NETWORK}) n ON n.month = x.month
         AND CASE WHEN starts_with(name, 'network-') THEN name[9:] IN (n.src_district, n.dst_district)
                  ELSE n.src_district = name AND n.dst_district = name END
        GROUP BY ALL)
SELECT export, month, src, dst, coalesce(old.n, 0) AS exported_rows, coalesce(now.n, 0) AS current_rows
FROM old FULL JOIN now USING (export, month, src, dst)
WHERE exported_rows <> current_rows
"""


def network_cuts(network: DataFrame) -> DataFrame:
    """``month, name, src, dst, n``: the rows of each district's two networks, by the exports' names.

    ``network-D`` has the rows that touch D, ``D`` those with both ends there.
    """
    touching = F.transform(F.array_distinct(F.array("src_district", "dst_district")),
                           lambda district: F.concat(F.lit(TOUCHING), district))
    within = F.when((F.col("src_district") == F.col("dst_district"))
                    & ~F.startswith("src_district", F.lit(TOUCHING)), F.array("src_district"))
    names = F.concat(touching, F.coalesce(within, F.array().cast("array<string>")))
    return (network.groupBy("month", "src", "dst", "src_district", "dst_district")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("month", F.explode(names).alias("name"), "src", "dst", "n"))


def compare_exports(exported: DataFrame, network: DataFrame) -> DataFrame:
    """``export, month, src, dst, exported_rows, current_rows`` of every pair on either side."""
    edges = (exported.withColumn("name", F.regexp_extract("export", EXPORT_NAME, 1))
             .where(F.col("export").rlike(EXPORT_NAME)))
    key = ["export", "month", "src", "dst"]
    listed = edges.select("export", "month", "name").distinct()
    now = network_cuts(network).join(listed, ["month", "name"]).select(
        *key, F.lit(0).cast("long").alias("exported"), F.col("n").alias("current"))
    old = edges.select(*key, F.lit(1).cast("long").alias("exported"), F.lit(0).cast("long").alias("current"))
    return old.union(now).groupBy(*key).agg(F.sum("exported").alias("exported_rows"),
                                            F.sum("current").alias("current_rows"))


def differences(compared: DataFrame) -> DataFrame:
    return compared.where("exported_rows <> current_rows")


def audit_summary(compared: DataFrame) -> DataFrame:
    """Per export, how many pairs agree, differ in number, are missing today or are new today."""
    both = (F.col("exported_rows") > 0) & (F.col("current_rows") > 0)
    equal = F.col("exported_rows") == F.col("current_rows")
    return compared.groupBy("export", "month").agg(
        F.count_if(equal).alias("agree"), F.count_if(both & ~equal).alias("differ"),
        F.count_if(F.col("current_rows") == 0).alias("missing"),
        F.count_if(F.col("exported_rows") == 0).alias("new"))


def compared_exports(spark: SparkSession, base: str) -> DataFrame:
    return compare_exports(ingest.parse_edge_exports(spark, base), nj.contact_network(spark, base)).checkpoint()


def edge_export_audit(spark: SparkSession, base: str) -> DataFrame:
    """Pairs whose number of rows in an export is not that of today's network.

    The log has the summary of each export.
    """
    compared = compared_exports(spark, base)
    for row in audit_summary(compared).orderBy("export").toLocalIterator():
        LOG.info("edge export audit: %s", row.asDict())
    return differences(compared)


def write_export_audit(spark: SparkSession, base: str, out_root: str) -> None:
    """The summary of each export and the pairs that differ, as tables."""
    compared = compared_exports(spark, base)
    sinks.write_table(audit_summary(compared), f"{out_root}/summary")
    sinks.write_table(differences(compared), f"{out_root}/pairs")
