"""Geographic cuts of the located contact network.

Place names are compared as exact text (case, spaces and the empty name all
matter).  Each cut is a plain predicate, so Catalyst pushes it as far down
the plan as the columns it reads allow: a cut on the target's place applies
right after the target is located, before the network is doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def into_province_predicate(province: str) -> Column:
    return F.col("dst_province") == F.lit(province)


def outside_province_predicate(province: str) -> Column:
    return ~(F.col("dst_province") == F.lit(province))


def same_district_predicate() -> Column:
    return F.col("src_district") == F.col("dst_district")


def within_district_predicate(district: str) -> Column:
    return (F.col("src_district") == F.lit(district)) & (F.col("dst_district") == F.lit(district))


def touching_district_predicate(district: str) -> Column:
    return (F.col("src_district") == F.lit(district)) | (F.col("dst_district") == F.lit(district))


def to_province(net: DataFrame, province: str) -> DataFrame:
    """Rows whose target lives in ``province``; symmetry is lost."""
    return net.where(into_province_predicate(province))


def outside_province(net: DataFrame, province: str) -> DataFrame:
    """Rows whose target does not live in ``province`` (the complement)."""
    return net.where(outside_province_predicate(province))


def same_district(net: DataFrame) -> DataFrame:
    """Rows whose two ends share a district name; provinces are not compared."""
    return net.where(same_district_predicate())


def within_district(net: DataFrame, district: str) -> DataFrame:
    """Rows with both ends at home in ``district``."""
    return net.where(within_district_predicate(district))


def touching_district(net: DataFrame, district: str) -> DataFrame:
    """Rows with at least one end at home in ``district``."""
    return net.where(touching_district_predicate(district))
