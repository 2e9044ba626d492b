"""How widely subscribers move about, from hourly centre-of-gravity extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.functions.text import field, split_fields, strip_parentheses
from callweave.plans import exports
from callweave.sources import sinks
from callweave.sources import tables as tab

HOURLY_POSITIONS = ["HourlyCOG"]
EARTH_RADIUS_KM = 6371.0
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

TRAVEL_RADIUS_SQL = r"""
WITH f AS (
  SELECT string_split(translate(line, '()', ''), ',') AS f
  FROM (SELECT DISTINCT line FROM mobility_lines
        WHERE regexp_full_match(file_name, 'cog/[0-9]{4}-Mobility-HourlyCOG/part-[^/]*'))),
p AS (SELECT f[1] AS id, try_cast(f[4] AS DOUBLE) AS lat, try_cast(f[5] AS DOUBLE) AS lon FROM f
      WHERE len(f) >= 5 AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
        AND regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
c AS (SELECT id, lat, lon, avg(lat) OVER (PARTITION BY id) AS mid_lat, avg(lon) OVER (PARTITION BY id) AS mid_lon
      FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
d AS (SELECT *, 2 * 6371 * asin(least(1, sqrt(sin(radians(lat - mid_lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(mid_lat)) * sin(radians(lon - mid_lon) / 2) ** 2))) AS km FROM c)
SELECT id, count(*) AS positions, avg(lat) AS centre_lat, avg(lon) AS centre_lon,
       CASE WHEN count(*) = 1 THEN 0 ELSE round(sqrt(avg(km * km)), 3) END AS radius_km
FROM d GROUP BY id
"""


def degrees(text: str, limit: int) -> Column:
    """A coordinate, or null where ``text`` is no decimal number from -limit to limit."""
    value = F.when(F.col(text).rlike(DECIMAL_NUMBER), F.col(text).try_cast("double"))
    return F.when(value.between(-limit, limit), value)


def hourly_positions(mobility: DataFrame) -> DataFrame:
    """``line, id, lat, lon`` of every distinct extract line; null where a line has no valid position."""
    lines = exports.mobility_product_rows(mobility, HOURLY_POSITIONS).select("line").distinct()
    return (lines.withColumn("f", split_fields(strip_parentheses("line"), ","))
            .select("line", field("f", 0).alias("id"), field("f", 3).alias("lat"), field("f", 4).alias("lon"))
            .select("line", "id", degrees("lat", 90).alias("lat"), degrees("lon", 180).alias("lon")))


def without_position(positions: DataFrame) -> DataFrame:
    """The lines that are set aside."""
    return positions.where("lat IS NULL OR lon IS NULL").select("line")


def great_circle_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), F.lit(2))
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def radius_of_positions(positions: DataFrame) -> DataFrame:
    """Each id's centre, and the root mean square of the distances to it.

    The centres are joined back to the positions, so an id with a great many of them is split.
    """
    valid = positions.where("id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL").select("id", "lat", "lon")
    centres = valid.groupBy("id").agg(F.count(F.lit(1)).alias("positions"), F.avg("lat").alias("centre_lat"),
                                      F.avg("lon").alias("centre_lon"))
    squared = F.pow(great_circle_km("lat", "lon", "centre_lat", "centre_lon"), F.lit(2))
    return (valid.join(centres.hint("rebalance"), "id").groupBy("id", "positions", "centre_lat", "centre_lon")
            .agg(F.sqrt(F.avg(squared)).alias("km"))
            .select("id", "positions", "centre_lat", "centre_lon",
                    F.when(F.col("positions") == 1, 0.0).otherwise(F.round("km", 3)).alias("radius_km")))


def travel_radius(spark: SparkSession, base: str) -> DataFrame:
    """How far from the centre of their positions subscribers usually are, over all months."""
    return radius_of_positions(hourly_positions(tab.read_mobility(spark, base)))


def write_travel_radius(spark: SparkSession, base: str, out_root: str) -> None:
    """The radius of every subscriber, and beside it the lines without a valid position."""
    positions = hourly_positions(tab.read_mobility(spark, base)).checkpoint()
    sinks.write_table(radius_of_positions(positions), f"{out_root}/travel_radius")
    sinks.write_table(without_position(positions), f"{out_root}/without_position")
