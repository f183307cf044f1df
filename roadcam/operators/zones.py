"""Violations where stretches of a highway have their own speed limits.

The least lawful time between two markers is the sum of miles under each limit
divided by that limit. It is summed up once along each highway, from its
lowest marker to every camera, so a pair's lawful time is the difference of
two numbers that the cameras carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcam.functions import speed
from roadcam.operators import pairs as P

# Lawful times are microseconds with 18 decimals. Sums over a few hundred
# stretches are off by less than this, and lawful times that are no whole
# microsecond differ from one by far more.
ROUNDING = "0.000000000000001"


def lawful_positions(cameras: DataFrame, highways: DataFrame, zones: DataFrame) -> DataFrame:
    """``camera_id, highway_num, mile_marker`` and ``lawful_us``, the least
    lawful time from the highway's lowest marker to the camera.

    Where zones overlap, the lowest limit holds; outside them the highway's.
    Road without a limit adds nothing. All tables here are small.
    """
    placed = cameras.where(F.col("highway_num").isNotNull() & F.col("mile_marker").isNotNull()).select(
        "camera_id", "highway_num", "mile_marker"
    )
    valid = zones.where(
        F.col("highway_num").isNotNull() & (F.col("speed_limit") > 0) & (F.col("from_marker") < F.col("to_marker"))
    ).select(F.col("highway_num").alias("zone_highway"), "from_marker", "to_marker", F.col("speed_limit").alias("zone_limit"))
    points = (
        placed.select("highway_num", "mile_marker")
        .union(valid.select("zone_highway", "from_marker"))
        .union(valid.select("zone_highway", "to_marker"))
        .distinct()
    )
    along = Window.partitionBy("highway_num").orderBy("mile_marker")
    stretches = points.withColumn("_start", F.lag("mile_marker").over(along))
    covering = (
        (F.col("highway_num") == F.col("zone_highway"))
        & (F.col("from_marker") <= F.col("_start")) & (F.col("to_marker") >= F.col("mile_marker"))
    )
    zoned = stretches.join(valid, covering, "left").groupBy("highway_num", "mile_marker", "_start").agg(
        F.min("zone_limit").alias("zone_limit")
    )
    posted = highways.where(F.col("speed_limit") > 0).select("highway_num", "speed_limit")
    limit = F.coalesce("zone_limit", "speed_limit").cast("decimal(10,0)")
    tenths = ((F.col("mile_marker") - F.col("_start")) * 10).cast("bigint")
    at_one_mph = (tenths * (speed.MICROS_PER_HOUR // 10)).cast("decimal(31,18)")
    lawful = F.coalesce((at_one_mph / limit).cast("decimal(31,18)"), F.lit(0).cast("decimal(31,18)"))
    timed = zoned.join(posted, "highway_num", "left").select("highway_num", "mile_marker", lawful.alias("_us"))
    upto = along.rowsBetween(Window.unboundedPreceding, 0)
    summed = timed.select("highway_num", "mile_marker", F.sum("_us").over(upto).cast("decimal(35,18)").alias("lawful_us"))
    return placed.join(summed, ["highway_num", "mile_marker"], "inner")


def zone_violations(photos: DataFrame, cameras: DataFrame, highways: DataFrame, zones: DataFrame) -> DataFrame:
    """Pairs that took less time than the limits along their way allow."""
    positions = lawful_positions(cameras, highways, zones)
    windows = positions.groupBy("highway_num").agg(
        (F.ceil(F.max("lawful_us") - F.min("lawful_us")).cast("bigint") + 1).alias("window_us")
    )
    lawful = F.abs(F.col("lawful_us2") - F.col("lawful_us1"))
    pairs = P.pairs_within(photos, positions, windows)
    too_fast = F.col("elapsed_us").cast("decimal(17,0)") + F.lit(ROUNDING).cast("decimal(16,15)") < lawful
    return pairs.where(too_fast).select(*P.PAIR_COLUMNS, "mph")
