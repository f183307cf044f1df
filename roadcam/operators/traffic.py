"""Where traffic runs and where it stalls.

Both jobs start from steps: a vehicle's sightings at consecutive times on one
highway. Steps are counted or ranked per stretch of road before they meet the
small road tables, so only totals per stretch take part in those joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcam.functions import speed
from roadcam.operators.analytics import consecutive_steps
from roadcam.operators import ranking
from roadcam.schemas import VEHICLE_KEY

STRETCH = ["highway_num", "camera_id1", "camera_id2"]
#: Microseconds of travel time that are counted together while looking for a median.
PART = 60_000_000


def timed_steps(photos: DataFrame, cameras: DataFrame, max_hours: float) -> DataFrame:
    """Steps of at most ``max_hours`` between two different cameras, with their duration ``us`` in microseconds."""
    us = speed.elapsed_micros(F.col("photo_timestamp1"), F.col("photo_timestamp2"))
    steps = consecutive_steps(photos, cameras).where(F.col("camera_id1") != F.col("camera_id2")).withColumn("us", us)
    return steps.where(F.col("us") <= int(round(max_hours * speed.MICROS_PER_HOUR)))


def lower_medians(rows: DataFrame, key: list[str], value: str, name: str) -> DataFrame:
    """(key, ``name``): the ceil(n/2)-th smallest value of each group, exactly."""
    return ranking.lower_medians(rows, key, value, "_all", name, width=PART).drop("_all")


def traffic_slowdowns(photos: DataFrame, cameras: DataFrame, min_steps: int = 3, factor: float = 1.5, max_hours: float = 2) -> DataFrame:
    """Times at which a stretch took at least ``factor`` times as long as is usual at that hour of day.

    A stretch leads from one camera to the next one that sees a vehicle. An hour
    counts if at least ``min_steps`` vehicles drove it; slow hours in a row are one slowdown.
    """
    steps = timed_steps(photos, cameras, max_hours).select(
        *STRETCH, F.date_trunc("hour", "photo_timestamp1").cast("timestamp_ntz").alias("hour"), F.hour("photo_timestamp1").alias("hour_of_day"), "us",
    )
    # One stretch carries a bounded number of vehicles an hour, so these groups stay small. Both medians come from them.
    driven = steps.groupBy(*STRETCH, "hour", "hour_of_day").agg(F.collect_list("us").alias("times"))
    usual = lower_medians(driven.select(*STRETCH, "hour_of_day", F.explode("times").alias("us")), [*STRETCH, "hour_of_day"], "us", "usual")
    middle = F.ceil(F.size("times") / 2).cast("int")
    hours = driven.select(*STRETCH, "hour", "hour_of_day", F.size("times").cast("bigint").alias("steps"), F.element_at(F.sort_array("times"), middle).alias("median"))
    slow = hours.where(F.col("steps") >= min_steps).join(usual, [*STRETCH, "hour_of_day"]).where(F.col("median") >= factor * F.col("usual"))
    number = (speed.epoch_micros(F.col("hour")) / speed.MICROS_PER_HOUR).cast("long")
    in_a_row = number - F.row_number().over(Window.partitionBy(*STRETCH).orderBy("hour"))
    return slow.withColumn("_row", in_a_row).groupBy(*STRETCH, "_row").agg(
        F.min("hour").alias("slow_from"), (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("slow_to"),
        F.sum("steps").alias("steps"), F.max(F.col("median") / F.col("usual")).alias("worst_factor"),
    ).drop("_row")


def closed_exit_traffic(photos: DataFrame, cameras: DataFrame, exits: DataFrame, max_hours: float = 2) -> DataFrame:
    """How often and by how many vehicles each closed exit is passed, and the miles to the nearest open one.

    A vehicle passes an exit when it is seen on both sides of it within ``max_hours`` and nowhere in between.
    Exits without a mile marker have nulls.
    """
    marked = cameras.where(F.col("mile_marker").isNotNull())
    us = speed.elapsed_micros(F.col("photo_timestamp1"), F.col("photo_timestamp2"))
    runs = consecutive_steps(photos, marked).where(us <= int(round(max_hours * speed.MICROS_PER_HOUR)))
    for n in ("1", "2"):
        runs = runs.join(marked.select(F.col("camera_id").alias(f"camera_id{n}"), F.col("mile_marker").alias(f"marker{n}")), f"camera_id{n}")
    drives = (
        runs.where(F.col("marker1") != F.col("marker2"))
        .groupBy("highway_num", *VEHICLE_KEY, F.least("marker1", "marker2").alias("low"), F.greatest("marker1", "marker2").alias("high"))
        .agg(F.count(F.lit(1)).alias("runs"))
    )
    closed = exits.where(~F.col("is_exit_open")).select("highway_num", "exit_num", "mile_marker")
    passed = (
        drives.join(closed, "highway_num").where((F.col("low") <= F.col("mile_marker")) & (F.col("mile_marker") < F.col("high")))
        .groupBy("highway_num", "exit_num", *VEHICLE_KEY).agg(F.sum("runs").alias("runs"))
        .groupBy("highway_num", "exit_num").agg(F.sum("runs").alias("passages"), F.count(F.lit(1)).alias("vehicles"))
    )
    opened = exits.where("is_exit_open").select("highway_num", F.col("mile_marker").alias("open_marker"))
    nearest = closed.join(opened, "highway_num").groupBy("highway_num", "exit_num").agg(
        F.min(F.abs(F.col("mile_marker") - F.col("open_marker"))).cast("decimal(5,1)").alias("miles_to_open")
    )
    count = [F.when(F.col("mile_marker").isNotNull(), F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("passages", "vehicles")]
    return closed.join(passed, ["highway_num", "exit_num"], "left").join(nearest, ["highway_num", "exit_num"], "left").select(
        "highway_num", "exit_num", *count, "miles_to_open"
    )
