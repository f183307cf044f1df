"""Movements between cameras and highways, and what they say about camera clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcam.functions import speed
from roadcam.operators import pairs as P
from roadcam.operators.ranking import lower_medians
from roadcam.operators.sequences import by_vehicle, previous_times
from roadcam.schemas import VEHICLE_KEY
from roadcam.sources.tables import clean_photos


def highway_transfers(photos: DataFrame, cameras: DataFrame, interchanges: DataFrame, max_hours: float = 2) -> DataFrame:
    """How often vehicles move from one highway to another, and how long it takes.

    A transfer joins two sightings of a vehicle at successive times, at most
    ``max_hours`` apart, on different highways.
    """
    within = int(round(max_hours * speed.MICROS_PER_HOUR))
    moves = by_vehicle(photos, lambda p: _moves(p, cameras, within), lambda p: _moves_by_join(p, cameras, within))
    route = ["highway_num1", "highway_num2"]
    links = interchanges.distinct().select(F.explode(F.array_distinct(F.array(
        F.struct("highway_num1", "highway_num2"),
        F.struct(F.col("highway_num2").alias("highway_num1"), F.col("highway_num1").alias("highway_num2")),
    ))).alias("l")).select("l.*").groupBy(*route).agg(F.count(F.lit(1)).alias("interchanges"))
    return lower_medians(moves, route, "_us", "transfers", width=1_000_000, few_groups=True).join(links, route, "left").select(
        *route, "transfers", (F.col("median") / 1e6).alias("median_seconds"),
        F.coalesce("interchanges", F.lit(0)).cast("bigint").alias("interchanges"),
    )


def _moves(photos: DataFrame, cameras: DataFrame, within: int) -> DataFrame:
    """(highway_num1, highway_num2, _us) for each change of highway between sightings at successive times."""
    seen = P.gathered_sightings(photos, cameras.select("camera_id", "highway_num"), VEHICLE_KEY).groupBy(*VEHICLE_KEY, "photo_timestamp").agg(
        F.collect_list("highway_num").alias("to")
    )
    before = Window.partitionBy(*VEHICLE_KEY).orderBy("photo_timestamp")
    elapsed = speed.elapsed_micros(F.lag("photo_timestamp").over(before), F.col("photo_timestamp"))
    # Each of several sightings at one instant makes a transfer of its own.
    return (
        seen.select(F.lag("to").over(before).alias("from"), "to", elapsed.alias("_us")).where(F.col("_us") <= within)
        .select(F.explode("from").alias("highway_num1"), "to", "_us").select("highway_num1", F.explode("to").alias("highway_num2"), "_us")
        .where(F.col("highway_num1") != F.col("highway_num2"))
    )


def _moves_by_join(photos: DataFrame, cameras: DataFrame, within: int) -> DataFrame:
    """The same for vehicles with very many sightings."""
    s = P.pairable_sightings(photos, cameras).select(*VEHICLE_KEY, "photo_timestamp", "highway_num")
    seen = s.groupBy(*VEHICLE_KEY, "photo_timestamp", "highway_num").agg(F.count(F.lit(1)).alias("_n"))
    times = seen.select(*VEHICLE_KEY, "photo_timestamp").distinct()
    elapsed = speed.elapsed_micros(F.col("left_at"), F.col("entered_at"))
    steps = previous_times(times, VEHICLE_KEY, "photo_timestamp", "left_at").select(
        *VEHICLE_KEY, "left_at", F.col("photo_timestamp").alias("entered_at")
    ).where(elapsed <= within)

    def side(n: int, at: str) -> DataFrame:
        return seen.select(
            *VEHICLE_KEY, F.col("photo_timestamp").alias(at),
            F.col("highway_num").alias(f"highway_num{n}"), F.col("_n").alias(f"_n{n}"),
        )

    return (
        steps.join(side(2, "entered_at"), [*VEHICLE_KEY, "entered_at"], "inner")
        .join(side(1, "left_at"), [*VEHICLE_KEY, "left_at"], "inner")
        .where(F.col("highway_num1") != F.col("highway_num2"))
        # Each of several sightings at one instant makes a transfer of its own.
        .withColumn("_each", F.explode(F.array_repeat(F.lit(1), (F.col("_n1") * F.col("_n2")).cast("int"))))
        .select("highway_num1", "highway_num2", elapsed.alias("_us"))
    )


def camera_clock_skew(photos: DataFrame, cameras: DataFrame, max_hours: float = 1) -> DataFrame:
    """Each camera's clock offset, from vehicles seen on both sides of it.

    Between a camera further down and one further up the highway, a vehicle
    that moves steadily passes this one at a time that follows from the
    markers. The offset is the lower median of actual minus expected time over
    all such passages, in seconds; null without any. There are far more passages
    than photos, so they are only counted, never stored or shuffled.
    """
    width = int(round(max_hours * speed.MICROS_PER_HOUR))
    places = cameras.where(F.col("mile_marker").isNotNull()).select("camera_id", "highway_num", "mile_marker")
    passages = by_vehicle(photos, lambda p: _passages(p, places, width), lambda p: _passages_by_join(p, places, width))
    # Markers in tenths of a mile keep all but the last division exact.
    part = ((F.col("mile_marker") - F.col("low_marker")) * 10).cast("bigint")
    whole = ((F.col("high_marker") - F.col("low_marker")) * 10).cast("bigint")
    ahead = (F.col("us") - F.col("low_us")) * whole - (F.col("high_us") - F.col("low_us")) * part
    offset = F.when(whole > 0, ahead / whole) / 1e6
    medians = lower_medians(passages.select("camera_id", offset.alias("_offset")), ["camera_id"], "_offset", "passages", width=0.25, few_groups=True)
    return cameras.select("camera_id").distinct().join(medians, "camera_id", "left").select(
        "camera_id", F.coalesce("passages", F.lit(0)).cast("bigint").alias("passages"), F.col("median").alias("offset_seconds")
    )


def _passages(photos: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """Each sighting with one before and one after it on the road, both at most ``width`` microseconds away."""
    s = P.gathered_sightings(photos, places).select(*P.PAIR_KEY, "camera_id", "mile_marker", speed.epoch_micros(F.col("photo_timestamp")).alias("us"))
    near = Window.partitionBy(*P.PAIR_KEY).orderBy("us").rangeBetween(-width, width)
    around = s.withColumn("around", F.collect_list(F.struct("mile_marker", "us")).over(near)).where(F.size("around") > 2)
    low, high = F.filter("around", lambda o: o["mile_marker"] < F.col("mile_marker")), F.filter("around", lambda o: o["mile_marker"] > F.col("mile_marker"))
    return (
        around.select("camera_id", "mile_marker", "us", low.alias("lows"), high.alias("highs")).where((F.size("lows") > 0) & (F.size("highs") > 0))
        .select("camera_id", "mile_marker", "us", "highs", F.explode("lows").alias("l"))
        .select("camera_id", "mile_marker", "us", "l", F.explode("highs").alias("h"))
        .select("camera_id", "mile_marker", "us", *[F.col(f"{side[0]}.{a}").alias(f"{side}_{b}") for side in ("low", "high") for a, b in (("mile_marker", "marker"), ("us", "us"))])
    )


def _passages_by_join(photos: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """The same for vehicles with very many sightings.

    The sightings on either side are copied to the time buckets around their
    own, so all three meet in one bucket and both joins share a partitioning.
    """
    s = clean_photos(photos).join(F.broadcast(places.where(F.col("highway_num").isNotNull())), "camera_id").select(
        *P.PAIR_KEY, "camera_id", "mile_marker", speed.epoch_micros(F.col("photo_timestamp")).alias("us")
    ).withColumn("bucket", F.floor(F.col("us") / width).cast("bigint"))
    around = s.withColumn("bucket", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)))
    key = [*P.PAIR_KEY, "bucket"]
    low = around.select(*key, F.col("mile_marker").alias("low_marker"), F.col("us").alias("low_us"))
    high = around.select(*key, F.col("mile_marker").alias("high_marker"), F.col("us").alias("high_us"))
    return (
        s.join(low, key, "inner")
        .where((F.col("low_marker") < F.col("mile_marker")) & (F.abs(F.col("us") - F.col("low_us")) <= width))
        .join(high, key, "inner")
        .where((F.col("high_marker") > F.col("mile_marker")) & (F.abs(F.col("us") - F.col("high_us")) <= width))
        .select("camera_id", "mile_marker", "us", "low_marker", "low_us", "high_marker", "high_us")
    )
