"""Violations that belong together, and violations that do not stand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcam.functions.fines import tier_fine
from roadcam.operators.owners import charged_to_owners
from roadcam.operators.sequences import earlier_maximum, last_flagged_times
from roadcam.operators.violation_counts import violations_per_vehicle
from roadcam.schemas import OWNER_KEY

VEHICLE_ON_HIGHWAY = ["highway_num", "vehicle_state", "vehicle_license_plate"]


def speeding_episodes(violations: DataFrame, sliced: bool = True) -> DataFrame:
    """Violations of a vehicle on a highway whose times overlap or touch, merged into one row.

    Violations are first summed up per sighting that they start at. An episode begins at
    a sighting that no earlier violation reaches. Not ``sliced``, a vehicle's violations on a highway meet in one task.
    """
    starts = violations.groupBy(*VEHICLE_ON_HIGHWAY, F.col("photo_timestamp1").alias("start")).agg(
        F.max("photo_timestamp2").alias("end"), F.count(F.lit(1)).alias("violations"), F.max("mph").alias("mph"),
        F.array_union(F.collect_set("camera_id1"), F.collect_set("camera_id2")).alias("seen_by"),
    )
    reached = earlier_maximum(starts, VEHICLE_ON_HIGHWAY, "start", "end", "reached", sliced)
    begun = reached.withColumn("begins", F.col("reached").isNull() | (F.col("start") > F.col("reached")))
    placed = last_flagged_times(begun, VEHICLE_ON_HIGHWAY, "start", "begins", "episode_start", sliced)
    # Per camera first, so that a long episode never gathers its cameras in one row.
    per_camera = placed.select(*VEHICLE_ON_HIGHWAY, "episode_start", "end", "violations", "mph", F.posexplode("seen_by").alias("nth", "camera_id")).groupBy(
        *VEHICLE_ON_HIGHWAY, "episode_start", "camera_id"
    ).agg(F.max("end").alias("end"), F.sum(F.when(F.col("nth") == 0, F.col("violations")).otherwise(0)).alias("violations"), F.max("mph").alias("mph"))
    return per_camera.groupBy(*VEHICLE_ON_HIGHWAY, "episode_start").agg(
        F.max("end").alias("episode_end"), F.sum("violations").alias("violations"), F.count(F.lit(1)).alias("cameras"), F.max("mph").alias("max_mph"),
    )


def sound_photos(photos: DataFrame, cameras: DataFrame, downtime: DataFrame) -> DataFrame:
    """Photos of cameras that are not known to be broken, taken outside planned downtime.

    A null start or end leaves a downtime open on that side; one that ends before it starts is ignored.
    """
    broken = cameras.where(~F.col("is_camera_working")).select("camera_id")
    off = downtime.where(F.coalesce(F.col("ends_at") > F.col("starts_at"), F.lit(True))).select(F.col("camera_id").alias("off_id"), "starts_at", "ends_at")
    at = F.col("photo_timestamp")
    during = F.coalesce(at >= F.col("starts_at"), F.lit(True)) & F.coalesce(at < F.col("ends_at"), F.lit(True))
    return photos.join(broken, "camera_id", "left_anti").join(off, (F.col("camera_id") == F.col("off_id")) & during, "left_anti")


def fine_refunds(photos: DataFrame, cameras: DataFrame, highways: DataFrame, vehicles: DataFrame, owners: DataFrame, downtime: DataFrame) -> DataFrame:
    """What owners get back when violations only stand if both photos are sound.

    These are just the violations among sound photos, so both numbers are counted without listing violations.
    """

    def charged(seen: DataFrame, name: str) -> DataFrame:
        per_vehicle = violations_per_vehicle(seen, cameras, highways, stored=photos)
        return charged_to_owners(per_vehicle, vehicles, owners).withColumnRenamed("speeding_violations", name)

    both = charged(photos, "violations").join(charged(sound_photos(photos, cameras, downtime), "upheld"), OWNER_KEY, "left")
    upheld = F.coalesce("upheld", F.lit(0)).cast("bigint")
    fine, upheld_fine = (tier_fine(F.col(c)).cast("bigint") for c in ("violations", "upheld_violations"))
    return (
        both.select(*OWNER_KEY, "violations", upheld.alias("upheld_violations")).where("upheld_violations < violations")
        .withColumns({"fine": fine, "upheld_fine": upheld_fine}).withColumn("refund", F.col("fine") - F.col("upheld_fine"))
    )
