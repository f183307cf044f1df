"""Camera and vehicle lookups and photo counts.

Requests are tables of ids, so one job answers any number of lookups; a
single id is the one-row case. Counting photos per camera is a partial
(map-side) count followed by a shuffle of one row per camera and task, so
the camera that takes a tenth of all photos costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcam.functions import speed
from roadcam.operators.sequences import previous_times
from roadcam.schemas import VEHICLE_KEY
from roadcam.sources.tables import clean_photos, trim_codes


def _vehicle_known(prefix: str = "") -> F.Column:
    return F.col(f"{prefix}vehicle_state").isNotNull() & F.col(f"{prefix}vehicle_license_plate").isNotNull()


def photo_counts(photos: DataFrame) -> DataFrame:
    """Distinct photos per camera id (every id that occurs in photos)."""
    return clean_photos(photos).groupBy("camera_id").agg(F.count(F.lit(1)).alias("photo_count"))


def photos_per_camera(cameras: DataFrame, photos: DataFrame) -> DataFrame:
    """Every camera with its photo count, 0 when it has none."""
    return (
        cameras.select("camera_id")
        .join(photo_counts(photos), "camera_id", "left")
        .select("camera_id", F.coalesce(F.col("photo_count"), F.lit(0)).cast("bigint").alias("photo_count"))
    )


def camera_photo_count(requests: DataFrame, cameras: DataFrame, photos: DataFrame) -> DataFrame:
    """Highway, marker and photo count per requested camera id; status -1
    for an unknown id (whose other columns stay null)."""
    req = requests.select(F.col("camera_id").cast("bigint").alias("camera_id")).distinct()
    known = cameras.select("camera_id", "highway_num", "mile_marker", F.lit(True).alias("_known"))
    counts = photo_counts(photos.join(req, "camera_id", "left_semi"))
    return (
        req.join(known, "camera_id", "left")
        .join(counts, "camera_id", "left")
        .select(
            "camera_id",
            "highway_num",
            "mile_marker",
            F.when(F.col("_known"), F.coalesce(F.col("photo_count"), F.lit(0))).cast("bigint").alias("photo_count"),
            F.when(F.col("_known"), F.lit(0)).otherwise(F.lit(-1)).cast("int").alias("status"),
        )
    )


def camera_photos(requests: DataFrame, photos: DataFrame) -> DataFrame:
    """All distinct photos taken by the requested camera ids."""
    req = requests.select(F.col("camera_id").cast("bigint").alias("camera_id")).distinct()
    return clean_photos(photos.join(req, "camera_id", "left_semi")).select(
        "camera_id", "vehicle_state", "vehicle_license_plate", "photo_timestamp"
    )


def vehicle_photos(requests: DataFrame, photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Every distinct sighting of the requested vehicle keys, with the
    camera's highway and marker (null for unknown cameras)."""
    req = trim_codes(requests.select(*VEHICLE_KEY), VEHICLE_KEY).distinct()
    cams = cameras.select("camera_id", "highway_num", "mile_marker")
    return (
        clean_photos(photos)
        .join(req, VEHICLE_KEY, "left_semi")
        .join(cams, "camera_id", "left")
        .select("camera_id", "vehicle_state", "vehicle_license_plate", "photo_timestamp", "highway_num", "mile_marker")
    )


def camera_status_report(cameras: DataFrame, photos: DataFrame) -> DataFrame:
    """Per camera: working state, photos, distinct vehicles, first and last photo."""
    vehicle = F.when(_vehicle_known(), F.struct(*VEHICLE_KEY))
    stats = clean_photos(photos).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("photo_count"),
        F.count_distinct(vehicle).alias("vehicles"),
        F.min("photo_timestamp").alias("first_photo"),
        F.max("photo_timestamp").alias("last_photo"),
    )
    return cameras.select("camera_id", "highway_num", "is_camera_working").join(stats, "camera_id", "left").select(
        "camera_id", "highway_num", "is_camera_working",
        F.coalesce(F.col("photo_count"), F.lit(0)).cast("bigint").alias("photo_count"),
        F.coalesce(F.col("vehicles"), F.lit(0)).cast("bigint").alias("vehicles"),
        "first_photo", "last_photo",
    )


def hour_start(ts: str = "photo_timestamp") -> F.Column:
    return F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")


def hourly_camera_counts(photos: DataFrame) -> DataFrame:
    """Distinct photos per camera id and clock hour."""
    return clean_photos(photos).groupBy("camera_id", hour_start().alias("hour_start")).agg(
        F.count(F.lit(1)).alias("photos")
    )


def daily_highway_volume(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Photos and distinct vehicles per highway and calendar day."""
    cams = cameras.where(F.col("highway_num").isNotNull()).select("camera_id", "highway_num")
    vehicle = F.when(_vehicle_known(), F.struct(*VEHICLE_KEY))
    return (
        clean_photos(photos)
        .join(cams, "camera_id", "inner")
        .groupBy("highway_num", F.to_date("photo_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("photos"), F.count_distinct(vehicle).alias("vehicles"))
    )


def unplanned_outages(photos: DataFrame, cameras: DataFrame, downtime: DataFrame, min_hours: float = 12) -> DataFrame:
    """Silences of at least ``min_hours`` that planned downtime does not explain.

    A camera is silent between two photos, before its first and after its last
    one; the period is that of all photos. Planned downtime is cut out, and
    what remains in one piece counts if it is long enough. Only silences that
    are long enough themselves meet the downtime table.
    """
    least_us = int(round(min_hours * speed.MICROS_PER_HOUR))
    shots = photos.select("camera_id", "photo_timestamp").where(F.col("photo_timestamp").isNotNull())
    known = cameras.select("camera_id").distinct()
    taken = speed.epoch_micros(F.col("photo_timestamp"))
    period = [F.lit(us).cast("bigint") for us in shots.agg(F.min(taken), F.max(taken)).first()]
    ends = known.select("camera_id", F.explode(F.array(*period)).alias("_us")).where(F.col("_us").isNotNull()).select(
        "camera_id", F.timestamp_micros("_us").cast("timestamp_ntz").alias("photo_timestamp")
    )
    times = shots.join(known, "camera_id", "left_semi").unionByName(ends).distinct()
    silent = previous_times(times, ["camera_id"], "photo_timestamp", "silent_from").where(
        speed.elapsed_micros(F.col("silent_from"), F.col("photo_timestamp")) >= least_us
    ).select("camera_id", "silent_from", F.col("photo_timestamp").alias("silent_to"))

    planned = downtime.where(
        F.col("starts_at").isNull() | F.col("ends_at").isNull() | (F.col("ends_at") > F.col("starts_at"))
    ).select("camera_id", "starts_at", "ends_at")
    within = silent.join(planned, "camera_id", "inner").select(
        "camera_id", "silent_from", "silent_to",
        F.greatest("starts_at", "silent_from").alias("_off"), F.least("ends_at", "silent_to").alias("_on"),
    ).where(F.col("_off") < F.col("_on"))
    # The end of the silence closes the last piece.
    closing = silent.select("*", F.col("silent_to").alias("_off"), F.col("silent_to").alias("_on"))
    before = Window.partitionBy("camera_id", "silent_from").orderBy("_off", "_on").rowsBetween(Window.unboundedPreceding, -1)
    pieces = within.unionByName(closing).select(
        "camera_id", F.coalesce(F.max("_on").over(before), F.col("silent_from")).alias("silent_from"), F.col("_off").alias("silent_to")
    )
    micros = speed.elapsed_micros(F.col("silent_from"), F.col("silent_to"))
    return pieces.where(micros >= least_us).where(F.col("silent_from") < F.col("silent_to")).select(
        "camera_id", "silent_from", "silent_to", speed.hours(micros).alias("hours")
    )
