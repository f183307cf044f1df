"""One plate with far more sightings than any other. All sightings are made up for the test."""

from statistics import median

from pyspark.sql import functions as F

from roadcam import schemas
from roadcam.operators import pairs as P


def test_pairs_of_a_hot_plate_spread_over_all_tasks(spark):
    n = 4000
    values = {
        "camera_id": F.col("id") % 2 + 1, "vehicle_state": F.lit("CA"), "vehicle_license_plate": F.when(F.col("id") < n, "HOT").otherwise(F.concat(F.lit("P"), F.floor(F.col("id") / 4))),
        "photo_timestamp": F.timestamp_add("SECOND", F.floor(F.col("id") / 2).cast("int"), F.lit("2026-03-01").cast("timestamp_ntz")),
    }
    photos = spark.range(n + 400).select(*[values[c.name].cast(c.dataType).alias(c.name) for c in schemas.SCHEMAS["photos"]])
    cameras = spark.createDataFrame([(1, 5, "1.0", True), (2, 5, "4.0", True)], "camera_id long, highway_num long, mile_marker string, is_camera_working boolean")
    cameras = cameras.withColumn("mile_marker", F.col("mile_marker").cast("decimal(4,1)"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = P.pairs_with_markers(photos, cameras, block=100)
        per_task = [r["count"] for r in pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Two cameras see the plate at each second; those two sightings do not pair.
    assert sum(per_task) == n * (n - 1) // 2 - n // 2 + 100 * 4
    assert len(per_task) == 8 and max(per_task) < 2 * median(per_task)


def test_blocks_do_not_change_the_pairs(spark):
    photos = spark.createDataFrame(
        [(1 + i % 3, "CA", f"A{i % 2}", f"2026-03-01 00:{i % 40:02d}:00") for i in range(120)], "camera_id long, vehicle_state string, vehicle_license_plate string, photo_timestamp string"
    ).withColumn("photo_timestamp", F.col("photo_timestamp").cast("timestamp_ntz"))
    cameras = spark.createDataFrame([(i, 5, float(i), True) for i in (1, 2, 3)], "camera_id long, highway_num long, mile_marker double, is_camera_working boolean")
    cameras = cameras.withColumn("mile_marker", F.col("mile_marker").cast("decimal(4,1)"))
    whole, cut = (sorted(map(tuple, P.pairs_with_markers(photos, cameras, b).select(*P.PAIR_COLUMNS, "distance").collect())) for b in (1000, 7))
    assert len(whole) > 1000 and whole == cut
