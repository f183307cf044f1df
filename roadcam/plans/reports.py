"""Message lines for camera reports, exit openings and capped totals.

The lines are the console messages of the command-line report, one per
request, in request order: the camera ids first, then the highways, then the
caps. Highways are opened in turn, each on the exits left by the previous
request, so a highway listed a second time opens nothing more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam.operators import cameras as C
from roadcam.operators import exits as E
from roadcam.operators import fines as FI
from roadcam.plans.enforcement import owners_after_of
from roadcam.session import checkpoint_root, configure, scratch_path
from roadcam.sources.tables import load_tables

DEMO_CAMERAS = [951, 960, 856, 904]
DEMO_HIGHWAYS = [101, 13, 280, 17]
DEMO_CAPS = [300, 240, 210, 165]


def _requests(spark: SparkSession, column: str, values: list, start: int) -> DataFrame:
    rows = [(start + i, None if v is None else int(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"seq int, {column} bigint")


def report_lines(
    spark: SparkSession,
    data_dir: str,
    camera_ids: list[int] | None = None,
    highway_nums: list[int] | None = None,
    caps: list[int | None] | None = None,
) -> DataFrame:
    """``(seq, line)`` for every request."""
    t = load_tables(configure(spark), data_dir)
    camera_ids = DEMO_CAMERAS if camera_ids is None else camera_ids
    highway_nums = DEMO_HIGHWAYS if highway_nums is None else highway_nums
    caps = DEMO_CAPS if caps is None else caps

    cam_req = _requests(spark, "camera_id", camera_ids, 1)
    counts = C.camera_photo_count(cam_req.select("camera_id"), t.cameras, t.photos)
    cam_lines = cam_req.join(counts, "camera_id", "left").select(
        "seq",
        F.when(
            F.col("status") == 0,
            F.format_string(
                "Camera %s, on %s at %s has taken %s photos.",
                F.col("camera_id").cast("string"),
                F.coalesce(F.col("highway_num").cast("string"), F.lit("")),
                F.coalesce(F.col("mile_marker").cast("string"), F.lit("")),
                F.col("photo_count").cast("string"),
            ),
        ).otherwise(F.concat(F.lit("No camera exists whose id is "), F.col("camera_id").cast("string"))).alias("line"),
    )

    hw_req = _requests(spark, "highway_num", highway_nums, 1 + len(camera_ids))
    first = hw_req.groupBy("highway_num").agg(F.min("seq").alias("_first"))
    opened = E.exits_opened(t.highways, t.exits, hw_req.select("highway_num"))
    hw_lines = hw_req.join(first, "highway_num", "inner").join(opened, "highway_num", "inner").select(
        "seq",
        F.when(F.col("exits_opened") < 0, F.concat(F.lit("There is no highway whose number is "), F.col("highway_num").cast("string")))
        .otherwise(F.concat(
            F.when(F.col("seq") == F.col("_first"), F.col("exits_opened")).otherwise(F.lit(0)).cast("string"),
            F.lit(" exits were opened by openAllExits"),
        )).alias("line"),
    )

    cap_req = _requests(spark, "max_fine_total", caps, 1 + len(camera_ids) + len(highway_nums))
    totals = FI.capped_totals(owners_after_of(t), caps)
    cap_lines = cap_req.join(totals, cap_req["max_fine_total"].eqNullSafe(totals["max_fine_total"]), "inner").select(
        "seq",
        F.when(
            F.col("total_fines") >= 0,
            F.concat(
                F.lit("Total fines for maxFineTotal "), F.coalesce(cap_req["max_fine_total"].cast("string"), F.lit("")),
                F.lit(" is "), F.col("total_fines").cast("string"),
            ),
        ).otherwise(F.concat(
            F.lit("error in stored Function for maxtotalfine "), F.coalesce(cap_req["max_fine_total"].cast("string"), F.lit(""))
        )).alias("line"),
    )
    return reduce(lambda a, b: a.unionByName(b), [cam_lines, hw_lines, cap_lines])


def demo_report_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None, **requests: list) -> DataFrame:
    """The requests' lines (see `report_lines`), also written as a text file in request order."""
    checkpoint_root(spark)
    lines = report_lines(spark, data_dir, **requests).checkpoint()  # written and returned from one assessment
    path = output_dir or scratch_path(spark, "report")
    lines.orderBy("seq").select("line").coalesce(1).write.mode("overwrite").text(path)
    return lines.select(F.col("seq").cast("int"), "line")
