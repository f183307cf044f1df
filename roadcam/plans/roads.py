"""Camera, exit and road-network jobs.

Lookups take their requests as tables. When a job is run without explicit
requests it answers for every id in the corresponding table, so one run
covers the whole registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam import schemas
from roadcam.operators import approx as AP
from roadcam.operators import cameras as C
from roadcam.operators import exits as E
from roadcam.operators import movements as M
from roadcam.operators import network as N
from roadcam.operators import pairs as P
from roadcam.operators import traffic as TR
from roadcam.session import configure, scratch_path
from roadcam.sources.tables import Tables, load_tables, table_home, write_version, write_versions


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables(configure(spark), data_dir)


def _ids(spark: SparkSession, column: str, ids: list[int] | None, fallback: DataFrame) -> DataFrame:
    if ids is None:
        return fallback.select(column)
    return spark.createDataFrame([(int(i),) for i in ids], f"{column} bigint")


# ----------------------------------------------------------------- cameras


def camera_photo_count(spark: SparkSession, data_dir: str, camera_ids: list[int] | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.camera_photo_count(_ids(spark, "camera_id", camera_ids, t.cameras), t.cameras, t.photos)


def camera_photos(spark: SparkSession, data_dir: str, camera_ids: list[int] | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.camera_photos(_ids(spark, "camera_id", camera_ids, t.cameras), t.photos)


def vehicle_photos(spark: SparkSession, data_dir: str, vehicle_keys: list[tuple[str, str]] | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    if vehicle_keys is None:
        req = t.vehicles.select(*schemas.VEHICLE_KEY)
    else:
        req = spark.createDataFrame(list(vehicle_keys), "vehicle_state string, vehicle_license_plate string")
    return C.vehicle_photos(req, t.photos, t.cameras)


def photos_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.photos_per_camera(t.cameras, t.photos)


def camera_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.camera_status_report(t.cameras, t.photos)


def hourly_camera_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hourly_camera_counts(_tables(spark, data_dir).photos)


def daily_highway_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return C.daily_highway_volume(t.photos, t.cameras)


def approx_daily_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return AP.approx_daily_distinct_vehicles(t.photos, t.cameras)


def approx_camera_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_camera_distinct_vehicles(_tables(spark, data_dir).photos)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return AP.approx_speed_quantiles(t.photos, t.cameras)


def approx_top_vehicles(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    return AP.approx_top_vehicles(_tables(spark, data_dir).photos, k)


def camera_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return AP.camera_volume_anomalies(t.photos, t.cameras)


def segment_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return AP.segment_speed_model(t.photos, t.cameras, t.highways)


def unplanned_camera_outages(spark: SparkSession, data_dir: str, min_hours: float = 12) -> DataFrame:
    """Long silences of cameras outside their planned downtime."""
    t = _tables(spark, data_dir)
    return C.unplanned_outages(t.photos, t.cameras, t.camera_downtime, min_hours)


def camera_clock_skew(spark: SparkSession, data_dir: str, max_hours: float = 1) -> DataFrame:
    """How far each camera's clock is ahead, from vehicles seen on both sides of it."""
    t = _tables(spark, data_dir)
    return M.camera_clock_skew(t.photos, t.cameras, max_hours)


def highway_transfers(spark: SparkSession, data_dir: str, max_hours: float = 2) -> DataFrame:
    """Moves of vehicles between highways, their usual duration, and the links between the two."""
    t = _tables(spark, data_dir)
    return M.highway_transfers(t.photos, t.cameras, t.interchanges, max_hours)


def traffic_slowdowns(spark: SparkSession, data_dir: str, min_steps: int = 3, factor: float = 1.5) -> DataFrame:
    """When and where traffic was unusually slow for the hour of day."""
    t = _tables(spark, data_dir)
    return TR.traffic_slowdowns(t.photos, t.cameras, min_steps, factor)


def closed_exit_traffic(spark: SparkSession, data_dir: str, max_hours: float = 2) -> DataFrame:
    """Traffic past each closed exit, to decide which exits to open first."""
    t = _tables(spark, data_dir)
    return TR.closed_exit_traffic(t.photos, t.cameras, t.exits, max_hours)


# ------------------------------------------------------------------- exits


def closed_exits(spark: SparkSession, data_dir: str, highway_nums: list[int] | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    req = None if highway_nums is None else _ids(spark, "highway_num", highway_nums, t.highways)
    return E.closed_exits(t.exits, req)


def closed_exit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return E.closed_exit_count(t.highways, t.exits)


def exits_after_opening(
    spark: SparkSession, data_dir: str, highway_nums: list[int] | None = None, output_dir: str | None = None
) -> DataFrame:
    """The exits table with requested highways opened, written as a new version."""
    t = _tables(spark, data_dir)
    req = _ids(spark, "highway_num", highway_nums, t.highways)
    path = write_version(E.exits_after_opening(t.highways, t.exits, req), output_dir or table_home(spark, data_dir, "exits"), note="exits opened")
    return spark.read.schema(schemas.EXITS).parquet(path)


def open_all_exits(
    spark: SparkSession, data_dir: str, highway_nums: list[int] | None = None, output_dir: str | None = None
) -> DataFrame:
    """Open the closed exits of the requested highways and report the counts.

    The counts come from the input snapshot; the new exits table is written
    as a new version before the counts are returned.
    """
    t = _tables(spark, data_dir)
    req = _ids(spark, "highway_num", highway_nums, t.highways)
    write_version(E.exits_after_opening(t.highways, t.exits, req), output_dir or table_home(spark, data_dir, "exits"), note="exits opened")
    return E.exits_opened(t.highways, t.exits, req)


def exit_change_history(
    spark: SparkSession, data_dir: str, highway_nums: list[int] | None = None, output_dir: str | None = None
) -> DataFrame:
    """Open highways one after the other, keep the exits table after each, and list the changes.

    ``highway_nums`` is the order of the openings; by default every highway in
    ascending order. Version n of the written table is the state after the
    n-th opening of a known highway.
    """
    t = _tables(spark, data_dir)
    if highway_nums is None:
        requests = t.highways.select("highway_num", F.col("highway_num").alias("seq"))
    else:
        requests = spark.createDataFrame(list(enumerate(highway_nums)), "seq bigint, highway_num bigint")
    openings = E.opening_order(t.highways, requests)
    notes = {r.version: f"highway {r.highway_num} opened" for r in openings.collect()}  # one short row per request
    if notes:
        write_versions(E.exit_versions(t.exits, openings), output_dir or scratch_path(spark, "exits"), notes)
    return E.exit_changes(t.exits, openings)


def exit_status_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.exit_status_by_state(_tables(spark, data_dir).exits)


def interchange_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return E.interchange_status(t.exits, t.interchanges)


# ----------------------------------------------------------------- network


def highway_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return N.highway_network_components(t.highways, t.exits, t.interchanges)


def highway_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return N.highway_hop_distance(t.highways, t.exits, t.interchanges)


def reachable_exits(spark: SparkSession, data_dir: str, start: tuple[int, int] | None = None) -> DataFrame:
    """Exits reachable from ``start`` = (highway_num, exit_num).

    Without a start, the exit with the smallest key is used.
    """
    t = _tables(spark, data_dir)
    if start is None:
        starts = t.exits.select(
            F.col("highway_num").alias("start_highway"), F.col("exit_num").alias("start_exit")
        ).orderBy("start_highway", "start_exit").limit(1)
    else:
        starts = spark.createDataFrame([(int(start[0]), int(start[1]))], "start_highway bigint, start_exit bigint")
    return N.reachable_exits(t.exits, t.interchanges, starts).select("highway_num", "exit_num", "interchanges_used")
