"""Feeds stored as folders, field patterns at line ends, and unusual camera hours."""

import datetime as dt
import os

import pytest

from roadcam.operators.approx import camera_volume_anomalies
from roadcam.plans import enforcement


def test_no_caps_give_no_totals(spark):
    assert enforcement.fine_totals_by_cap(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), []).collect() == []


def test_dead_camera_and_wrong_clock(spark):
    start, rows = dt.datetime(2026, 3, 1), []
    for hour in range(20 * 24):
        at = start + dt.timedelta(hours=hour)
        for camera, until in ((1, 20), (2, 12)):
            rows += [(camera, "NY", f"P{i}", at + dt.timedelta(minutes=i)) for i in range(5) if hour < until * 24]
    rows.append((1, "NY", "P9", dt.datetime(1970, 1, 1)))
    photos = spark.createDataFrame(rows, "camera_id long, vehicle_state string, vehicle_license_plate string, photo_timestamp timestamp_ntz")
    cameras = spark.createDataFrame([(1,), (2,)], "camera_id long")
    found = camera_volume_anomalies(photos, cameras).collect()
    assert [(r["camera_id"], r["hour_start"]) for r in found if r["kind"] == "clock"] == [(1, dt.datetime(1970, 1, 1))]
    dead = sorted(r["hour_start"] for r in found if r["kind"] == "outage")
    assert {r["camera_id"] for r in found if r["kind"] == "outage"} == {2}
    assert (dead[0], dead[-1], len(dead)) == (start + dt.timedelta(days=12), start + dt.timedelta(days=20, hours=-1), 8 * 24)
    assert all(r["kind"] in ("clock", "outage") for r in found)
