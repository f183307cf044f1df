"""Speed quantiles come from summaries of the pairs' speeds. All sightings are made up for the test."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from roadcam.operators import approx
from roadcam.operators import pairs as P


def test_a_summary_is_short_and_keeps_ranks():
    rng = np.random.default_rng(5)
    highway, mph = np.repeat([3, 8, 9], [50_000, 1001, 7]), rng.gamma(2.0, 20.0, 51_008)
    rows = approx.speed_summary(highway, mph).to_pandas()
    for h, of_one in rows.groupby("highway_num"):
        speeds, upto = np.sort(mph[highway == h]), of_one.pairs.cumsum().to_numpy()
        assert len(of_one) <= approx.STEPS and upto[-1] == len(speeds)
        assert (speeds[upto - 1] == of_one.mph).all() and of_one.pairs.max() <= math.ceil(len(speeds) / approx.STEPS)


def test_quantiles_of_listed_pairs(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(1, 7), "CA", f"P{int(rng.random() ** 3 * 9)}", f"2026-03-01 {rng.randrange(24):02d}:{rng.randrange(60):02d}:00") for _ in range(900)]
    photos = spark.createDataFrame(rows + rows[:50], "camera_id long, vehicle_state string, vehicle_license_plate string, photo_timestamp string")
    photos = photos.withColumn("photo_timestamp", F.col("photo_timestamp").cast("timestamp_ntz"))
    places = [(i, 5 + i % 2, None if i == 6 else 1.5 * i, True) for i in range(1, 7)]
    cameras = spark.createDataFrame(places, "camera_id long, highway_num long, mile_marker double, is_camera_working boolean")
    cameras = cameras.withColumn("mile_marker", F.col("mile_marker").cast("decimal(4,1)"))
    speeds = {}
    for h, mph in P.pairs_with_markers(photos, cameras).where("mph IS NOT NULL").select("highway_num", "mph").collect():
        speeds.setdefault(h, []).append(mph)
    for block in (1000, 20):
        got = {r.highway_num: r for r in approx.approx_speed_quantiles(photos, cameras, block).collect()}
        assert got.keys() == speeds.keys() == {5, 6}
        for h, values in speeds.items():
            n, values = len(values), sorted(values)
            assert got[h].pairs == n > 5000
            for q, estimate in ((0.5, got[h].p50_mph), (0.95, got[h].p95_mph)):
                assert values[math.ceil(q * n) - 1] <= estimate <= values[math.ceil((q + 1 / approx.STEPS) * n) - 1]


def test_pairs_are_worked_through_in_parts(monkeypatch):
    # Two cells of one block each, then one where two blocks meet and only pairs between them count.
    us = np.array([0, 10, 20, 0, 10, 0, 10, 20]) * 60_000_000
    tenths, earlier = np.array([0, 100, 150, 0, 50, 0, 10, 30]), np.array([0, 1, 2, 0, 1, 0, 1, 2])
    own, both = np.array([0, 0, 0, 0, 0, 0, 0, 1]), np.array([0] * 5 + [1] * 3)
    rows = np.stack([np.array([5, 5, 5, 6, 6, 6, 6, 6]), us, tenths, earlier, own, both])
    for at_once in (1, 2, 100):
        monkeypatch.setattr(approx, "PAIRS_AT_ONCE", at_once)
        parts = list(approx.pair_speeds(rows))
        assert len(parts) > 1 or at_once == 100
        found = [(h, round(v, 6)) for highways, speeds in parts for h, v in zip(highways.tolist(), speeds.tolist(), strict=True)]
        assert found == [(5, 60), (5, 45), (5, 30), (6, 30), (6, 9), (6, 12)]
