"""Jobs over vehicles shuffle the photos once, and busy vehicles get the same rows another way. All sightings are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roadcam import schemas
from roadcam.operators import analytics, approx, episodes, movements, owners, pairs, traffic, zones

START = dt.datetime(2026, 3, 2, 8)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(1, 9), "CA", f"P{rng.randrange(6)}", START + dt.timedelta(minutes=rng.randrange(900))) for _ in range(250)]
    places = spark.createDataFrame([(i, 5 + i % 2, f"{3 * i}.5", i != 3) for i in range(1, 9)], "camera_id long, highway_num long, mile_marker string, is_camera_working boolean")
    return (
        spark.createDataFrame(rows + rows[:20], schemas.PHOTOS), places.withColumn("mile_marker", F.col("mile_marker").cast("decimal(4,1)")),
        spark.createDataFrame([(5, None, 40), (6, None, 0)], schemas.SCHEMAS["highways"]),
    )


def episodes_of(p, c, h):
    return episodes.speeding_episodes(pairs.speeding_pairs(p, c, h), sliced=False)


def transfers(p, c, h):
    return movements.highway_transfers(p, c, p.sparkSession.createDataFrame([], schemas.SCHEMAS["interchanges"]))


def closed_exits(p, c, h):
    exits = p.sparkSession.createDataFrame([(5, 1, 8.0, False), (5, 2, 20.0, True)], "highway_num long, exit_num long, mile_marker double, is_exit_open boolean")
    return traffic.closed_exit_traffic(p, c, exits.withColumn("mile_marker", F.col("mile_marker").cast("decimal(4,1)")))


def zone_violations(p, c, h):
    return zones.zone_violations(p, c, h, p.sparkSession.createDataFrame([], schemas.SCHEMAS["speed_zones"]))


def test_a_speed_beyond_whole_numbers_has_a_band(spark, tables):
    photos = spark.createDataFrame([(1, "CA", "A", START), (7, "CA", "A", START + dt.timedelta(microseconds=1))], schemas.PHOTOS)
    bands = analytics.speed_band_distribution(photos, *tables[1:]).collect()
    assert [(r.highway_num, r.band_low, r.pairs) for r in bands] == [(6, 2_147_483_640, 1)]


@pytest.fixture
def shuffles(spark):
    """Counts the shuffles by key of a plan without broadcasts, as for tables too large for them."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield lambda df, first="": df._jdf.queryExecution().executedPlan().toString().count(f"Exchange hashpartitioning({first}")
    for k, v in before.items():
        spark.conf.set(k, v)


def test_owners_are_moved_once_for_all_assessments(spark, shuffles):
    rows = [("CA", "1", "One", None, None, None, 7, 70), ("CA", "2", "Two", None, None, None, None, -5)]
    stored = spark.createDataFrame([*rows, rows[0]], schemas.OWNERS)
    fines = spark.createDataFrame([("CA", "1", 1, 2, 40), ("CA", "2", 0, 1, 10)], "owner_state string, owner_license_id string, set int, speeding_violations long, fine long")
    after = owners.owners_after_fines(stored, fines, 2)
    assert shuffles(after) == 2  # the owners and the fines
    found = after.select("set", "owner_license_id", "speeding_violations", "fine").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == [(0, "1", 7, 70), (0, "2", 1, 10), (1, "1", 2, 40), (1, "2", None, -5)]


def test_listing_all_pairs_moves_each_sighting_once(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = pairs.photo_pairs(*tables[:2])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # One shuffle counts the sightings per vehicle and highway, the other moves them.
    assert sum("Exchange hashpartitioning" in line and "Reused" not in line for line in plan.splitlines()) == 2
