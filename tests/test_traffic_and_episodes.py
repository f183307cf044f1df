"""Slowdowns, episodes and refunds on small made-up traffic where the result is plain to see."""

import datetime as dt
import random
from decimal import Decimal

from roadcam import schemas
from roadcam.operators import episodes, pairs, traffic

START = dt.datetime(2026, 3, 2, 8)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def road(spark, *markers):
    cameras = [(i, 1, Decimal(m), True) for i, m in enumerate(markers, 1)]
    return spark.createDataFrame(cameras, "camera_id long, highway_num long, mile_marker decimal(4,1), is_camera_working boolean")


def seen(spark, rows):
    return spark.createDataFrame([(c, "MA", plate, at(m)) for c, plate, m in rows], schemas.PHOTOS)


def test_lower_medians_of_groups_larger_than_a_part(spark, monkeypatch):
    monkeypatch.setattr(traffic, "PART", 3)
    rng = random.Random(5)
    groups = {k: [rng.randrange(12) for _ in range(n)] for k, n in enumerate([1, 2, 7, 60, 61])}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, v long")
    got = {r["k"]: r["m"] for r in traffic.lower_medians(rows, ["k"], "v", "m").collect()}
    assert got == {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in groups.items()}


def test_slow_hours_in_a_row_are_one_slowdown(spark):
    day, minutes = 24 * 60, {0: 10, 1: 10, 2: 10, 3: 30}  # the fourth day is slow at 8 and 9 o'clock
    rows = []
    for d, takes in minutes.items():
        for hour in (0, 1):
            for car in range(3):
                begin = d * day + hour * 60 + car
                rows += [(1, f"D{d}H{hour}C{car}", begin), (2, f"D{d}H{hour}C{car}", begin + takes)]
    rows += [(1, "ALONE", 2 * day + 300), (2, "ALONE", 2 * day + 400)]
    found = traffic.traffic_slowdowns(seen(spark, rows), road(spark, "1.0", "11.0")).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, at(3 * day), at(3 * day + 120), 6, 3.0)]


def test_violations_that_touch_are_one_episode(spark):
    cameras = road(spark, "0.0", "10.0", "20.0")
    highways = spark.createDataFrame([(1, Decimal("50.0"), 60)], schemas.HIGHWAYS)
    # 10 miles in 5 minutes are too fast. The second drive starts two hours later, across a full hour.
    photos = seen(spark, [(1, "A", 0), (2, "A", 5), (3, "A", 10), (3, "A", 178), (2, "A", 183)])
    found = episodes.speeding_episodes(pairs.speeding_pairs(photos, cameras, highways)).orderBy("episode_start").collect()
    assert [tuple(r)[3:7] for r in found] == [(at(0), at(10), 3, 3), (at(178), at(183), 1, 2)]


def test_sound_photos_respect_open_and_reversed_downtimes(spark):
    cameras = road(spark, "0.0", "10.0", "20.0", "30.0")
    downtime = spark.createDataFrame(
        [(1, 1, None, at(5), "x"), (2, 2, at(5), None, "x"), (3, 3, at(9), at(1), "x"), (4, 4, at(2), at(5), "x"), (5, 4, at(3), at(6), None)], schemas.CAMERA_DOWNTIME
    )
    photos = seen(spark, [(c, "A", m) for c in (1, 2, 3, 4) for m in (1, 5, 8)])
    found = {(r["camera_id"], (r["photo_timestamp"] - START).seconds // 60) for r in episodes.sound_photos(photos, cameras, downtime).collect()}
    assert found == {(1, 5), (1, 8), (2, 1), (3, 1), (3, 5), (3, 8), (4, 1), (4, 8)}
