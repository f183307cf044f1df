"""Hand-worked results on the made-up edge-case network in fixture.py."""

import pytest
from pyspark.sql import functions as F

import fixture
from roadcam.operators import cameras as C
from roadcam.operators import exits as E
from roadcam.operators import fines as FI
from roadcam.operators import owners as O
from roadcam.operators import pairs as P


@pytest.fixture(scope="module")
def t(spark):
    return fixture.frames(spark)


def test_pairs_and_violations(t):
    pairs = P.photo_pairs(t["photos"], t["cameras"])
    assert pairs.count() == 15
    violations = P.speeding_pairs(t["photos"], t["cameras"], t["highways"])
    assert violations.count() == 7
    per_vehicle = {(r[0], r[1]): r[2] for r in O.violations_per_vehicle(violations).collect()}
    assert per_vehicle == {
        ("AA", "P000001"): 3, ("BB", "P000001"): 1, ("AA", "P000002"): 1,
        ("AA", "P000003"): 1, ("AA", "P000005"): 1,
    }


def test_pair_at_the_limit_is_not_a_violation(t):
    violations = P.speeding_pairs(t["photos"], t["cameras"], t["highways"])
    assert violations.where(F.col("vehicle_license_plate") == "P000004").count() == 0
    pairs = P.photo_pairs(t["photos"], t["cameras"]).where(F.col("vehicle_license_plate") == "P000004")
    assert pairs.count() == 1


def test_bucketed_join_equals_filtering_all_pairs(t):
    fast = P.speeding_pairs(t["photos"], t["cameras"], t["highways"]).select(*P.PAIR_COLUMNS)
    full = P.violations_from_pairs(P.pairs_with_markers(t["photos"], t["cameras"]), t["highways"]).select(*P.PAIR_COLUMNS)
    assert sorted(fast.collect()) == sorted(full.collect())


def test_owners_after_fines(t):
    violations = P.speeding_pairs(t["photos"], t["cameras"], t["highways"])
    per_owner = O.violations_per_owner(violations, t["vehicles"], t["owners"])
    after = O.owners_after_fines(t["owners"], O.owner_fines(per_owner))
    got = {(r.owner_state, r.owner_license_id): (r.speeding_violations, r.fine) for r in after.collect()}
    assert got == {
        ("AA", "L0000001"): (3, 150),
        ("BB", "L0000001"): (2, 40),
        ("AA", "L0000002"): (1, 10),
        ("AA", "L0000003"): (3, 170),
        ("AA", "L0000004"): (None, None),
    }
    assert after.count() == t["owners"].count()


def test_totals_by_cap(t):
    violations = P.speeding_pairs(t["photos"], t["cameras"], t["highways"])
    after = O.owners_after_fines(t["owners"], O.owner_fines(O.violations_per_owner(violations, t["vehicles"], t["owners"])))
    caps = [400, 370, 200, 60, 5, 0, None, -3]
    got = {r[0]: r[1] for r in FI.capped_totals(after, caps).collect()}
    assert got == {400: 370, 370: 370, 200: 180, 60: 50, 5: 0, 0: -1, None: 0, -3: -1}


def test_photos_per_camera(t):
    got = {r[0]: r[1] for r in C.photos_per_camera(t["cameras"], t["photos"]).collect()}
    assert got == {1: 8, 2: 5, 3: 5, 4: 2, 5: 1, 6: 1, 7: 0}


def test_closed_exits_and_opening(spark, t):
    got = {r[0]: r[1] for r in E.closed_exit_count(t["highways"], t["exits"]).collect()}
    assert got == {10: 1, 20: 1, 30: 0}
    req = spark.createDataFrame([(10,), (10,), (99,)], "highway_num bigint")
    opened = {r[0]: r[1] for r in E.exits_opened(t["highways"], t["exits"], req).collect()}
    assert opened == {10: 1, 99: -1}
    after = E.exits_after_opening(t["highways"], t["exits"], req)
    assert after.count() == t["exits"].count()
    states = {(r.highway_num, r.exit_num): r.is_exit_open for r in after.collect()}
    assert states == {(10, 1): True, (10, 2): True, (10, 3): None, (20, 1): False}
    again = E.exits_after_opening(t["highways"], after, req)
    assert sorted(again.collect()) == sorted(after.collect())
    assert {r[0]: r[1] for r in E.exits_opened(t["highways"], after, req).collect()} == {10: 0, 99: -1}


def test_camera_photo_count_statuses(spark, t):
    req = spark.createDataFrame([(1,), (7,), (904,)], "camera_id bigint")
    got = {r.camera_id: (r.photo_count, r.status) for r in C.camera_photo_count(req, t["cameras"], t["photos"]).collect()}
    assert got == {1: (8, 0), 7: (0, 0), 904: (None, -1)}


def test_fines_are_idempotent(t):
    violations = P.speeding_pairs(t["photos"], t["cameras"], t["highways"])
    per_owner = O.violations_per_owner(violations, t["vehicles"], t["owners"])
    once = O.owners_after_fines(t["owners"], O.owner_fines(per_owner))
    twice = O.owners_after_fines(once, O.owner_fines(per_owner))
    assert sorted(once.collect()) == sorted(twice.collect())
