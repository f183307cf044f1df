"""Property tests against plain Python versions of the same rules."""

import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadcam.operators import fines as FI
from roadcam.operators import pairs as P
from roadcam.operators.sequences import earlier_counts, last_flagged_times, previous_times


def greedy_total(fines, cap):
    """The capped walk written as the plain loop it describes."""
    if cap is None:
        return 0
    if cap <= 0:
        return -1
    total = 0
    for fine in sorted([f for f in fines if f is not None], reverse=True):
        if total == cap:
            break
        if total + fine <= cap:
            total += fine
    return total


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.integers(-30, 200)), max_size=25),
    st.lists(st.one_of(st.none(), st.integers(-5, 400)), min_size=1, max_size=4),
)
def test_capped_walk_equals_the_loop(spark, fines, caps):
    df = spark.createDataFrame([(f,) for f in fines], "fine int")
    got = {r[0]: r[1] for r in FI.capped_totals(df, caps).collect()}
    for cap in caps:
        assert got[cap] == greedy_total(fines, cap), (fines, cap)


def test_capped_walk_example(spark):
    df = spark.createDataFrame([(150,), (40,), (40,), (10,)], "fine int")
    assert FI.capped_total(df, 210).collect()[0][1] == 200


def test_distinct_times_give_all_pairs(spark):
    rows = [(1, "AA", "X1", f"2026-03-01 0{i}:00:00") for i in range(7)]
    rows += [(1, "AA", "X1", "2026-03-01 03:00:00")] * 2  # exact repeats count once
    photos = spark.createDataFrame(rows, "camera_id bigint, vehicle_state string, vehicle_license_plate string, photo_timestamp string")
    photos = photos.withColumn("photo_timestamp", F.col("photo_timestamp").cast("timestamp_ntz"))
    cameras = spark.createDataFrame([(1, 5, 1.0, True)], "camera_id bigint, highway_num bigint, mile_marker double, is_camera_working boolean")
    cameras = cameras.withColumn("mile_marker", F.col("mile_marker").cast("decimal(4,1)"))
    assert P.photo_pairs(photos, cameras).count() == 7 * 6 // 2


def test_results_do_not_depend_on_partitioning(spark):
    import fixture

    t = fixture.frames(spark)
    base = sorted(P.speeding_pairs(t["photos"], t["cameras"], t["highways"]).collect())
    spread = sorted(P.speeding_pairs(t["photos"].repartition(7), t["cameras"].repartition(3), t["highways"]).collect())
    assert base == spread


def test_sliced_sequences_match_brute_force(spark):
    rnd = random.Random(11)
    stamps = sorted({rnd.randint(0, 5 * 3600) for _ in range(120)})
    rows = [("k" + str(rnd.randint(0, 2)), s) for s in stamps]
    df = spark.createDataFrame(rows, "k string, s long").withColumn(
        "ts", F.timestamp_seconds(F.col("s")).cast("timestamp_ntz")
    ).withColumn("flag", (F.col("s") % 7) == 0)
    prev = {(r.k, r.s): r.prev_ts for r in previous_times(df, ["k"], "ts").collect()}
    earlier = {(r.k, r.s): r.earlier for r in earlier_counts(df, ["k"], "ts").collect()}
    flagged = {(r.k, r.s): r.last for r in last_flagged_times(df, ["k"], "ts", "flag", "last").collect()}
    by_key = {}
    for k, s in rows:
        by_key.setdefault(k, []).append(s)
    for k, ss in by_key.items():
        ss.sort()
        for i, s in enumerate(ss):
            p = prev[(k, s)]
            assert (p is None and i == 0) or (p is not None and int(p.timestamp()) == ss[i - 1])
            assert earlier[(k, s)] == i
            marks = [x for x in ss[: i + 1] if x % 7 == 0]
            f = flagged[(k, s)]
            assert (f is None and not marks) or (f is not None and int(f.timestamp()) == marks[-1])
