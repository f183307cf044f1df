"""Billing lists, fine differences, speed zones, exit history, text extracts, hot vehicles."""

import datetime as dt
import decimal

import pytest

from fixture import frames
from helpers import data_dir, normalise

from roadcam import schemas
from roadcam.operators import fines as FI
from roadcam.operators import owners as O
from roadcam.operators import pairs as P
from roadcam.operators import zones as Z
from roadcam.plans import quality, roads
from roadcam.sources import extracts as X
from roadcam.sources.tables import read_version


@pytest.mark.parametrize("cap", [210, 200, 190, 5, 0, -1, None])
def test_billed_owners_add_up_to_the_capped_total(spark, cap):
    fines = [("AA", "1", 150), ("AA", "3", 40), ("AA", "2", 40), ("AA", "4", 10), ("AA", "5", -5), ("AA", "6", 0), ("AA", "7", None)]
    owners = spark.createDataFrame(fines, "owner_state string, owner_license_id string, fine int")
    rows = sorted(FI.fines_within_cap(owners, cap).collect())
    want = {210: ["1", "2", "4", "5"], 200: ["1", "2", "4"], 190: ["1", "2"], 5: ["5"]}
    assert [r.owner_license_id for r in rows] == want.get(cap, [])
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert [r.running_total for r in rows] == [sum(x.fine for x in rows[: i + 1]) for i in range(len(rows))]
    if rows:
        assert rows[-1].running_total == FI.capped_total(owners, cap).first().total_fines


def test_fine_differences(spark):
    def owners(*rows):
        return spark.createDataFrame(
            [(s, i, None, None, None, None, n, f) for s, i, n, f in rows], schemas.OWNERS
        )

    before = owners(("AA", "1", 0, 0), ("AA ", "2", None, 0), ("AA", "3", None, None), ("AA", "4", 1, 10))
    after = owners(("AA", "1", 1, 10), ("AA", "2", 0, 0), ("AA", "3", None, None), ("aa", "4", 1, 10))
    want = {("AA", "1", 0, 1, 0, 10), ("AA", "2", None, 0, 0, 0), ("AA", "4", 1, None, 10, None), ("aa", "4", None, 1, None, 10)}
    assert {tuple(r) for r in O.fine_differences(before, after).collect()} == want
    assert {tuple(r) for r in O.fine_differences(after, before).collect()} == {(s, i, b, a, d, c) for s, i, a, b, c, d in want}
    assert O.fine_differences(before, before).count() == 0


def test_zones_allow_exactly_the_lawful_time(spark):
    # 10 miles at 70, 10 at 35 and the 40 beyond at the highway's 60.
    t = frames(spark)
    zones = [
        (1, 10, decimal.Decimal("0.0"), decimal.Decimal("20.0"), 70),
        (2, 10, decimal.Decimal("10.0"), decimal.Decimal("20.0"), 35),
        (3, 10, decimal.Decimal("30.0"), decimal.Decimal("20.0"), 1),
        (4, 10, None, decimal.Decimal("20.0"), 1),
        (5, 10, decimal.Decimal("0.0"), decimal.Decimal("60.0"), 0),
    ]
    zones = spark.createDataFrame(zones, schemas.SPEED_ZONES)
    start = dt.datetime(2024, 3, 1, 8)
    lawful = (10 * 3_600_000_000 * 3) / 70 + 40 * 60_000_000  # 30/70 of an hour is no whole microsecond
    to_last = dt.timedelta(microseconds=int(lawful))
    photos = [(1, "AA", "FAST", start), (3, "AA", "FAST", start + to_last)]
    photos += [(1, "AA", "SLOW", start), (3, "AA", "SLOW", start + to_last + dt.timedelta(microseconds=1))]
    # 40 miles at 60 take exactly 40 minutes, which is no violation.
    photos += [(3, "AA", "EVEN", start), (2, "AA", "EVEN", start + dt.timedelta(minutes=40))]
    found = Z.zone_violations(spark.createDataFrame(photos, schemas.PHOTOS), t["cameras"], t["highways"], zones)
    assert [r.vehicle_license_plate for r in found.collect()] == ["FAST"]


def test_without_zones_the_posted_limits_hold(spark):
    t = frames(spark)
    zoned = Z.zone_violations(t["photos"], t["cameras"], t["highways"], t["speed_zones"])
    plain = P.speeding_pairs(t["photos"], t["cameras"], t["highways"])
    assert normalise(zoned.select(*P.PAIR_COLUMNS).collect()) == normalise(plain.select(*P.PAIR_COLUMNS).collect())


def test_every_exit_version_stays_readable(spark, tmp_path):
    path, base = data_dir("sf0.001"), str(tmp_path / "exits")
    first, second = [r.highway_num for r in roads.closed_exit_count(spark, path).where("closed_exits > 0").orderBy("highway_num").limit(2).collect()]
    history = roads.exit_change_history(spark, path, [second, -1, first, second], base).orderBy("version").collect()
    assert [(r.version, r.highway_num) for r in history] == [(1, second), (2, first), (3, second)]
    assert history[0].exits_opened > 0 and history[2].changed_exits == []
    for version, opened in [(1, [second]), (2, [second, first]), (3, [second, first])]:
        want = roads.exits_after_opening(spark, path, opened)
        assert normalise(read_version(spark, base, schemas.EXITS, version).collect()) == normalise(want.collect())


def test_text_extracts(spark, tmp_path):
    # Made-up lines, some of them deliberately broken.
    lines = [
        ("exits", 1, r"7|1||12.25|Town|AB |TRUE", r"7|1||12.3|Town|AB|t"),
        ("exits", 2, r"7|2|\N|-0.04|\N|\N|\N", r"7|2|\N|0.0|\N|\N|\N"),
        ("exits", 3, r"7|3|x|999.95|Town|AB|f", "value"),
        ("exits", 4, r"\N|3|x|9|Town|AB|f", "key"),
        ("exits", 5, r"7|3|x|9|Town|AB", "fields"),
        ("exits", 6, r"7|3|x|9|Town|AB|?", "value"),
        ("cameras", 1, r"7||1.0|t", "value"),
        ("cameras", 2, "7|1|0.049999999999999999|F\n", "value"),
        ("cameras", 3, r"7|1|0.049999999999999999|F", r"7|1|0.0|f"),
        ("owners", 1, r"|L1|" + "n" * 60 + r"  | a |2024-02-29|\N|1|-5", r"|L1|" + "n" * 60 + r"  | a |2024-02-29|\N|1|-5"),
        ("owners", 2, r"AB|L1|n|a|2023-02-29|\N|1|0", "value"),
        ("owners", 3, "AB|L1|" + "n" * 61 + r"|a|\N|\N|1|0", "value"),
        ("photos", 1, r"1|2", "table"),
    ]
    table = spark.createDataFrame([x[:3] for x in lines], schemas.REGISTRY_LINES)
    table.write.parquet(str(tmp_path / "in" / "registry_lines.parquet"))
    loaded = quality.load_delimited(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = {(r.table_name, r.line_no): r.line for r in loaded.collect()}
    rejects = {(r.table_name, r.line_no): r.reason for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()}
    assert got | rejects == {(t, n): want for t, n, _, want in lines}
    assert len(rejects) == 9
    again = X.with_reasons(loaded)
    assert again.where("reason IS NOT NULL").count() == 0
    assert {(r.table_name, r.line_no): r.line for t in X.EXTRACT_TABLES for r in X.as_lines(X.typed_rows(again, t), t).collect()} == got


def test_the_violation_join_splits_a_hot_vehicle(spark):
    t = frames(spark)
    hot = spark.range(0, 60_000, 10).selectExpr(
        "1 + id % 3 AS camera_id", "'AA' AS vehicle_state", "'HOT' AS vehicle_license_plate",
        "timestamp_micros(id * 100000)::timestamp_ntz AS photo_timestamp",
    )
    low = {
        # Spark splits by the tasks that wrote a partition, so there must be several.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        found = P.speeding_pairs(hot, t["cameras"], t["highways"]).groupBy("highway_num").count()
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
