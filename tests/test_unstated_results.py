"""Queries without reference SQL of their own.

Each is checked against a brute-force computation in plain Python, an exact
recomputation through other queries' SQL, a round trip, or the error bound
its estimate promises.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from helpers import data_dir, diff, duck, normalise

from roadcam.operators import analytics as A
from roadcam.plans import enforcement, quality, reports, roads
from roadcam.plans.oracles import ORACLES

FOLDERS = ["sf0.001", "odd"]


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir(folder), f"{table}.parquet")).to_pylist()


def rt(v):
    return v.rstrip(" ") if isinstance(v, str) else v


def key_text(values) -> str:
    def one(v):
        if v is None:
            return "\\N"
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S.%f")
        return str(rt(v))

    return "|".join(one(v) for v in values)


def clean_photo_rows(folder: str) -> set[tuple]:
    return {
        (r["camera_id"], rt(r["vehicle_state"]), rt(r["vehicle_license_plate"]), r["photo_timestamp"])
        for r in rows(folder, "photos")
    }


# ------------------------------------------------------------- integrity

PRIMARY_KEYS = {
    "highways": ["highway_num"],
    "exits": ["highway_num", "exit_num"],
    "interchanges": ["highway_num1", "exit_num1", "highway_num2", "exit_num2"],
    "cameras": ["camera_id"],
    "owners": ["owner_state", "owner_license_id"],
    "vehicles": ["vehicle_state", "vehicle_license_plate"],
    "photos": ["camera_id", "photo_timestamp"],
}

FOREIGN_KEYS = [
    ("exits_highway", "exits", ["highway_num"], "highways", ["highway_num"]),
    ("interchanges_exit1", "interchanges", ["highway_num1", "exit_num1"], "exits", ["highway_num", "exit_num"]),
    ("interchanges_exit2", "interchanges", ["highway_num2", "exit_num2"], "exits", ["highway_num", "exit_num"]),
    ("cameras_highway", "cameras", ["highway_num"], "highways", ["highway_num"]),
    ("vehicles_owner", "vehicles", ["owner_state", "owner_license_id"], "owners", ["owner_state", "owner_license_id"]),
    ("photos_camera", "photos", ["camera_id"], "cameras", ["camera_id"]),
    ("photos_vehicle", "photos", ["vehicle_state", "vehicle_license_plate"], "vehicles",
     ["vehicle_state", "vehicle_license_plate"]),
]

# Declared column widths, in characters.
LENGTH_LIMITS = [
    ("exits", "exit_state", 2), ("owners", "owner_state", 2), ("vehicles", "owner_state", 2),
    ("vehicles", "vehicle_state", 2), ("photos", "vehicle_state", 2),
    ("vehicles", "vehicle_license_plate", 7), ("photos", "vehicle_license_plate", 7),
    ("owners", "owner_license_id", 8), ("vehicles", "owner_license_id", 8),
    ("vehicles", "color", 2), ("exits", "exit_city", 20), ("exits", "description", 60),
    ("owners", "name", 60), ("owners", "address", 60),
]


@pytest.mark.parametrize("folder", FOLDERS)
def test_primary_key_report_matches_brute_force(spark, folder):
    want = []
    for table, key in PRIMARY_KEYS.items():
        counts = Counter(tuple(rt(r[c]) for c in key) for r in rows(folder, table))
        for value, n in counts.items():
            if any(v is None for v in value):
                want.append((table, key_text(value), n, "null"))
            elif n > 1:
                want.append((table, key_text(value), n, "duplicate"))
    got = [tuple(r) for r in quality.check_primary_keys(spark, data_dir(folder)).collect()]
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_foreign_key_report_matches_brute_force(spark, folder):
    want = []
    for name, child, cols, parent, parent_cols in FOREIGN_KEYS:
        parents = {tuple(rt(r[c]) for c in parent_cols) for r in rows(folder, parent)}
        refs = Counter(tuple(rt(r[c]) for c in cols) for r in rows(folder, child))
        for value, n in refs.items():
            if all(v is not None for v in value) and value not in parents:
                want.append((name, child, key_text(value), n))
    got = [tuple(r) for r in quality.check_foreign_keys(spark, data_dir(folder)).collect()]
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_width_report_matches_brute_force(spark, folder):
    want = []
    for table, column, limit in LENGTH_LIMITS:
        counts = Counter(r[column] for r in rows(folder, table) if r[column] is not None)
        for value, n in counts.items():
            if len(value.rstrip(" ")) > limit:
                want.append((table, column, value, n, len(value.rstrip(" "))))
    got = [tuple(r) for r in quality.check_column_types(spark, data_dir(folder)).collect()]
    assert not diff(got, want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_misread_plate_candidates_match_brute_force(spark, folder):
    photos = clean_photo_rows(folder)
    registered = {(rt(r["vehicle_state"]), rt(r["vehicle_license_plate"])) for r in rows(folder, "vehicles")}
    seen = Counter((s, p) for _, s, p, _ in photos if s is not None and p is not None)
    want = []
    for (state, plate), n in seen.items():
        if (state, plate) in registered:
            continue
        for rs, rp in registered:
            if rs == state and len(rp) == len(plate) and sum(a != b for a, b in zip(rp, plate)) == 1:
                want.append((state, plate, rp, n))
    got = [tuple(r) for r in quality.plate_misread_candidates(spark, data_dir(folder)).collect()]
    assert not diff(got, want), diff(got, want)


# Code columns that lose trailing blanks on load.
CODE_COLUMNS = {"exit_state", "owner_state", "vehicle_state", "vehicle_license_plate", "owner_license_id", "color"}


def test_registry_load_counts_and_rerun(spark, tmp_path):
    folder = "odd"
    want = []
    for table, key in PRIMARY_KEYS.items():
        raw = rows(folder, table)
        distinct = {tuple((k, rt(v) if k in CODE_COLUMNS else v) for k, v in r.items()) for r in raw}
        per_key = Counter(tuple(dict(r)[c] for c in key) for r in distinct)
        loaded = sum(
            1 for r in distinct
            if all(dict(r)[c] is not None for c in key) and per_key[tuple(dict(r)[c] for c in key)] == 1
        )
        want.append((table, len(raw), loaded, len(distinct) - loaded))
    location = str(tmp_path / "warehouse")
    first = [tuple(r) for r in quality.load_registry_tables(spark, data_dir(folder), "load_check", location).collect()]
    assert not diff(first, want), diff(first, want)
    snapshot = {t: normalise(spark.table(f"load_check.{t}").collect()) for t in PRIMARY_KEYS}
    second = [tuple(r) for r in quality.load_registry_tables(spark, data_dir(folder), "load_check", location).collect()]
    assert not diff(second, want), diff(second, want)
    for t in PRIMARY_KEYS:
        assert normalise(spark.table(f"load_check.{t}").collect()) == snapshot[t]
        assert sum(snapshot[t].values()) == dict((w[0], w[2]) for w in want)[t]


# ------------------------------------------------------------- estimates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_distinct_estimates_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = {(h, d): v for h, d, _, v in duck(path).execute(ORACLES["daily_highway_volume"]).fetchall()}
    got = {(r.highway_num, r.day): r.vehicles_estimate for r in roads.approx_daily_distinct_vehicles(spark, path).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert (got[k] == 0) == (v == 0)
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_camera_hour_distinct_estimates_within_five_percent(spark, folder):
    exact: dict = defaultdict(set)
    for cam, s, p, ts in clean_photo_rows(folder):
        hour = ts.replace(minute=0, second=0, microsecond=0)
        exact[(cam, hour)]
        if s is not None and p is not None:
            exact[(cam, hour)].add((s, p))
    got = {
        (r.camera_id, r.hour_start): r.vehicles_estimate
        for r in roads.approx_camera_distinct_vehicles(spark, data_dir(folder)).collect()
    }
    assert set(got) == set(exact)
    for k, vs in exact.items():
        assert (got[k] == 0) == (len(vs) == 0)
        assert abs(got[k] - len(vs)) <= 0.05 * len(vs), (k, got[k], len(vs))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_speed_quantiles_within_one_percent_rank(spark, folder):
    path = data_dir(folder)
    speeds: dict = defaultdict(list)
    for r in duck(path).execute(ORACLES["photo_pairs"]).fetchall():
        if r[7] is not None:
            speeds[r[0]].append(r[9])
    got = {r.highway_num: r for r in roads.approx_speed_quantiles(spark, path).collect()}
    assert set(got) == set(speeds)
    for h, vs in speeds.items():
        vs.sort()
        n = len(vs)
        assert got[h].pairs == n
        for q, est in ((0.5, got[h].p50_mph), (0.95, got[h].p95_mph)):
            lo = max(1, math.ceil((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert vs[lo - 1] - 1e-9 <= est <= vs[hi - 1] + 1e-9, (h, q, est, vs[lo - 1], vs[hi - 1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_vehicles_within_stated_error(spark, folder):
    k = 50
    counts = Counter((s, p) for _, s, p, _ in clean_photo_rows(folder) if s is not None and p is not None)
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[k - 1] if len(counts) >= k else 0
    got = {(r.vehicle_state, r.vehicle_license_plate): r.photos_estimate
           for r in roads.approx_top_vehicles(spark, data_dir(folder)).collect()}
    assert len(got) <= k
    for v, est in got.items():
        assert abs(est - counts[v]) <= 0.001 * total, (v, est, counts[v])
    for v, c in counts.items():
        if c > kth + 0.002 * total:
            assert v in got, v


def test_violation_sample_is_reproducible_and_uniform(spark):
    path = data_dir("sf0.01")
    violations = enforcement.speeding_pairs(spark, path)
    n = violations.count()
    p = 0.05
    sample = normalise(enforcement.sampled_violation_audit(spark, path, p, 7).collect())
    assert abs(sum(sample.values()) - p * n) <= 4 * math.sqrt(n * p * (1 - p))
    # The same seed draws the same rows whatever the partitioning.
    for parts in (3, 17):
        again = A.sampled_violation_audit(violations.repartition(parts), p, 7)
        assert normalise(again.collect()) == sample
    keys = normalise(violations.select(*A.P.PAIR_COLUMNS, "mph").collect())
    assert not (sample - keys)
    other = normalise(enforcement.sampled_violation_audit(spark, path, p, 8).collect())
    assert other != sample


# ------------------------------------------------- feed-driven recounts


def test_report_lines_follow_the_message_formats(spark, tmp_path):
    path = data_dir("sf0.001")
    lines = reports.demo_report_lines(spark, path, str(tmp_path / "lines")).orderBy("seq").collect()
    assert [r.seq for r in lines] == list(range(1, 13))
    counts = {r.camera_id: r for r in roads.camera_photo_count(spark, path).collect()}
    for r, cam in zip(lines[:4], reports.DEMO_CAMERAS):
        c = counts.get(cam)
        if c is None or c.status == -1:
            assert r.line == f"No camera exists whose id is {cam}"
        else:
            assert r.line.startswith(f"Camera {cam}, on ") and r.line.endswith(" photos.")
    for r in lines[4:8]:
        assert r.line.endswith("exits were opened by openAllExits") or r.line.startswith("There is no highway")
    totals = dict(enforcement.fine_totals_by_cap(spark, path).select("max_fine_total", "total_fines").collect())
    for r, cap in zip(lines[8:], reports.DEMO_CAPS):
        assert r.line == f"Total fines for maxFineTotal {cap} is {totals[cap]}"
