"""Reference SQL (DuckDB dialect) that states what queries return.

Each statement is a self-contained query over the stored tables registered
as views under their own names, using the same default parameters as the
job of the same name. Tests run it in DuckDB and compare its rows with the
Spark job's. The statements share a few common table expressions, written
out once below.
"""

# Distinct photos with codes trimmed; sightings at known cameras.
PHOTOS_CTE = """
p AS (SELECT DISTINCT camera_id, rtrim(vehicle_state) AS vehicle_state,
             rtrim(vehicle_license_plate) AS vehicle_license_plate, photo_timestamp FROM photos),
sg AS (SELECT p.*, c.highway_num, c.mile_marker, c.is_camera_working FROM p JOIN cameras c USING (camera_id))
"""

# Every earlier/later pair of one vehicle on one highway, with measures.
PAIRS_CTE = PHOTOS_CTE + """,
ps AS (SELECT * FROM sg WHERE vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL AND highway_num IS NOT NULL),
pr AS (
  SELECT a.highway_num, a.vehicle_state, a.vehicle_license_plate,
         a.camera_id AS camera_id1, a.photo_timestamp AS photo_timestamp1,
         b.camera_id AS camera_id2, b.photo_timestamp AS photo_timestamp2,
         CAST(abs(b.mile_marker - a.mile_marker) AS DECIMAL(5,1)) AS distance,
         epoch_us(b.photo_timestamp) - epoch_us(a.photo_timestamp) AS us
  FROM ps a JOIN ps b ON a.highway_num = b.highway_num AND a.vehicle_state = b.vehicle_state
    AND a.vehicle_license_plate = b.vehicle_license_plate AND b.photo_timestamp > a.photo_timestamp),
pm AS (SELECT *, us / 3600000000.0 AS hours, CAST(distance AS DOUBLE) / (us / 3600000000.0) AS mph FROM pr)
"""

# Violations, charges and per-owner counts.
VIOLATIONS_CTE = PAIRS_CTE + """,
vi AS (SELECT pm.*, h.speed_limit FROM pm JOIN highways h USING (highway_num)
       WHERE h.speed_limit IS NOT NULL AND distance IS NOT NULL AND distance > 0
         AND CAST(distance * 10 AS BIGINT) * 360000000 > CAST(h.speed_limit AS HUGEINT) * us),
ok AS (SELECT DISTINCT rtrim(owner_state) AS owner_state, rtrim(owner_license_id) AS owner_license_id FROM owners),
ch AS (SELECT DISTINCT rtrim(v.vehicle_state) AS vehicle_state, rtrim(v.vehicle_license_plate) AS vehicle_license_plate,
              rtrim(v.owner_state) AS owner_state, rtrim(v.owner_license_id) AS owner_license_id
       FROM vehicles v
       WHERE v.owner_state IS NOT NULL AND v.owner_license_id IS NOT NULL
         AND (rtrim(v.owner_state), rtrim(v.owner_license_id)) IN (SELECT (owner_state, owner_license_id) FROM ok)),
vo AS (SELECT ch.owner_state, ch.owner_license_id, count(*) AS n
       FROM vi JOIN ch USING (vehicle_state, vehicle_license_plate) GROUP BY ALL),
od AS (SELECT DISTINCT rtrim(owner_state) AS owner_state, rtrim(owner_license_id) AS owner_license_id,
              name, address, start_date, expiration_date, speeding_violations, fine FROM owners),
oa AS (SELECT od.owner_state, od.owner_license_id, od.name, od.address, od.start_date, od.expiration_date,
              CAST(coalesce(vo.n, od.speeding_violations) AS INTEGER) AS speeding_violations,
              CAST(coalesce(CASE WHEN vo.n >= 3 THEN 50 * vo.n WHEN vo.n = 2 THEN 40 WHEN vo.n = 1 THEN 10 END, od.fine) AS INTEGER) AS fine
       FROM od LEFT JOIN vo USING (owner_state, owner_license_id))
"""

TIER = "CAST(CASE WHEN n >= 3 THEN 50 * n WHEN n = 2 THEN 40 WHEN n = 1 THEN 10 ELSE 0 END AS BIGINT)"


def _walk(fines_relation: str, caps: list[int]) -> str:
    """The greedy capped walk as a recursive CTE over distinct fine amounts."""
    values = ", ".join(f"({c})" for c in caps)
    return f"""
caps(cap) AS (VALUES {values}),
fh AS (SELECT CAST(fine AS BIGINT) AS fine, count(*) AS n FROM {fines_relation} WHERE fine IS NOT NULL GROUP BY 1),
pos AS (SELECT fine, n, row_number() OVER (ORDER BY fine DESC) AS i FROM fh WHERE fine > 0),
neg AS (SELECT coalesce(sum(fine * n), 0) AS s FROM fh WHERE fine < 0),
walk(cap, i, total) AS (
  SELECT cap, 0, CAST(0 AS BIGINT) FROM caps WHERE cap > 0
  UNION ALL
  SELECT w.cap, w.i + 1,
         w.total + pos.fine * least(pos.n, CAST(floor((w.cap - w.total) / pos.fine) AS BIGINT))
  FROM walk w JOIN pos ON pos.i = w.i + 1),
fin AS (SELECT cap, arg_max(total, i) AS total FROM walk GROUP BY cap)
SELECT CAST(c.cap AS BIGINT) AS max_fine_total,
       CAST(CASE WHEN c.cap <= 0 THEN -1
                 WHEN fin.total = c.cap THEN fin.total
                 ELSE fin.total + (SELECT s FROM neg) END AS BIGINT) AS total_fines
FROM caps c LEFT JOIN fin ON fin.cap = c.cap
"""


PHOTO_SIGHTINGS_SQL = f"WITH {PHOTOS_CTE} SELECT * FROM sg"

PHOTO_PAIRS_SQL = f"""WITH {PAIRS_CTE}
SELECT highway_num, vehicle_state, vehicle_license_plate, camera_id1, photo_timestamp1, camera_id2, photo_timestamp2,
       distance, hours, mph FROM pm"""

SPEEDING_PAIRS_SQL = f"""WITH {VIOLATIONS_CTE}
SELECT highway_num, vehicle_state, vehicle_license_plate, camera_id1, photo_timestamp1, camera_id2, photo_timestamp2,
       speed_limit, mph FROM vi"""

VIOLATIONS_WITH_OWNER_SQL = f"""WITH {VIOLATIONS_CTE}
SELECT vi.vehicle_state, vi.vehicle_license_plate, camera_id1, photo_timestamp1, camera_id2, photo_timestamp2,
       highway_num, ch.owner_state, ch.owner_license_id
FROM vi JOIN ch USING (vehicle_state, vehicle_license_plate)"""

VIOLATIONS_PER_OWNER_SQL = f"""WITH {VIOLATIONS_CTE}
SELECT owner_state, owner_license_id, CAST(n AS BIGINT) AS speeding_violations FROM vo"""

OWNER_FINES_SQL = f"""WITH {VIOLATIONS_CTE}
SELECT owner_state, owner_license_id, CAST(n AS BIGINT) AS speeding_violations, {TIER} AS fine FROM vo"""

OWNERS_AFTER_FINES_SQL = f"WITH {VIOLATIONS_CTE} SELECT * FROM oa"

FINE_HISTOGRAM_SQL = f"""WITH {VIOLATIONS_CTE}
SELECT fine, CAST(count(*) AS BIGINT) AS owners FROM oa WHERE fine IS NOT NULL GROUP BY fine"""

CAPPED_FINE_TOTAL_SQL = f"""WITH RECURSIVE
od AS (SELECT DISTINCT * EXCLUDE (owner_state, owner_license_id), rtrim(owner_state) AS owner_state,
              rtrim(owner_license_id) AS owner_license_id FROM owners),
{_walk("od", [165])}"""

DETERMINE_VIOLATIONS_AND_FINES_SQL = f"WITH RECURSIVE {VIOLATIONS_CTE}, {_walk('oa', [165])}"

FINE_TOTALS_BY_CAP_SQL = f"WITH RECURSIVE {VIOLATIONS_CTE}, {_walk('oa', [300, 240, 210, 165])}"

FINES_DESCENDING_SQL = """WITH od AS (SELECT DISTINCT rtrim(owner_state) AS owner_state,
  rtrim(owner_license_id) AS owner_license_id, name, address, start_date, expiration_date, speeding_violations, fine FROM owners)
SELECT owner_state, owner_license_id, fine,
       CAST(row_number() OVER (ORDER BY fine DESC NULLS FIRST, owner_state COLLATE "C", owner_license_id COLLATE "C") AS BIGINT) AS rank
FROM od"""

STALE_FINES_SQL = f"""WITH {VIOLATIONS_CTE}
SELECT od.owner_state, od.owner_license_id, od.speeding_violations, od.fine FROM od
WHERE (od.owner_state, od.owner_license_id) NOT IN (SELECT (owner_state, owner_license_id) FROM vo)
  AND (coalesce(od.fine, 0) <> 0 OR coalesce(od.speeding_violations, 0) <> 0)"""

TOP_SPEEDING_OWNERS_SQL = f"""WITH {VIOLATIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, owner_state COLLATE "C", owner_license_id COLLATE "C") AS INTEGER) AS rank,
       owner_state, owner_license_id, CAST(n AS BIGINT) AS speeding_violations, {TIER} AS fine
FROM vo ORDER BY rank LIMIT 100"""

OWNER_STATEMENT_SQL = f"""WITH {VIOLATIONS_CTE},
held AS (SELECT owner_state, owner_license_id, count(*) AS k FROM (
  SELECT DISTINCT rtrim(owner_state) AS owner_state, rtrim(owner_license_id) AS owner_license_id,
         rtrim(vehicle_state) AS vs, rtrim(vehicle_license_plate) AS vp FROM vehicles) GROUP BY ALL),
ob AS (SELECT DISTINCT owner_state, owner_license_id, name, start_date, expiration_date FROM od)
SELECT ob.owner_state, ob.owner_license_id, ob.name, CAST(coalesce(held.k, 0) AS BIGINT) AS vehicles,
       CAST(coalesce(vo.n, 0) AS BIGINT) AS violations, oa.fine,
       CASE WHEN ob.start_date IS NULL OR ob.expiration_date IS NULL THEN NULL
            ELSE ob.start_date <= DATE '2026-05-01' AND DATE '2026-05-01' <= ob.expiration_date END AS licence_valid
FROM ob LEFT JOIN held USING (owner_state, owner_license_id) LEFT JOIN vo USING (owner_state, owner_license_id)
LEFT JOIN oa USING (owner_state, owner_license_id)"""

UNCHARGED_VIOLATIONS_SQL = f"""WITH {VIOLATIONS_CTE},
pv AS (SELECT vehicle_state, vehicle_license_plate, count(*) AS k FROM vi GROUP BY ALL),
reg AS (SELECT rtrim(vehicle_state) AS vehicle_state, rtrim(vehicle_license_plate) AS vehicle_license_plate,
               count(*) FILTER (WHERE owner_state IS NOT NULL AND owner_license_id IS NOT NULL) AS w FROM vehicles GROUP BY ALL)
SELECT pv.vehicle_state, pv.vehicle_license_plate, CAST(pv.k AS BIGINT) AS violations,
       CASE WHEN reg.w IS NULL THEN 'unregistered' WHEN reg.w = 0 THEN 'no_owner' ELSE 'unknown_owner' END AS reason
FROM pv LEFT JOIN reg USING (vehicle_state, vehicle_license_plate)
WHERE (pv.vehicle_state, pv.vehicle_license_plate) NOT IN (SELECT (vehicle_state, vehicle_license_plate) FROM ch)"""

EXPIRED_LICENSE_VIOLATIONS_SQL = f"""WITH {VIOLATIONS_CTE},
dts AS (SELECT DISTINCT owner_state, owner_license_id, start_date, expiration_date FROM od),
x AS (SELECT ch.owner_state, ch.owner_license_id, count(*) AS k,
             count(*) FILTER (WHERE CAST(vi.photo_timestamp2 AS DATE) > dts.expiration_date
                                 OR CAST(vi.photo_timestamp2 AS DATE) < dts.start_date) AS o
      FROM vi JOIN ch USING (vehicle_state, vehicle_license_plate) JOIN dts USING (owner_state, owner_license_id) GROUP BY ALL)
SELECT owner_state, owner_license_id, CAST(k AS BIGINT) AS violations, CAST(o AS BIGINT) AS outside_validity FROM x WHERE o > 0"""

VEHICLE_VIOLATIONS_SQL = f"""WITH {VIOLATIONS_CTE}
SELECT vehicle_state, vehicle_license_plate, CAST(count(*) AS BIGINT) AS violations,
       CAST(count(DISTINCT highway_num) AS BIGINT) AS highways, max(mph) AS max_mph FROM vi GROUP BY ALL"""

BROKEN_CAMERA_VIOLATIONS_SQL = f"""WITH {VIOLATIONS_CTE},
j AS (SELECT vi.highway_num, c1.is_camera_working AS w1, c2.is_camera_working AS w2 FROM vi
      LEFT JOIN cameras c1 ON c1.camera_id = vi.camera_id1 LEFT JOIN cameras c2 ON c2.camera_id = vi.camera_id2)
SELECT highway_num, CAST(count(*) AS BIGINT) AS violations,
       CAST(count(*) FILTER (WHERE w1 = false OR w2 = false) AS BIGINT) AS with_broken_camera,
       CAST(count(*) FILTER (WHERE NOT coalesce(w1 = false OR w2 = false, false) AND (w1 IS NULL OR w2 IS NULL)) AS BIGINT) AS with_unknown_camera
FROM j GROUP BY ALL"""

HIGHWAY_VIOLATION_SUMMARY_SQL = f"""WITH {VIOLATIONS_CTE},
a AS (SELECT highway_num, count(*) AS pairs, max(mph) AS max_mph FROM pm GROUP BY ALL),
b AS (SELECT highway_num, count(*) AS v, count(DISTINCT (vehicle_state, vehicle_license_plate)) AS vv FROM vi GROUP BY ALL)
SELECT h.highway_num, CAST(coalesce(a.pairs, 0) AS BIGINT) AS pairs, CAST(coalesce(b.v, 0) AS BIGINT) AS violations,
       CAST(coalesce(b.vv, 0) AS BIGINT) AS violating_vehicles, a.max_mph
FROM highways h LEFT JOIN a USING (highway_num) LEFT JOIN b USING (highway_num)"""

VIOLATIONS_BY_HOUR_SQL = f"""WITH {VIOLATIONS_CTE},
a AS (SELECT highway_num, hour(photo_timestamp2) AS hr, count(*) AS pairs FROM pm GROUP BY ALL),
b AS (SELECT highway_num, hour(photo_timestamp2) AS hr, count(*) AS v FROM vi GROUP BY ALL)
SELECT highway_num, CAST(hr AS INTEGER) AS hour_of_day, CAST(pairs AS BIGINT) AS pairs,
       CAST(coalesce(v, 0) AS BIGINT) AS violations FROM a LEFT JOIN b USING (highway_num, hr)"""

SPEED_BAND_DISTRIBUTION_SQL = f"""WITH {VIOLATIONS_CTE},
x AS (SELECT pm.*, h.speed_limit,
             CAST((CAST(distance * 10 AS BIGINT) * 36000000) // us AS BIGINT) * 10 AS band FROM pm
      LEFT JOIN highways h USING (highway_num) WHERE distance IS NOT NULL)
SELECT highway_num, CAST(band AS INTEGER) AS band_low, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE speed_limit IS NOT NULL AND distance > 0
            AND CAST(distance * 10 AS BIGINT) * 360000000 > CAST(speed_limit AS HUGEINT) * us) AS BIGINT) AS violations
FROM x GROUP BY ALL"""

PAIR_COUNTS_PER_VEHICLE_SQL = f"""WITH {PAIRS_CTE},
s AS (SELECT highway_num, vehicle_state, vehicle_license_plate, count(*) AS k FROM ps GROUP BY ALL),
q AS (SELECT highway_num, vehicle_state, vehicle_license_plate, count(*) AS n FROM pm GROUP BY ALL)
SELECT highway_num, vehicle_state, vehicle_license_plate, CAST(s.k AS BIGINT) AS sightings, CAST(q.n AS BIGINT) AS pairs
FROM q JOIN s USING (highway_num, vehicle_state, vehicle_license_plate)"""

FASTEST_PAIRS_PER_HIGHWAY_SQL = f"""WITH {PAIRS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY highway_num ORDER BY
        CAST(distance * 10 AS HUGEINT) * CAST(1e26 AS HUGEINT) // us DESC,
        vehicle_state COLLATE "C", vehicle_license_plate COLLATE "C", photo_timestamp1, camera_id1, photo_timestamp2, camera_id2) AS rk
      FROM pm WHERE distance IS NOT NULL)
SELECT highway_num, CAST(rk AS INTEGER) AS rank, vehicle_state, vehicle_license_plate, camera_id1, photo_timestamp1,
       camera_id2, photo_timestamp2, mph FROM r WHERE rk <= 10"""

CLONED_PLATE_SUSPECTS_SQL = f"""WITH {PAIRS_CTE},
x AS (SELECT * FROM pm WHERE distance IS NOT NULL AND CAST(distance * 10 AS BIGINT) * 360000000 > 200 * us)
SELECT vehicle_state, vehicle_license_plate, CAST(count(*) AS BIGINT) AS impossible_pairs,
       max(mph) AS max_mph_seen, min(photo_timestamp1) AS first_seen FROM x GROUP BY ALL"""

SEGMENT_VIOLATION_HOTSPOTS_SQL = f"""WITH {VIOLATIONS_CTE},
c AS (SELECT highway_num, camera_id1, camera_id2, count(*) AS v FROM vi GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY v DESC, highway_num, camera_id1, camera_id2) AS INTEGER) AS rank,
       highway_num, camera_id1, camera_id2, CAST(v AS BIGINT) AS violations FROM c ORDER BY rank LIMIT 20"""

SEGMENT_TRAVEL_TIMES_SQL = f"""WITH {PAIRS_CTE},
st AS (SELECT pr.* FROM pr WHERE camera_id1 <> camera_id2 AND us <= 7200000000
       AND NOT EXISTS (SELECT 1 FROM ps z WHERE z.highway_num = pr.highway_num AND z.vehicle_state = pr.vehicle_state
              AND z.vehicle_license_plate = pr.vehicle_license_plate
              AND z.photo_timestamp > pr.photo_timestamp1 AND z.photo_timestamp < pr.photo_timestamp2)),
r AS (SELECT *, row_number() OVER (PARTITION BY highway_num, camera_id1, camera_id2 ORDER BY us) AS i,
             count(*) OVER (PARTITION BY highway_num, camera_id1, camera_id2) AS n FROM st)
SELECT highway_num, camera_id1, camera_id2, CAST(max(n) AS BIGINT) AS steps, min(us) / 1e6 AS min_seconds,
       max(CASE WHEN i = CAST(ceil(n / 2.0) AS BIGINT) THEN us END) / 1e6 AS median_seconds FROM r GROUP BY ALL"""

VEHICLE_TRIPS_SQL = f"""WITH {PHOTOS_CTE},
s AS (SELECT * FROM sg WHERE vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL AND highway_num IS NOT NULL),
t AS (SELECT DISTINCT highway_num, vehicle_state, vehicle_license_plate, photo_timestamp FROM s),
g AS (SELECT *, lag(photo_timestamp) OVER (PARTITION BY highway_num, vehicle_state, vehicle_license_plate ORDER BY photo_timestamp) AS prev FROM t),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(photo_timestamp) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY highway_num, vehicle_state, vehicle_license_plate ORDER BY photo_timestamp) AS trip FROM g),
k AS (SELECT s.*, f.trip FROM s JOIN f USING (highway_num, vehicle_state, vehicle_license_plate, photo_timestamp))
SELECT highway_num, vehicle_state, vehicle_license_plate, min(photo_timestamp) AS trip_start, max(photo_timestamp) AS trip_end,
       CAST(count(*) AS BIGINT) AS photos, CAST(count(DISTINCT camera_id) AS BIGINT) AS cameras,
       CAST(max(mile_marker) - min(mile_marker) AS DECIMAL(5,1)) AS miles
FROM k GROUP BY highway_num, vehicle_state, vehicle_license_plate, trip"""

CAMERA_PHOTO_COUNT_SQL = f"""WITH {PHOTOS_CTE}, n AS (SELECT camera_id, count(*) AS k FROM p GROUP BY ALL)
SELECT c.camera_id, c.highway_num, c.mile_marker, CAST(coalesce(n.k, 0) AS BIGINT) AS photo_count, CAST(0 AS INTEGER) AS status
FROM cameras c LEFT JOIN n USING (camera_id)"""

CAMERA_PHOTOS_SQL = f"""WITH {PHOTOS_CTE}
SELECT camera_id, vehicle_state, vehicle_license_plate, photo_timestamp FROM p WHERE camera_id IN (SELECT camera_id FROM cameras)"""

VEHICLE_PHOTOS_SQL = f"""WITH {PHOTOS_CTE}
SELECT p.camera_id, p.vehicle_state, p.vehicle_license_plate, p.photo_timestamp, c.highway_num, c.mile_marker
FROM p LEFT JOIN cameras c USING (camera_id)
WHERE (p.vehicle_state, p.vehicle_license_plate) IN
      (SELECT (rtrim(vehicle_state), rtrim(vehicle_license_plate)) FROM vehicles)"""

PHOTOS_PER_CAMERA_SQL = f"""WITH {PHOTOS_CTE}, n AS (SELECT camera_id, count(*) AS k FROM p GROUP BY ALL)
SELECT c.camera_id, CAST(coalesce(n.k, 0) AS BIGINT) AS photo_count FROM cameras c LEFT JOIN n USING (camera_id)"""

CAMERA_STATUS_REPORT_SQL = f"""WITH {PHOTOS_CTE},
n AS (SELECT camera_id, count(*) AS k,
             count(DISTINCT CASE WHEN vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL
                                 THEN (vehicle_state, vehicle_license_plate) END) AS v,
             min(photo_timestamp) AS a, max(photo_timestamp) AS b FROM p GROUP BY ALL)
SELECT c.camera_id, c.highway_num, c.is_camera_working, CAST(coalesce(n.k, 0) AS BIGINT) AS photo_count,
       CAST(coalesce(n.v, 0) AS BIGINT) AS vehicles, n.a AS first_photo, n.b AS last_photo
FROM cameras c LEFT JOIN n USING (camera_id)"""

HOURLY_CAMERA_COUNTS_SQL = f"""WITH {PHOTOS_CTE}
SELECT camera_id, date_trunc('hour', photo_timestamp) AS hour_start, CAST(count(*) AS BIGINT) AS photos FROM p GROUP BY ALL"""

DAILY_HIGHWAY_VOLUME_SQL = f"""WITH {PHOTOS_CTE}
SELECT highway_num, CAST(photo_timestamp AS DATE) AS day, CAST(count(*) AS BIGINT) AS photos,
       CAST(count(DISTINCT CASE WHEN vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL
                                THEN (vehicle_state, vehicle_license_plate) END) AS BIGINT) AS vehicles
FROM sg WHERE highway_num IS NOT NULL GROUP BY ALL"""

CLOSED_EXITS_SQL = "SELECT * FROM exits WHERE is_exit_open = false"

CLOSED_EXIT_COUNT_SQL = """SELECT h.highway_num, CAST(count(e.exit_num) AS BIGINT) AS closed_exits
FROM highways h LEFT JOIN exits e ON e.highway_num = h.highway_num AND e.is_exit_open = false GROUP BY h.highway_num"""

EXITS_AFTER_OPENING_SQL = """SELECT highway_num, exit_num, description, mile_marker, exit_city, exit_state,
  CASE WHEN is_exit_open = false AND highway_num IN (SELECT highway_num FROM highways) THEN true ELSE is_exit_open END AS is_exit_open
FROM exits"""

OPEN_ALL_EXITS_SQL = """SELECT h.highway_num, CAST(count(e.exit_num) AS BIGINT) AS exits_opened
FROM highways h LEFT JOIN exits e ON e.highway_num = h.highway_num AND e.is_exit_open = false GROUP BY h.highway_num"""

EXIT_STATUS_BY_STATE_SQL = """SELECT rtrim(exit_state) AS exit_state, CAST(count(*) AS BIGINT) AS exits,
  CAST(count(*) FILTER (WHERE is_exit_open) AS BIGINT) AS open,
  CAST(count(*) FILTER (WHERE NOT is_exit_open) AS BIGINT) AS closed,
  CAST(count(*) FILTER (WHERE is_exit_open IS NULL) AS BIGINT) AS unknown
FROM exits GROUP BY 1"""

INTERCHANGE_STATUS_SQL = """WITH ex AS (SELECT DISTINCT highway_num, exit_num, is_exit_open FROM exits)
SELECT i.highway_num1, i.exit_num1, i.highway_num2, i.exit_num2, e1.is_exit_open AS exit1_open, e2.is_exit_open AS exit2_open,
       coalesce(e1.is_exit_open AND e2.is_exit_open, false) AS usable
FROM interchanges i LEFT JOIN ex e1 ON e1.highway_num = i.highway_num1 AND e1.exit_num = i.exit_num1
LEFT JOIN ex e2 ON e2.highway_num = i.highway_num2 AND e2.exit_num = i.exit_num2"""

DUPLICATE_PHOTOS_SQL = """WITH t AS (SELECT camera_id, photo_timestamp, rtrim(vehicle_state) AS s, rtrim(vehicle_license_plate) AS l FROM photos)
SELECT camera_id, photo_timestamp, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (s, l)) AS BIGINT) AS reads,
       CASE WHEN count(DISTINCT (s, l)) = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM t GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_PHOTOS_SQL = f"""WITH {PHOTOS_CTE},
vk AS (SELECT DISTINCT rtrim(vehicle_state) AS vehicle_state, rtrim(vehicle_license_plate) AS vehicle_license_plate FROM vehicles),
x AS (SELECT p.*, p.camera_id NOT IN (SELECT camera_id FROM cameras) AS unknown_camera,
             (p.vehicle_state IS NOT NULL AND p.vehicle_license_plate IS NOT NULL AND NOT EXISTS
               (SELECT 1 FROM vk WHERE vk.vehicle_state = p.vehicle_state AND vk.vehicle_license_plate = p.vehicle_license_plate)) AS unknown_vehicle
      FROM p)
SELECT * FROM x WHERE unknown_camera OR unknown_vehicle"""

CAMERA_PLACEMENT_CHECK_SQL = """SELECT c.camera_id, c.highway_num, c.mile_marker,
  CASE WHEN c.highway_num IS NULL THEN 'no_highway' WHEN h.highway_num IS NULL THEN 'unknown_highway'
       WHEN c.mile_marker IS NULL THEN 'no_marker'
       WHEN h.length IS NOT NULL AND c.mile_marker > h.length THEN 'beyond_length' END AS problem
FROM cameras c LEFT JOIN highways h USING (highway_num)
WHERE c.highway_num IS NULL OR h.highway_num IS NULL OR c.mile_marker IS NULL OR (h.length IS NOT NULL AND c.mile_marker > h.length)"""

VEHICLE_OWNER_CONFLICTS_SQL = """WITH v AS (SELECT rtrim(vehicle_state) AS vehicle_state, rtrim(vehicle_license_plate) AS vehicle_license_plate,
  rtrim(owner_state) AS os, rtrim(owner_license_id) AS ol FROM vehicles)
SELECT vehicle_state, vehicle_license_plate, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (os, ol)) AS BIGINT) AS owners
FROM v GROUP BY ALL HAVING count(DISTINCT (os, ol)) > 1"""

FEED_ROWS_CTE = r"""
fd AS (SELECT DISTINCT ON (batch_id, line_no) * FROM photo_feed),
fs AS (SELECT fd.*, string_split(line, '|') AS f FROM fd),
fc AS (SELECT *, CASE
   WHEN len(f) <> 4 THEN 'field_count'
   WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'camera_id'
   WHEN NOT (f[2] = '\N' OR (length(rtrim(f[2])) BETWEEN 1 AND 2)) THEN 'state'
   WHEN NOT (f[3] = '\N' OR (length(rtrim(f[3])) BETWEEN 1 AND 7)) THEN 'plate'
   WHEN NOT regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
        OR TRY_CAST(f[4] AS TIMESTAMP) IS NULL THEN 'timestamp' END AS reason FROM fs),
fv AS (SELECT batch_id, line_no, received_at, CAST(f[1] AS BIGINT) AS camera_id,
              CASE WHEN f[2] = '\N' THEN NULL ELSE rtrim(f[2]) END AS vehicle_state,
              CASE WHEN f[3] = '\N' THEN NULL ELSE rtrim(f[3]) END AS vehicle_license_plate,
              CAST(f[4] AS TIMESTAMP) AS photo_timestamp FROM fc WHERE reason IS NULL),
fw AS (SELECT camera_id, photo_timestamp,
              arg_max(vehicle_state, (received_at, batch_id, line_no)) AS vehicle_state,
              arg_max(vehicle_license_plate, (received_at, batch_id, line_no)) AS vehicle_license_plate,
              max(received_at) AS received_at FROM fv GROUP BY ALL)
"""

LOAD_PHOTO_FEED_SQL = f"WITH {FEED_ROWS_CTE} SELECT * FROM fv"

FEED_REJECTS_SQL = f"WITH {FEED_ROWS_CTE} SELECT batch_id, line_no, line, reason FROM fc WHERE reason IS NOT NULL"

FEED_BATCH_AUDIT_SQL = f"""WITH {FEED_ROWS_CTE},
a AS (SELECT batch_id, count(*) AS r, min(received_at) AS x, max(received_at) AS y FROM photo_feed GROUP BY ALL),
b AS (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE reason IS NULL) AS v, count(*) FILTER (WHERE reason IS NOT NULL) AS i FROM fc GROUP BY ALL)
SELECT batch_id, CAST(r AS BIGINT) AS lines_received, CAST(n AS BIGINT) AS lines, CAST(v AS BIGINT) AS valid_lines,
       CAST(i AS BIGINT) AS invalid_lines, r > n AS redelivered, x AS first_received_at, y AS last_received_at
FROM a JOIN b USING (batch_id)"""

MERGE_PHOTO_FEED_SQL = f"""WITH {FEED_ROWS_CTE}, {PHOTOS_CTE}
SELECT camera_id, vehicle_state, vehicle_license_plate, photo_timestamp FROM p
WHERE (camera_id, photo_timestamp) NOT IN (SELECT (camera_id, photo_timestamp) FROM fw)
UNION ALL SELECT camera_id, vehicle_state, vehicle_license_plate, photo_timestamp FROM fw"""

STREAM_PHOTO_INGEST_SQL = f"""WITH {FEED_ROWS_CTE}
SELECT camera_id, vehicle_state, vehicle_license_plate, photo_timestamp, received_at FROM fw"""

STREAM_LATE_ARRIVALS_SQL = f"""WITH {FEED_ROWS_CTE}
SELECT batch_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(photo_timestamp) > 3600000000) AS BIGINT) AS late_lines,
       max(epoch_us(received_at) - epoch_us(photo_timestamp)) / 1e6 AS max_delay_seconds
FROM fv GROUP BY ALL"""

STREAM_HOURLY_CAMERA_COUNTS_SQL = f"""WITH {FEED_ROWS_CTE},
w AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, received_at) AS win FROM fv),
m AS (SELECT win, max(photo_timestamp) AS mx FROM w GROUP BY ALL),
wm AS (SELECT win, max(mx) OVER (ORDER BY win ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS mark FROM m),
k AS (SELECT DISTINCT camera_id, photo_timestamp FROM w JOIN wm USING (win) WHERE mark IS NULL OR photo_timestamp >= mark)
SELECT camera_id, date_trunc('hour', photo_timestamp) AS hour_start, CAST(count(*) AS BIGINT) AS photos FROM k GROUP BY ALL"""

REPEAT_OFFENDER_TREND_SQL = f"""WITH {VIOLATIONS_CTE},
wk AS (SELECT ch.owner_state, ch.owner_license_id, CAST(date_trunc('week', vi.photo_timestamp2) AS DATE) AS week_start, count(*) AS n
       FROM vi JOIN ch USING (vehicle_state, vehicle_license_plate) GROUP BY ALL)
SELECT a.owner_state, a.owner_license_id, a.week_start, a.n AS violations,
       CAST(CASE WHEN a.n >= 3 THEN 50 * a.n WHEN a.n = 2 THEN 40 ELSE 10 END AS BIGINT) AS fine, coalesce(b.n, 0) AS previous_violations
FROM wk a LEFT JOIN wk b ON a.owner_state = b.owner_state AND a.owner_license_id = b.owner_license_id
  AND b.week_start = a.week_start - 7"""

# Each pair's way is cut at the ends of zones; miles under a limit take
# 3.6e9 / limit microseconds. A hugeint multiple of all limits keeps it exact.
ZONE_FINES_SQL = f"""WITH {VIOLATIONS_CTE},
z AS (SELECT * FROM speed_zones WHERE speed_limit > 0 AND from_marker < to_marker),
pt AS (SELECT highway_num, mile_marker AS m FROM cameras UNION SELECT highway_num, from_marker FROM z UNION SELECT highway_num, to_marker FROM z),
st AS (SELECT highway_num, m AS hi, lag(m) OVER (PARTITION BY highway_num ORDER BY m) AS lo FROM pt WHERE m IS NOT NULL AND highway_num IS NOT NULL),
li AS (SELECT st.*, coalesce((SELECT min(z.speed_limit) FROM z WHERE z.highway_num = st.highway_num AND z.from_marker <= st.lo AND z.to_marker >= st.hi),
         (SELECT min(h.speed_limit) FROM highways h WHERE h.highway_num = st.highway_num AND h.speed_limit > 0)) AS lim FROM st WHERE lo IS NOT NULL),
seg AS (SELECT a.camera_id AS c1, b.camera_id AS c2,
          sum(CAST((hi - lo) * 10 AS HUGEINT) * 360000000 * CAST(1441440000 // lim AS HUGEINT)) AS lawful
        FROM cameras a JOIN cameras b ON a.highway_num = b.highway_num AND a.mile_marker < b.mile_marker
        JOIN li ON li.highway_num = a.highway_num AND lo >= a.mile_marker AND hi <= b.mile_marker WHERE lim IS NOT NULL GROUP BY ALL),
both_ways AS (SELECT c1, c2, lawful FROM seg UNION ALL SELECT c2, c1, lawful FROM seg),
zv AS (SELECT ch.owner_state, ch.owner_license_id, count(*) AS n
       FROM pr JOIN both_ways ON camera_id1 = c1 AND camera_id2 = c2 JOIN ch USING (vehicle_state, vehicle_license_plate)
       WHERE CAST(us AS HUGEINT) * 1441440000 < lawful GROUP BY ALL)
SELECT owner_state, owner_license_id, n AS speeding_violations, {TIER} AS fine FROM zv"""

UNPLANNED_CAMERA_OUTAGES_SQL = """WITH
pe AS (SELECT min(photo_timestamp) AS a, max(photo_timestamp) AS b FROM photos),
ti AS (SELECT camera_id, photo_timestamp AS t FROM photos WHERE camera_id IN (SELECT camera_id FROM cameras)
       UNION SELECT camera_id, a FROM cameras, pe UNION SELECT camera_id, b FROM cameras, pe),
si AS (SELECT camera_id, lag(t) OVER (PARTITION BY camera_id ORDER BY t) AS a, t AS b FROM ti WHERE t IS NOT NULL),
ga AS (SELECT * FROM si WHERE epoch_us(b) - epoch_us(a) >= 43200000000),
dn AS (SELECT camera_id, coalesce(starts_at, TIMESTAMP '1900-01-01') AS s, coalesce(ends_at, TIMESTAMP '2900-01-01') AS e
       FROM camera_downtime WHERE starts_at IS NULL OR ends_at IS NULL OR ends_at > starts_at),
-- A remainder starts at the silence's start or a downtime's end that no downtime covers, and runs to the next downtime.
fr AS (SELECT camera_id, a, b, a AS f FROM ga UNION SELECT ga.camera_id, a, b, e FROM ga JOIN dn USING (camera_id) WHERE e > a AND e < b),
re AS (SELECT fr.camera_id, f, least(b, coalesce((SELECT min(s) FROM dn WHERE dn.camera_id = fr.camera_id AND s > f), b)) AS g
       FROM fr WHERE NOT EXISTS (SELECT 1 FROM dn WHERE dn.camera_id = fr.camera_id AND s <= f AND e > f))
SELECT camera_id, f AS silent_from, g AS silent_to, (epoch_us(g) - epoch_us(f)) / 3600000000.0 AS hours
FROM re WHERE epoch_us(g) - epoch_us(f) >= 43200000000"""

HIGHWAY_TRANSFERS_SQL = f"""WITH {PAIRS_CTE},
ti AS (SELECT DISTINCT vehicle_state, vehicle_license_plate, photo_timestamp AS t FROM ps),
sp AS (SELECT *, lag(t) OVER (PARTITION BY vehicle_state, vehicle_license_plate ORDER BY t) AS p FROM ti),
mv AS (SELECT a.highway_num AS highway_num1, b.highway_num AS highway_num2, epoch_us(t) - epoch_us(p) AS us
       FROM sp JOIN ps a ON a.vehicle_state = sp.vehicle_state AND a.vehicle_license_plate = sp.vehicle_license_plate AND a.photo_timestamp = p
       JOIN ps b ON b.vehicle_state = sp.vehicle_state AND b.vehicle_license_plate = sp.vehicle_license_plate AND b.photo_timestamp = t
       WHERE a.highway_num <> b.highway_num AND epoch_us(t) - epoch_us(p) <= 7200000000)
SELECT highway_num1, highway_num2, count(*) AS transfers, quantile_disc(us, 0.5) / 1e6 AS median_seconds,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM interchanges) i WHERE (i.highway_num1 = mv.highway_num1 AND i.highway_num2 = mv.highway_num2)
          OR (i.highway_num1 = mv.highway_num2 AND i.highway_num2 = mv.highway_num1)) AS interchanges
FROM mv GROUP BY highway_num1, highway_num2"""

CAMERA_CLOCK_SKEW_SQL = f"""WITH {PAIRS_CTE},
k AS (SELECT highway_num, vehicle_state, vehicle_license_plate, camera_id, mile_marker AS m, epoch_us(photo_timestamp) AS us FROM ps WHERE mile_marker IS NOT NULL),
d AS (SELECT s.camera_id, ((s.us - a.us) * CAST((b.m - a.m) * 10 AS BIGINT) - (b.us - a.us) * CAST((s.m - a.m) * 10 AS BIGINT))
             / CAST((b.m - a.m) * 10 AS DOUBLE) / 1e6 AS off
      FROM k s JOIN k a USING (highway_num, vehicle_state, vehicle_license_plate) JOIN k b USING (highway_num, vehicle_state, vehicle_license_plate)
      WHERE a.m < s.m AND b.m > s.m AND abs(s.us - a.us) <= 3600000000 AND abs(s.us - b.us) <= 3600000000)
SELECT c.camera_id, count(off) AS passages, quantile_disc(off, 0.5) AS offset_seconds FROM cameras c LEFT JOIN d USING (camera_id) GROUP BY c.camera_id"""

EXIT_CHANGE_HISTORY_SQL = """SELECT CAST(row_number() OVER (ORDER BY h.highway_num) AS INTEGER) AS version, h.highway_num,
  (SELECT count(DISTINCT exit_num) FROM exits e WHERE e.highway_num = h.highway_num AND NOT is_exit_open) AS exits_opened,
  coalesce((SELECT list(DISTINCT exit_num ORDER BY exit_num) FROM exits e WHERE e.highway_num = h.highway_num AND NOT is_exit_open), []) AS changed_exits
FROM highways h"""

TRAFFIC_SLOWDOWNS_SQL = f"""WITH {PAIRS_CTE},
st AS (SELECT highway_num, camera_id1, camera_id2, date_trunc('hour', photo_timestamp1) AS h, us FROM pr
       WHERE camera_id1 <> camera_id2 AND us <= 7200000000
       AND NOT EXISTS (SELECT 1 FROM ps z WHERE z.highway_num = pr.highway_num AND z.vehicle_state = pr.vehicle_state
              AND z.vehicle_license_plate = pr.vehicle_license_plate
              AND z.photo_timestamp > pr.photo_timestamp1 AND z.photo_timestamp < pr.photo_timestamp2)),
us AS (SELECT highway_num, camera_id1, camera_id2, hour(h) AS d, quantile_disc(us, 0.5) AS usual FROM st GROUP BY ALL),
ho AS (SELECT highway_num, camera_id1, camera_id2, h, hour(h) AS d, count(*) AS n, quantile_disc(us, 0.5) AS med FROM st GROUP BY ALL),
sl AS (SELECT ho.*, med / usual AS f FROM ho JOIN us USING (highway_num, camera_id1, camera_id2, d) WHERE n >= 3 AND med >= 1.5 * usual),
be AS (SELECT *, CASE WHEN lag(h) OVER w = h - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS b FROM sl WINDOW w AS (PARTITION BY highway_num, camera_id1, camera_id2 ORDER BY h)),
gr AS (SELECT *, sum(b) OVER (PARTITION BY highway_num, camera_id1, camera_id2 ORDER BY h) AS g FROM be)
SELECT highway_num, camera_id1, camera_id2, CAST(min(h) AS TIMESTAMP) AS slow_from, CAST(max(h) + INTERVAL 1 HOUR AS TIMESTAMP) AS slow_to,
       CAST(sum(n) AS BIGINT) AS steps, max(f) AS worst_factor FROM gr GROUP BY highway_num, camera_id1, camera_id2, g"""

CLOSED_EXIT_TRAFFIC_SQL = f"""WITH {PHOTOS_CTE},
k AS (SELECT highway_num AS hw, vehicle_state || '|' || vehicle_license_plate AS v, photo_timestamp AS t, mile_marker AS m
      FROM sg WHERE highway_num IS NOT NULL AND mile_marker IS NOT NULL),
n AS (SELECT hw, v, t, lag(t) OVER (PARTITION BY hw, v ORDER BY t) AS p FROM (SELECT DISTINCT hw, v, t FROM k WHERE v IS NOT NULL)),
ru AS (SELECT n.hw, n.v, least(a.m, b.m) AS lo, greatest(a.m, b.m) AS hi FROM n JOIN k a ON a.hw = n.hw AND a.v = n.v AND a.t = n.p
       JOIN k b ON b.hw = n.hw AND b.v = n.v AND b.t = n.t WHERE epoch_us(n.t) - epoch_us(n.p) <= 7200000000)
SELECT highway_num, exit_num,
       CASE WHEN mile_marker IS NOT NULL THEN (SELECT count(*) FROM ru WHERE hw = e.highway_num AND lo <= e.mile_marker AND hi > e.mile_marker) END AS passages,
       CASE WHEN mile_marker IS NOT NULL THEN (SELECT count(DISTINCT v) FROM ru WHERE hw = e.highway_num AND lo <= e.mile_marker AND hi > e.mile_marker) END AS vehicles,
       (SELECT CAST(min(abs(o.mile_marker - e.mile_marker)) AS DECIMAL(5,1)) FROM exits o WHERE o.highway_num = e.highway_num AND o.is_exit_open) AS miles_to_open
FROM exits e WHERE NOT is_exit_open"""

# An episode starts where no other violation that began earlier is still running, and ends before the next start.
SPEEDING_EPISODES_SQL = f"""WITH {VIOLATIONS_CTE},
x AS (SELECT highway_num AS hw, vehicle_state AS s, vehicle_license_plate AS l, photo_timestamp1 AS a, photo_timestamp2 AS b, camera_id1, camera_id2, mph FROM vi),
be AS (SELECT DISTINCT hw, s, l, a FROM x WHERE NOT EXISTS
       (SELECT 1 FROM x y WHERE y.hw = x.hw AND y.s = x.s AND y.l = x.l AND y.a < x.a AND y.b >= x.a)),
ep AS (SELECT x.*, be.a AS e FROM x ASOF JOIN be ON x.hw = be.hw AND x.s = be.s AND x.l = be.l AND x.a >= be.a),
ca AS (SELECT hw, s, l, e, count(DISTINCT c) AS cameras FROM (SELECT hw, s, l, e, unnest([camera_id1, camera_id2]) AS c FROM ep) GROUP BY ALL)
SELECT hw AS highway_num, s AS vehicle_state, l AS vehicle_license_plate, e AS episode_start, max(b) AS episode_end,
       count(*) AS violations, any_value(cameras) AS cameras, max(mph) AS max_mph FROM ep JOIN ca USING (hw, s, l, e) GROUP BY hw, s, l, e"""

FINE_REFUNDS_SQL = f"""WITH {VIOLATIONS_CTE},
bad AS (SELECT DISTINCT p.camera_id, p.photo_timestamp FROM p JOIN cameras c USING (camera_id)
        LEFT JOIN camera_downtime d ON d.camera_id = p.camera_id AND (starts_at IS NULL OR ends_at IS NULL OR ends_at > starts_at)
             AND (starts_at IS NULL OR p.photo_timestamp >= starts_at) AND (ends_at IS NULL OR p.photo_timestamp < ends_at)
        WHERE is_camera_working = false OR d.camera_id IS NOT NULL),
co AS (SELECT owner_state, owner_license_id, count(*) AS n, count(*) FILTER (WHERE (camera_id1, photo_timestamp1) NOT IN (SELECT (camera_id, photo_timestamp) FROM bad)
              AND (camera_id2, photo_timestamp2) NOT IN (SELECT (camera_id, photo_timestamp) FROM bad)) AS u
       FROM vi JOIN ch USING (vehicle_state, vehicle_license_plate) GROUP BY ALL),
fi AS (SELECT owner_state, owner_license_id, n AS violations, u AS upheld_violations, {TIER} AS fine, {TIER.replace("n >", "u >").replace("n =", "u =").replace("* n", "* u")} AS upheld_fine FROM co)
SELECT *, fine - upheld_fine AS refund FROM fi WHERE upheld_violations < violations"""

ORACLES: dict[str, str] = {
    "traffic_slowdowns": TRAFFIC_SLOWDOWNS_SQL,
    "closed_exit_traffic": CLOSED_EXIT_TRAFFIC_SQL,
    "speeding_episodes": SPEEDING_EPISODES_SQL,
    "fine_refunds": FINE_REFUNDS_SQL,
    "repeat_offender_trend": REPEAT_OFFENDER_TREND_SQL,
    "zone_fines": ZONE_FINES_SQL,
    "unplanned_camera_outages": UNPLANNED_CAMERA_OUTAGES_SQL,
    "highway_transfers": HIGHWAY_TRANSFERS_SQL,
    "camera_clock_skew": CAMERA_CLOCK_SKEW_SQL,
    "exit_change_history": EXIT_CHANGE_HISTORY_SQL,
    "photo_sightings": PHOTO_SIGHTINGS_SQL,
    "photo_pairs": PHOTO_PAIRS_SQL,
    "speeding_pairs": SPEEDING_PAIRS_SQL,
    "violations_with_owner": VIOLATIONS_WITH_OWNER_SQL,
    "violations_per_owner": VIOLATIONS_PER_OWNER_SQL,
    "owner_fines": OWNER_FINES_SQL,
    "owners_after_fines": OWNERS_AFTER_FINES_SQL,
    "fine_histogram": FINE_HISTOGRAM_SQL,
    "capped_fine_total": CAPPED_FINE_TOTAL_SQL,
    "determine_violations_and_fines": DETERMINE_VIOLATIONS_AND_FINES_SQL,
    "fine_totals_by_cap": FINE_TOTALS_BY_CAP_SQL,
    "fines_descending": FINES_DESCENDING_SQL,
    "stale_fines": STALE_FINES_SQL,
    "top_speeding_owners": TOP_SPEEDING_OWNERS_SQL,
    "owner_statement": OWNER_STATEMENT_SQL,
    "uncharged_violations": UNCHARGED_VIOLATIONS_SQL,
    "expired_license_violations": EXPIRED_LICENSE_VIOLATIONS_SQL,
    "vehicle_violations": VEHICLE_VIOLATIONS_SQL,
    "broken_camera_violations": BROKEN_CAMERA_VIOLATIONS_SQL,
    "highway_violation_summary": HIGHWAY_VIOLATION_SUMMARY_SQL,
    "violations_by_hour": VIOLATIONS_BY_HOUR_SQL,
    "speed_band_distribution": SPEED_BAND_DISTRIBUTION_SQL,
    "pair_counts_per_vehicle": PAIR_COUNTS_PER_VEHICLE_SQL,
    "fastest_pairs_per_highway": FASTEST_PAIRS_PER_HIGHWAY_SQL,
    "cloned_plate_suspects": CLONED_PLATE_SUSPECTS_SQL,
    "segment_violation_hotspots": SEGMENT_VIOLATION_HOTSPOTS_SQL,
    "segment_travel_times": SEGMENT_TRAVEL_TIMES_SQL,
    "vehicle_trips": VEHICLE_TRIPS_SQL,
    "camera_photo_count": CAMERA_PHOTO_COUNT_SQL,
    "camera_photos": CAMERA_PHOTOS_SQL,
    "vehicle_photos": VEHICLE_PHOTOS_SQL,
    "photos_per_camera": PHOTOS_PER_CAMERA_SQL,
    "camera_status_report": CAMERA_STATUS_REPORT_SQL,
    "hourly_camera_counts": HOURLY_CAMERA_COUNTS_SQL,
    "daily_highway_volume": DAILY_HIGHWAY_VOLUME_SQL,
    "closed_exits": CLOSED_EXITS_SQL,
    "closed_exit_count": CLOSED_EXIT_COUNT_SQL,
    "exits_after_opening": EXITS_AFTER_OPENING_SQL,
    "open_all_exits": OPEN_ALL_EXITS_SQL,
    "exit_status_by_state": EXIT_STATUS_BY_STATE_SQL,
    "interchange_status": INTERCHANGE_STATUS_SQL,
    "duplicate_photos": DUPLICATE_PHOTOS_SQL,
    "orphan_photos": ORPHAN_PHOTOS_SQL,
    "camera_placement_check": CAMERA_PLACEMENT_CHECK_SQL,
    "vehicle_owner_conflicts": VEHICLE_OWNER_CONFLICTS_SQL,
}
