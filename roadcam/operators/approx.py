"""Approximate statistics and learned baselines.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): a
group keeps an exact list of 26-bit hash coupons while it is small, so small
counts come out exact, and switches to 2^14 HLL registers (about 0.8%
relative standard error) once it grows; sketches of a group built by
different tasks are merged after the shuffle. Quantiles of steps use the mergeable quantile sketch behind
``percentile_approx``, those of pairs evenly spaced values from every task; heavy hitters use mergeable Misra-Gries summaries.
All are partial aggregates, so a hot camera or highway is summarised by
many tasks before one small merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadcam.functions import speed
from roadcam.operators import pairs as P
from roadcam.operators.analytics import consecutive_steps
from roadcam.schemas import VEHICLE_KEY
from roadcam.sources.tables import clean_photos, trim_codes

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000

#: What the speeds of pairs are worked out from: place and time of a sighting, how many of its cell come before it, and its blocks.
SIGHTING = ["highway_num", "us", "tenths", "earlier", "own", "both"]
SIGHTINGS_AT_ONCE = 100_000
PAIRS_AT_ONCE = 1_000_000
#: Steps of a summary of speeds: an estimated quantile is off by less than 1 / STEPS of the pairs.
STEPS = 2000


def _vehicle() -> F.Column:
    known = F.col("vehicle_state").isNotNull() & F.col("vehicle_license_plate").isNotNull()
    return F.when(known, F.concat_ws("|", *VEHICLE_KEY))


def _distinct_estimate(key: F.Column) -> F.Column:
    """Estimated distinct non-null values of ``key``; 0 for none."""
    sketch = F.hll_sketch_agg(key, HLL_LG_K)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def approx_daily_distinct_vehicles(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    cams = cameras.where(F.col("highway_num").isNotNull()).select("camera_id", "highway_num")
    return (
        trim_codes(photos, VEHICLE_KEY).join(cams, "camera_id", "inner")
        .groupBy("highway_num", F.to_date("photo_timestamp").alias("day"))
        .agg(_distinct_estimate(_vehicle()).alias("vehicles_estimate"))
    )


def approx_camera_distinct_vehicles(photos: DataFrame) -> DataFrame:
    return (
        trim_codes(photos, VEHICLE_KEY)
        .groupBy("camera_id", F.date_trunc("hour", "photo_timestamp").cast("timestamp_ntz").alias("hour_start"))
        .agg(_distinct_estimate(_vehicle()).alias("vehicles_estimate"))
    )


def pair_speeds(sightings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Highway and speed in mph of every pair, about `PAIRS_AT_ONCE` at a time.

    Rows are the `SIGHTING` numbers. Columns are sightings, those of a cell together and in order of time.
    """
    highway, us, tenths, earlier, own, both = sightings
    first = np.arange(len(us)) - earlier
    upto = np.cumsum(earlier)
    cuts = np.searchsorted(upto, np.arange(PAIRS_AT_ONCE, upto[-1], PAIRS_AT_ONCE))
    for part in np.split(np.arange(len(us)), cuts):
        n = earlier[part]
        two = np.repeat(part, n)
        one = np.arange(len(two)) + np.repeat(first[part] - (np.cumsum(n) - n), n)
        pairs = (us[one] < us[two]) & (own[one] + own[two] == both[two])
        one, two = one[pairs], two[pairs]
        yield highway[two], np.abs(tenths[two] - tenths[one]) / 10 / ((us[two] - us[one]) / speed.MICROS_PER_HOUR)


def speed_summary(highway: np.ndarray, mph: np.ndarray) -> pa.RecordBatch:
    """(highway_num, mph, pairs): the speeds of each highway in order, cut into at most `STEPS` even steps, each named by its highest."""
    names, values, counts = [], [], []
    for of_one in np.split(np.arange(len(mph)), np.flatnonzero(np.diff(highway)) + 1):
        if len(of_one):
            ends = np.append(np.arange(-(-len(of_one) // STEPS), len(of_one), -(-len(of_one) // STEPS)), len(of_one))
            names.append(np.full(len(ends), highway[of_one[0]]))
            values.append(np.sort(mph[of_one])[ends - 1])
            counts.append(np.diff(ends, prepend=0))
    columns = [np.concatenate([np.empty(0, kind), *c]) for kind, c in ((np.int64, names), (np.float64, values), (np.int64, counts))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["highway_num", "mph", "pairs"])


def _speed_summaries(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def summaries(sightings: np.ndarray) -> Iterator[pa.RecordBatch]:
        return (speed_summary(*pairs) for pairs in pair_speeds(sightings))

    for part in parts:
        held.append(np.stack([part.column(c).to_numpy() for c in SIGHTING]))
        size += len(part)
        if size >= SIGHTINGS_AT_ONCE:
            rows = np.concatenate(held, axis=1)
            # The last cell may go on in the next batch.
            begins = np.flatnonzero(rows[SIGHTING.index("earlier")] == 0)[-1]
            if begins:
                yield from summaries(rows[:, :begins])
            held, size = [rows[:, begins:]], rows.shape[1] - begins
    if size:
        yield from summaries(np.concatenate(held, axis=1))


def approx_speed_quantiles(photos: DataFrame, cameras: DataFrame, block: int = P.BLOCK) -> DataFrame:
    """Exact pair counts and approximate median and 95th percentile speeds.

    There are far more pairs than photos, so each task works through its pairs in arrays and hands on only
    summaries of their speeds. A step of a summary holds at most one speed in `STEPS`, rounded up, so an estimate
    is never below the exact quantile and passes over less than that share of the pairs. Few pairs give exact quantiles.
    """
    met = P.met_sightings(photos, cameras.where(F.col("mile_marker").isNotNull()), block).where("us IS NOT NULL")
    # With highways first, a task has few summaries of each.
    in_time = Window.partitionBy(*P.PAIR_KEY, "low", "high").orderBy("us")
    sightings = met.select(
        "highway_num", "us", (F.col("mile_marker") * 10).cast("long").alias("tenths"),
        (F.row_number().over(in_time) - 1).cast("long").alias("earlier"), F.col("own").cast("long").alias("own"), (F.col("low") + F.col("high")).cast("long").alias("both"),
    )
    steps = sightings.mapInArrow(_speed_summaries, "highway_num long, mph double, pairs long").groupBy("highway_num", "mph").agg(F.sum("pairs").alias("n"))
    of_highway = Window.partitionBy("highway_num")
    placed = steps.select("highway_num", "mph", F.sum("n").over(of_highway.orderBy("mph")).alias("upto"), F.sum("n").over(of_highway).alias("pairs"))
    return placed.groupBy("highway_num", "pairs").agg(*[
        F.min(F.when(F.col("upto") >= F.col("pairs") * q, F.col("mph"))).alias(name) for q, name in ((0.5, "p50_mph"), (0.95, "p95_mph"))
    ])


def approx_top_vehicles(photos: DataFrame, k: int = 50, counters: int = 4000) -> DataFrame:
    """The most photographed vehicles from merged Misra-Gries summaries.

    Every task summarises its slice of the photos in at most ``counters``
    counters (subtracting the next count from all, as Misra-Gries does),
    and the summaries are merged the same way. Each estimate undercounts by
    at most N / (counters + 1) of the N photos, which bounds both the error
    of the reported counts and which vehicles can be missed.
    """
    rows = clean_photos(photos).where(
        F.col("vehicle_state").isNotNull() & F.col("vehicle_license_plate").isNotNull()
    )
    local = rows.groupBy(F.spark_partition_id().alias("_task"), *VEHICLE_KEY).agg(F.count(F.lit(1)).alias("c"))

    w_task = Window.partitionBy("_task").orderBy(F.col("c").desc(), *VEHICLE_KEY)
    ranked = local.withColumn("_r", F.row_number().over(w_task))
    cut = ranked.where(F.col("_r") == counters + 1).select("_task", F.col("c").alias("_cut"))
    summaries = (
        ranked.where(F.col("_r") <= counters)
        .join(cut, "_task", "left")
        .withColumn("c", F.col("c") - F.coalesce(F.col("_cut"), F.lit(0)))
        .where(F.col("c") > 0)
    )
    merged = summaries.groupBy(*VEHICLE_KEY).agg(F.sum("c").alias("c"))
    # Final reduction of the merged summary: subtract the (counters+1)-th count.
    top = merged.orderBy(F.col("c").desc(), *VEHICLE_KEY).limit(counters + 1)
    everything = Window.partitionBy()
    cut_value = F.when(F.count(F.lit(1)).over(everything) > counters, F.min("c").over(everything)).otherwise(F.lit(0))
    reduced = top.withColumn("c", F.col("c") - cut_value).where(F.col("c") > 0)
    return (
        reduced.orderBy(F.col("c").desc(), *VEHICLE_KEY).limit(k)
        .select(*VEHICLE_KEY, F.col("c").cast("bigint").alias("photos_estimate"))
    )


def camera_volume_anomalies(photos: DataFrame, cameras: DataFrame, threshold: float = 4.0, missed: float = 12.0) -> DataFrame:
    """Hours whose photo count lies far outside the camera's normal volume.

    The period runs from the first to the last day on which all cameras
    together took at least a twentieth of the photos of a median day. Photos
    dated outside it are reported as kind 'clock' and teach the model nothing.
    Inside it every hour counts for every camera, silent ones included, so a
    camera that dies is silent to the end of the period.

    ``expected`` is the median count of the camera at that hour of day, and
    ``spread`` the scaled median distance from it, at least the square root of
    the expected count. Hours more than ``threshold`` spreads away are a
    'spike' or a 'drop'. A silence in which the camera would have taken at
    least ``missed`` photos at its mean rate is an 'outage' in all its hours,
    so quiet cameras need a longer silence than busy ones.
    """
    hourly = clean_photos(photos).where("photo_timestamp IS NOT NULL").join(cameras.select("camera_id"), "camera_id", "left_semi").groupBy(
        "camera_id", F.date_trunc("hour", "photo_timestamp").cast("timestamp_ntz").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("photos"))
    days = hourly.groupBy(F.to_date("hour_start").alias("day")).agg(F.sum("photos").alias("n"))
    usual = days.withColumn("usual", F.median("n").over(W.partitionBy()))
    first, last = usual.where(F.col("n") * 20 >= F.col("usual")).agg(F.min("day"), F.max("day")).first()
    begin = F.lit(first).cast("date").cast("timestamp_ntz")
    end = F.lit(last).cast("date").cast("timestamp_ntz") + F.expr("INTERVAL 23 HOURS")
    inside = F.col("hour_start").between(begin, end)
    hour_of_day = ["camera_id", F.hour("hour_start").alias("hour")]
    filled = (
        hourly.where(inside).select("camera_id").distinct()
        .select("camera_id", F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
        .join(hourly, ["camera_id", "hour_start"], "left").select(*hour_of_day, "hour_start", F.coalesce("photos", F.lit(0)).alias("photos"))
    )
    model = filled.groupBy("camera_id", "hour").agg(F.median("photos").alias("expected"), F.avg("photos").alias("rate"))
    known = filled.join(model, ["camera_id", "hour"])
    spread = known.groupBy("camera_id", "hour").agg(F.median(F.abs(F.col("photos") - F.col("expected"))).alias("away"))
    so_far = W.partitionBy("camera_id").orderBy("hour_start").rowsBetween(W.unboundedPreceding, 0)
    silence = F.sum(F.when(F.col("photos") == 0, F.col("rate"))).over(W.partitionBy("camera_id", "seen"))
    scored = (
        known.join(spread, ["camera_id", "hour"])
        .withColumn("spread", F.greatest(1.4826 * F.col("away"), F.sqrt("expected"), F.lit(1.0)))
        .withColumn("z", (F.col("photos") - F.col("expected")) / F.col("spread"))
        .withColumn("seen", F.sum(F.when(F.col("photos") > 0, 1).otherwise(0)).over(so_far))
        .withColumn("silence", silence)
    )
    kind = (
        F.when((F.col("photos") == 0) & (F.col("silence") >= missed), F.lit("outage"))
        .when(F.col("z") > threshold, F.lit("spike"))
        .when(F.col("z") < -threshold, F.lit("drop"))
    )
    columns = ["camera_id", "hour_start", F.col("photos").cast("bigint").alias("photos")]
    none = F.lit(None).cast("double")
    wrong = hourly.where(~inside).select(*columns, none.alias("expected"), none.alias("spread"), none.alias("z"), F.lit("clock").alias("kind"))
    return scored.withColumn("kind", kind).where("kind IS NOT NULL").select(*columns, "expected", "spread", "z", "kind").unionByName(wrong)


def segment_speed_model(photos: DataFrame, cameras: DataFrame, highways: DataFrame, max_hours: float = 2) -> DataFrame:
    """Typical speed per directed camera segment and hour of week.

    Built from consecutive sightings (no photo of the vehicle in between)
    between different cameras at most ``max_hours`` apart. ``p50_mph`` is the
    expected speed; a step well under ``p10_mph`` is an unusual slowdown.
    """
    steps = consecutive_steps(photos, cameras).where(F.col("camera_id1") != F.col("camera_id2"))
    marks = cameras.select("camera_id", "mile_marker")
    m1 = marks.select(F.col("camera_id").alias("camera_id1"), F.col("mile_marker").alias("m1"))
    m2 = marks.select(F.col("camera_id").alias("camera_id2"), F.col("mile_marker").alias("m2"))
    micros = speed.elapsed_micros(F.col("photo_timestamp1"), F.col("photo_timestamp2"))
    measured = (
        steps.join(m1, "camera_id1", "inner").join(m2, "camera_id2", "inner")
        .where(F.col("m1").isNotNull() & F.col("m2").isNotNull())
        .withColumn("_us", micros)
        .where(F.col("_us") <= int(max_hours * speed.MICROS_PER_HOUR))
        .withColumn("mph", speed.mph(speed.distance(F.col("m1"), F.col("m2")), speed.hours(F.col("_us"))))
        .withColumn("hour_of_week", ((F.dayofweek("photo_timestamp1") - 1) * 24 + F.hour("photo_timestamp1")).cast("int"))
    )
    q = F.percentile_approx("mph", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    limits = highways.select("highway_num", "speed_limit")
    return (
        measured.groupBy("highway_num", "camera_id1", "camera_id2", "hour_of_week")
        .agg(F.count(F.lit(1)).cast("bigint").alias("steps"), q.alias("q"))
        .join(limits, "highway_num", "left")
        .select(
            "highway_num", "camera_id1", "camera_id2", "hour_of_week", "steps",
            F.col("q")[0].alias("p10_mph"), F.col("q")[1].alias("p50_mph"), F.col("q")[2].alias("p90_mph"),
            "speed_limit",
        )
    )
