"""Enforcement analytics over sightings, pairs and violations.

Pair statistics are computed without listing pairs wherever the statistic
allows it: pair counts follow from sighting counts, running counts from the
sliced sequences of `roadcam.operators.sequences`, and the fastest pair of a
vehicle is always between consecutive sighting times (the speed between any
two sightings is a time-weighted average of the consecutive speeds in
between). Speed bands list only the pairs above the lowest band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcam.functions import speed
from roadcam.functions.fines import tier_fine
from roadcam.operators import pairs as P
from roadcam.operators.owners import vehicle_charges
from roadcam.operators.ranking import lower_medians, top_k, top_k_per_group
from roadcam.operators.sequences import (
    SLICE, by_vehicle, earlier_counts, last_flagged_times, previous_rows, previous_times, slice_partitioning,
)
from roadcam.schemas import OWNER_KEY, VEHICLE_KEY
from roadcam.sources.tables import clean_owners, clean_vehicles

VEHICLE_ON_HIGHWAY = ["highway_num", "vehicle_state", "vehicle_license_plate"]
#: The last band that an int can name. It also holds what is faster: sightings a microsecond apart, miles from each other.
HIGHEST_BAND = 2_147_483_640


def _int_div(a: F.Column, b: F.Column) -> F.Column:
    """Exact floor division of a non-negative long by a positive long."""
    return ((a - a % b) / b).cast("bigint")


# ------------------------------------------------------------ pair counts


def pair_counts_per_vehicle(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Sightings and pairs per (highway, vehicle), from counts alone.

    With ``s`` sightings of which ``k_t`` share time ``t``, there are
    ``s(s-1)/2 - sum(k_t(k_t-1)/2)`` pairs.
    """
    places = cameras.select("camera_id", "highway_num")
    per_time = by_vehicle(
        photos,
        lambda p: _per_time(P.gathered_sightings(p, places)),
        lambda p: _per_time(P.pairable_sightings(p, cameras)),
    )
    per_vehicle = per_time.groupBy(*VEHICLE_ON_HIGHWAY).agg(
        F.sum("k").alias("sightings"),
        F.sum(F.col("k") * (F.col("k") - 1) / 2).cast("bigint").alias("ties"),
    )
    pairs = (F.col("sightings") * (F.col("sightings") - 1) / 2).cast("bigint") - F.col("ties")
    return per_vehicle.select(
        *VEHICLE_ON_HIGHWAY, F.col("sightings").cast("bigint"), pairs.alias("pairs")
    ).where(F.col("pairs") > 0)


def _per_time(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*VEHICLE_ON_HIGHWAY, "photo_timestamp").agg(F.count(F.lit(1)).alias("k"))


def _consecutive_speeds(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per vehicle, highway and consecutive pair of marked sighting times:
    the largest speed between a sighting at the earlier and one at the later
    time. The maximum of these is the vehicle's fastest pair there."""
    marked = cameras.where(F.col("mile_marker").isNotNull()).select("camera_id", "highway_num", "mile_marker")
    ends = [F.min("mile_marker").alias("lo"), F.max("mile_marker").alias("hi")]

    def usual(p: DataFrame) -> DataFrame:
        per_time = P.gathered_sightings(p, marked).groupBy(*VEHICLE_ON_HIGHWAY, "photo_timestamp").agg(*ends)
        before = Window.partitionBy(*P.SORTED_KEY).orderBy("photo_timestamp")
        return per_time.withColumns({f"prev_{n}": F.lag(c).over(before) for n, c in (("ts", "photo_timestamp"), ("lo", "lo"), ("hi", "hi"))})

    def busy(p: DataFrame) -> DataFrame:
        s = P.pairable_sightings(p, cameras).where(F.col("mile_marker").isNotNull())
        per_time = slice_partitioning(s, VEHICLE_ON_HIGHWAY, "photo_timestamp").groupBy(*VEHICLE_ON_HIGHWAY, SLICE, "photo_timestamp").agg(*ends)
        return previous_rows(per_time, VEHICLE_ON_HIGHWAY, "photo_timestamp", ["lo", "hi"])

    steps = by_vehicle(photos, usual, busy).where(F.col("prev_ts").isNotNull())
    dist = F.greatest(F.col("hi") - F.col("prev_lo"), F.col("prev_hi") - F.col("lo"))
    hrs = speed.hours(speed.elapsed_micros(F.col("prev_ts"), F.col("photo_timestamp")))
    return steps.select(*VEHICLE_ON_HIGHWAY, speed.mph(dist, hrs).alias("mph"))


def highway_violation_summary(photos: DataFrame, cameras: DataFrame, highways: DataFrame, violations: DataFrame) -> DataFrame:
    """Per highway: pairs, violations, violating vehicles and the top speed."""
    pairs = pair_counts_per_vehicle(photos, cameras).groupBy("highway_num").agg(F.sum("pairs").alias("pairs"))
    top = _consecutive_speeds(photos, cameras).groupBy("highway_num").agg(F.max("mph").alias("max_mph"))
    viol = violations.groupBy("highway_num").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct(F.struct(*VEHICLE_KEY)).alias("violating_vehicles"),
    )
    return (
        highways.select("highway_num")
        .join(pairs, "highway_num", "left")
        .join(viol, "highway_num", "left")
        .join(top, "highway_num", "left")
        .select(
            "highway_num",
            F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
            F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
            F.coalesce(F.col("violating_vehicles"), F.lit(0)).cast("bigint").alias("violating_vehicles"),
            "max_mph",
        )
    )


def violations_by_hour(photos: DataFrame, cameras: DataFrame, violations: DataFrame) -> DataFrame:
    """Pairs and violations per highway and hour of day of the later photo.

    A sighting closes one pair with every earlier sighting of the vehicle on
    the highway, so the pairs per hour are sums of running counts.
    """
    so_far = Window.partitionBy(*P.SORTED_KEY).orderBy("photo_timestamp")
    columns = [*VEHICLE_ON_HIGHWAY, "photo_timestamp"]
    places = cameras.select("camera_id", "highway_num")
    counted = by_vehicle(
        photos,
        lambda p: P.gathered_sightings(p, places).select(*columns, (F.rank().over(so_far) - 1).cast("bigint").alias("earlier")),
        lambda p: earlier_counts(P.pairable_sightings(p, cameras).select(*columns), VEHICLE_ON_HIGHWAY, "photo_timestamp"),
    )
    pairs = counted.groupBy("highway_num", F.hour("photo_timestamp").alias("hour_of_day")).agg(
        F.sum("earlier").alias("pairs")
    ).where(F.col("pairs") > 0)
    viol = violations.groupBy("highway_num", F.hour("photo_timestamp2").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("violations")
    )
    return pairs.join(viol, ["highway_num", "hour_of_day"], "left").select(
        "highway_num", F.col("hour_of_day").cast("int"),
        F.col("pairs").cast("bigint"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def speed_band_distribution(photos: DataFrame, cameras: DataFrame, highways: DataFrame) -> DataFrame:
    """Pairs and violations per highway and 10 mph band of exact speed.

    Nearly all pairs lie days apart and fall into the lowest band. Only pairs
    of at least 10 mph, and violations where the limit is lower than that, are
    listed; the lowest band holds the remaining pairs, counted from sightings.
    """
    marked = cameras.where(F.col("highway_num").isNotNull() & F.col("mile_marker").isNotNull())
    totals = pair_counts_per_vehicle(photos, marked).groupBy("highway_num").agg(F.sum("pairs").alias("_all"))
    posted = highways.where(F.col("speed_limit").isNotNull()).select("highway_num", "speed_limit")
    slowest = F.least(F.lit(10), F.col("speed_limit"))
    span_us = (F.col("span") * 10).cast("bigint") * (speed.MICROS_PER_HOUR // 10)
    windows = P.camera_spans(marked).join(posted, "highway_num", "left").select(
        "highway_num", "speed_limit",
        F.when(slowest > 0, F.floor(span_us / slowest).cast("bigint") + 2).alias("window_us"),
    )
    tenths = (F.col("distance") * 10).cast("bigint")
    # band = floor(distance * 3.6e9 / (10 * us)) * 10, in exact integers
    band = _int_div(tenths * F.lit(speed.MICROS_PER_HOUR // 100), F.col("elapsed_us")) * 10
    fast = F.col("speed_limit").isNotNull() & speed.faster_than(F.col("distance"), F.col("elapsed_us"), F.col("speed_limit"))
    listed = (
        P.pairs_within(photos, P.camera_positions(marked), windows)
        .groupBy("highway_num", F.least(band, F.lit(HIGHEST_BAND)).cast("int").alias("band_low"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.count(F.when(fast, 1)).alias("violations"))
    )
    # Each listed pair leaves the lowest band for its own.
    moves = listed.select("highway_num", F.explode(F.array(
        F.struct("band_low", "pairs", "violations"),
        F.struct(F.lit(0).alias("band_low"), (-F.col("pairs")).alias("pairs"), F.lit(0).cast("bigint").alias("violations")),
    )).alias("m")).select("highway_num", "m.*")
    unlisted = totals.select(
        "highway_num", F.lit(0).alias("band_low"), F.col("_all").alias("pairs"), F.lit(0).cast("bigint").alias("violations")
    )
    return (
        moves.unionByName(unlisted)
        .groupBy("highway_num", "band_low")
        .agg(F.sum("pairs").alias("pairs"), F.sum("violations").alias("violations"))
        .where(F.col("pairs") > 0)
    )


# ----------------------------------------------------- violation reports


def vehicle_violations(violations: DataFrame) -> DataFrame:
    return violations.groupBy(*VEHICLE_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("violations"),
        F.count_distinct("highway_num").cast("bigint").alias("highways"),
        F.max("mph").alias("max_mph"),
    )


def uncharged_violations(violations: DataFrame, vehicles: DataFrame, owners: DataFrame) -> DataFrame:
    """Violating vehicles charged to nobody, with the reason."""
    per_vehicle = violations.groupBy(*VEHICLE_KEY).agg(F.count(F.lit(1)).alias("violations"))
    charged = vehicle_charges(vehicles, owners).select(*VEHICLE_KEY).distinct()
    registry = clean_vehicles(vehicles).groupBy(*VEHICLE_KEY).agg(
        F.count(F.when(F.col("owner_state").isNotNull() & F.col("owner_license_id").isNotNull(), 1)).alias("_with_owner"),
        F.lit(True).alias("_registered"),
    )
    reason = (
        F.when(F.col("_registered").isNull(), F.lit("unregistered"))
        .when(F.col("_with_owner") == 0, F.lit("no_owner"))
        .otherwise(F.lit("unknown_owner"))
    )
    return (
        per_vehicle.join(charged, VEHICLE_KEY, "left_anti")
        .join(registry, VEHICLE_KEY, "left")
        .select(*VEHICLE_KEY, F.col("violations").cast("bigint"), reason.alias("reason"))
    )


def broken_camera_violations(violations: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per highway: violations resting on a broken or unknown-state camera."""
    w1 = cameras.select(F.col("camera_id").alias("camera_id1"), F.col("is_camera_working").alias("w1"))
    w2 = cameras.select(F.col("camera_id").alias("camera_id2"), F.col("is_camera_working").alias("w2"))
    j = violations.join(w1, "camera_id1", "left").join(w2, "camera_id2", "left")
    broken = (F.col("w1") == F.lit(False)) | (F.col("w2") == F.lit(False))
    unknown = ~F.coalesce(broken, F.lit(False)) & (F.col("w1").isNull() | F.col("w2").isNull())
    return j.groupBy("highway_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("violations"),
        F.count(F.when(broken, 1)).cast("bigint").alias("with_broken_camera"),
        F.count(F.when(unknown, 1)).cast("bigint").alias("with_unknown_camera"),
    )


def expired_license_violations(charged: DataFrame, owners: DataFrame) -> DataFrame:
    """Per charged owner: violations dated outside the licence's validity."""
    dates = clean_owners(owners).select(*OWNER_KEY, "start_date", "expiration_date").distinct()
    day = F.to_date("photo_timestamp2")
    outside = (F.col("expiration_date").isNotNull() & (day > F.col("expiration_date"))) | (
        F.col("start_date").isNotNull() & (day < F.col("start_date"))
    )
    per_owner = charged.join(dates, OWNER_KEY, "inner").groupBy(*OWNER_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("violations"),
        F.count(F.when(outside, 1)).cast("bigint").alias("outside_validity"),
    )
    return per_owner.where(F.col("outside_validity") > 0)


def top_speeding_owners(per_owner: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("speeding_violations").desc(), F.col("owner_state").asc(), F.col("owner_license_id").asc()]
    ranked = top_k(per_owner, order, k)
    n = F.col("speeding_violations")
    return ranked.select("rank", *OWNER_KEY, n.cast("bigint").alias("speeding_violations"), tier_fine(n).cast("bigint").alias("fine"))


def _speed_order_key(distance: F.Column, micros: F.Column) -> F.Column:
    """An exact sort key for distance / elapsed time.

    ``tenths * 10^26 / micros`` as a decimal(38,6): two different ratios
    differ by at least ``10^26 / (u1 * u2)`` in this key, far above its
    rounding for elapsed times up to years, so the key orders pairs exactly
    as their true speeds, ties included.
    """
    tenths = (distance * 10).cast("decimal(6,0)")
    return (tenths * F.lit(str(10 ** 26)).cast("decimal(27,0)")) / micros.cast("decimal(20,0)")


def fastest_pairs_per_highway(photos: DataFrame, cameras: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest pairs of each highway, ties broken by the pair's own columns.

    The k-th fastest step between consecutive sighting times is at most as
    fast as the k-th fastest pair, so only pairs at least that fast, which are
    close in time, are listed and ranked. A highway with fewer than ``k``
    steps has few pairs, and all of them are.
    """
    steps = _consecutive_speeds(photos, cameras).where(F.col("mph") > 0)
    kth = top_k_per_group(
        steps, ["highway_num"], [F.col("mph").desc()], k, salt_of=[F.col("vehicle_state"), F.col("vehicle_license_plate")]
    ).where(F.col("rank") == k).select("highway_num", "mph")
    slack = 1 - 1e-9  # far above the rounding of a double, so no pair at the bound is lost
    window = F.col("span").cast("double") * speed.MICROS_PER_HOUR / (F.col("mph") * slack)
    windows = P.camera_spans(cameras).join(kth, "highway_num", "left").select(
        "highway_num", (F.col("mph") * slack).alias("least_mph"), F.ceil(window).cast("bigint").alias("window_us")
    )
    pairs = P.pairs_within(photos, P.camera_positions(cameras), windows).where(
        F.col("least_mph").isNull() | (F.col("mph") >= F.col("least_mph"))
    )
    keyed = pairs.withColumn("_speed", _speed_order_key(F.col("distance"), F.col("elapsed_us")))
    order = [
        F.col("_speed").desc(), F.col("vehicle_state").asc(), F.col("vehicle_license_plate").asc(),
        F.col("photo_timestamp1").asc(), F.col("camera_id1").asc(), F.col("photo_timestamp2").asc(),
        F.col("camera_id2").asc(),
    ]
    best = top_k_per_group(
        keyed, ["highway_num"], order, k,
        salt_of=[F.col("vehicle_state"), F.col("vehicle_license_plate"), F.col("photo_timestamp1")],
    )
    return best.select(
        "highway_num", "rank", "vehicle_state", "vehicle_license_plate", "camera_id1", "photo_timestamp1",
        "camera_id2", "photo_timestamp2", "mph",
    )


def cloned_plate_suspects(photos: DataFrame, cameras: DataFrame, max_mph: int = 200) -> DataFrame:
    """Vehicle keys with a pair faster than ``max_mph`` (exactly compared)."""
    impossible = P.fast_pairs(photos, cameras, P.uniform_limits(cameras, max_mph))
    return impossible.groupBy(*VEHICLE_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("impossible_pairs"),
        F.max("mph").alias("max_mph_seen"),
        F.min("photo_timestamp1").alias("first_seen"),
    )


def segment_violation_hotspots(violations: DataFrame, k: int = 20) -> DataFrame:
    counts = violations.groupBy("highway_num", "camera_id1", "camera_id2").agg(
        F.count(F.lit(1)).cast("bigint").alias("violations")
    )
    order = [F.col("violations").desc(), F.col("highway_num").asc(), F.col("camera_id1").asc(), F.col("camera_id2").asc()]
    return top_k(counts, order, k).select("rank", "highway_num", "camera_id1", "camera_id2", "violations")


def sampled_violation_audit(violations: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible Bernoulli sample of violations.

    Each pair is kept when a hash of its identifying columns and the seed,
    mapped to [0, 1), is below ``fraction``; the decision depends on nothing
    else, so any cluster layout draws the same rows.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(c) for c in P.PAIR_COLUMNS])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return violations.where(u < F.lit(fraction)).select(*P.PAIR_COLUMNS, "mph")


# ------------------------------------------------------- owner statement


def owner_statement(owners: DataFrame, vehicles: DataFrame, per_owner: DataFrame, after: DataFrame, as_of: str = "2026-05-01") -> DataFrame:
    day = F.lit(as_of).cast("date")
    base = clean_owners(owners).select(*OWNER_KEY, "name", "start_date", "expiration_date").distinct()
    held = (
        clean_vehicles(vehicles).select(*OWNER_KEY, *VEHICLE_KEY).distinct()
        .groupBy(*OWNER_KEY).agg(F.count(F.lit(1)).alias("vehicles"))
    )
    fines = after.select(*OWNER_KEY, "fine")
    valid = F.when(
        F.col("start_date").isNotNull() & F.col("expiration_date").isNotNull(),
        (F.col("start_date") <= day) & (day <= F.col("expiration_date")),
    )
    return (
        base.join(held, OWNER_KEY, "left")
        .join(per_owner, OWNER_KEY, "left")
        .join(fines, OWNER_KEY, "left")
        .select(
            *OWNER_KEY, "name",
            F.coalesce(F.col("vehicles"), F.lit(0)).cast("bigint").alias("vehicles"),
            F.coalesce(F.col("speeding_violations"), F.lit(0)).cast("bigint").alias("violations"),
            F.col("fine").cast("int").alias("fine"),
            valid.alias("licence_valid"),
        )
    )


# ------------------------------------------------------ steps and trips


def consecutive_steps(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Pairs of sightings at consecutive times of a vehicle on a highway."""
    return by_vehicle(photos, lambda p: _steps_in_place(p, cameras), lambda p: _steps_by_join(p, cameras))


def _steps_in_place(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    seen = P.gathered_sightings(photos, cameras.select("camera_id", "highway_num")).groupBy(*VEHICLE_ON_HIGHWAY, "photo_timestamp").agg(
        F.collect_list("camera_id").alias("cameras")
    )
    before = Window.partitionBy(*P.SORTED_KEY).orderBy("photo_timestamp")
    steps = seen.withColumns({"photo_timestamp1": F.lag("photo_timestamp").over(before), "from": F.lag("cameras").over(before)})
    return (
        steps.where(F.col("photo_timestamp1").isNotNull())
        .select(*VEHICLE_ON_HIGHWAY, "photo_timestamp1", F.col("photo_timestamp").alias("photo_timestamp2"), "from", F.explode("cameras").alias("camera_id2"))
        .select(*VEHICLE_ON_HIGHWAY, "photo_timestamp1", "photo_timestamp2", "camera_id2", F.explode("from").alias("camera_id1"))
    )


def _steps_by_join(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    s = P.pairable_sightings(photos, cameras)
    times = s.select(*VEHICLE_ON_HIGHWAY, "photo_timestamp").distinct()
    with_prev = previous_times(times, VEHICLE_ON_HIGHWAY, "photo_timestamp").where(F.col("prev_ts").isNotNull())
    later = s.select(*VEHICLE_ON_HIGHWAY, F.col("photo_timestamp").alias("photo_timestamp2"), F.col("camera_id").alias("camera_id2"))
    earlier = s.select(*VEHICLE_ON_HIGHWAY, F.col("photo_timestamp").alias("photo_timestamp1"), F.col("camera_id").alias("camera_id1"))
    steps = with_prev.select(
        *VEHICLE_ON_HIGHWAY, F.col("prev_ts").alias("photo_timestamp1"), F.col("photo_timestamp").alias("photo_timestamp2")
    )
    return (
        steps.join(later, [*VEHICLE_ON_HIGHWAY, "photo_timestamp2"], "inner")
        .join(earlier, [*VEHICLE_ON_HIGHWAY, "photo_timestamp1"], "inner")
    )


def segment_travel_times(photos: DataFrame, cameras: DataFrame, max_hours: float = 2) -> DataFrame:
    """Count, fastest and lower-median travel time per directed camera segment."""
    micros = speed.elapsed_micros(F.col("photo_timestamp1"), F.col("photo_timestamp2"))
    seg = ["highway_num", "camera_id1", "camera_id2"]
    steps = consecutive_steps(photos, cameras).where(F.col("camera_id1") != F.col("camera_id2")).select(*seg, micros.alias("_us"))
    near = steps.where(F.col("_us") <= int(round(max_hours * speed.MICROS_PER_HOUR)))
    return lower_medians(near, seg, "_us", "steps", "_med", least="_min", width=1_000_000).select(
        *seg, "steps", (F.col("_min") / 1e6).alias("min_seconds"), (F.col("_med") / 1e6).alias("median_seconds")
    )


def vehicle_trips(photos: DataFrame, cameras: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each vehicle's sightings on a highway at gaps over ``gap_minutes``."""
    gap_us = gap_minutes * 60 * 1_000_000

    def begins(earlier: str) -> F.Column:
        return F.col(earlier).isNull() | (speed.elapsed_micros(F.col(earlier), F.col("photo_timestamp")) > gap_us)

    def usual(p: DataFrame) -> DataFrame:
        s = P.gathered_sightings(p, cameras.select("camera_id", "highway_num", "mile_marker"))
        # Of several sightings at one time the first begins the trip.
        before = s.withColumn("prev_ts", F.lag("photo_timestamp").over(Window.partitionBy(*P.SORTED_KEY).orderBy("photo_timestamp")))
        return trips(last_flagged_times(before.withColumn("_starts", begins("prev_ts")), VEHICLE_ON_HIGHWAY, "photo_timestamp", "_starts", "trip_start", sliced=False))

    def busy(p: DataFrame) -> DataFrame:
        s = P.pairable_sightings(p, cameras)
        times = s.select(*VEHICLE_ON_HIGHWAY, "photo_timestamp").distinct()
        starts = previous_times(times, VEHICLE_ON_HIGHWAY, "photo_timestamp").withColumn("_starts", begins("prev_ts"))
        trip_of = last_flagged_times(starts, VEHICLE_ON_HIGHWAY, "photo_timestamp", "_starts", "trip_start")
        return trips(s.join(trip_of.select(*VEHICLE_ON_HIGHWAY, "photo_timestamp", "trip_start"), [*VEHICLE_ON_HIGHWAY, "photo_timestamp"], "inner"))

    def trips(placed: DataFrame) -> DataFrame:
        return placed.groupBy(*VEHICLE_ON_HIGHWAY, "trip_start").agg(
            F.max("photo_timestamp").alias("trip_end"),
            F.count(F.lit(1)).cast("bigint").alias("photos"),
            F.count_distinct("camera_id").cast("bigint").alias("cameras"),
            (F.max("mile_marker") - F.min("mile_marker")).alias("miles"),
        )

    return by_vehicle(photos, usual, busy)
