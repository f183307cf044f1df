"""Sightings, photo pairs and speeding violations.

A *sighting* is a photo with its camera's highway and mile marker. A *pair*
is two sightings of one vehicle (state and plate both known) on one highway,
the second strictly later. Every such pair counts, not only consecutive ones,
a camera may pair with itself, and equal times never pair.

Listing all pairs is quadratic in a vehicle's sightings on a highway, so only
`photo_pairs` does it, block by block where there are many. Speed quantiles work through all pairs without listing them. Everything that needs *violations* looks back
a limited time instead. A pair can only be too fast when it is less than
``span / limit`` hours apart, where ``span`` is the distance between the two
outermost cameras of the highway. That loses no violation and
keeps the work linear in the number of sightings for long-lived fleet
vehicles. Photos are shuffled once, and each sighting meets the earlier ones in a window over its
vehicle. Vehicles with very many photos go through a join of time buckets, whose
partitions adaptive skew-join handling can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcam.functions import speed
from roadcam.operators.sequences import by_vehicle
from roadcam.schemas import VEHICLE_KEY
from roadcam.sources.tables import clean_photos, trim_codes

PAIR_KEY = ["highway_num", "vehicle_state", "vehicle_license_plate"]
#: The same for sorting. Spark compares the start of the first column before anything else, and plates differ most.
SORTED_KEY = PAIR_KEY[::-1]
#: Names a set of sightings that are paired with each other, see `met_sightings`.
CELL = [*SORTED_KEY, "low", "high"]

#: Sightings of one vehicle on one highway that are paired in one place.
BLOCK = 1000

PAIR_COLUMNS = [
    "highway_num", "vehicle_state", "vehicle_license_plate",
    "camera_id1", "photo_timestamp1", "camera_id2", "photo_timestamp2",
]


def photo_sightings(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Each distinct photo with its camera's highway, marker and working state.

    Photos of cameras that are not in ``cameras`` are left out; unread plates
    and broken cameras are kept. ``cameras`` is a small fixed-size table, so
    Spark broadcasts it when its size statistics allow, and shuffles
    otherwise.
    """
    cams = cameras.select("camera_id", "highway_num", "mile_marker", "is_camera_working")
    return clean_photos(photos).join(cams, "camera_id", "inner").select(
        "camera_id", "vehicle_state", "vehicle_license_plate", "photo_timestamp",
        "highway_num", "mile_marker", "is_camera_working",
    )


def pairable_sightings(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Sightings that can take part in a pair: plate, state and highway known."""
    return photo_sightings(photos, cameras).where(
        F.col("vehicle_state").isNotNull()
        & F.col("vehicle_license_plate").isNotNull()
        & F.col("highway_num").isNotNull()
    )


def gathered_sightings(photos: DataFrame, cameras: DataFrame, key: list[str] = PAIR_KEY) -> DataFrame:
    """Each distinct sighting of a known vehicle, once, with all columns of its camera.

    Photos are shuffled by ``key`` and then made distinct in place, so aggregations and windows per key need no
    further shuffle. There is a row per camera, however many photos, so the cameras are broadcast.
    """
    seen = trim_codes(photos, VEHICLE_KEY).dropna(subset=VEHICLE_KEY)
    return seen.join(F.broadcast(cameras.where(F.col("highway_num").isNotNull())), "camera_id").repartition(*key).distinct()


def _with_measures(pairs: DataFrame) -> DataFrame:
    """Elapsed time, distance and speed of each pair, from the times ``us1`` and ``us2`` in microseconds."""
    # Null for equal times: Spark may evaluate a filter on speeds before the
    # one that removes them, and would then divide by zero.
    micros = F.when(F.col("us2") > F.col("us1"), F.col("us2") - F.col("us1"))
    dist = speed.distance(F.col("mile_marker1"), F.col("mile_marker2"))
    hrs = speed.hours(F.col("elapsed_us"))
    return (
        pairs.withColumn("elapsed_us", micros).drop("us1", "us2")
        .withColumn("distance", dist)
        .withColumn("hours", hrs)
        .withColumn("mph", speed.mph(F.col("distance"), F.col("hours")))
    )


def _timed(sightings: DataFrame) -> DataFrame:
    """Adds ``us``, the time in microseconds, which is worked out per sighting and not per pair."""
    return sightings.withColumn("us", speed.epoch_micros(F.col("photo_timestamp")))


def met_sightings(photos: DataFrame, cameras: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each distinct sighting in every cell in which it meets others, with its time ``us`` in microseconds.

    The sightings of a vehicle with more than ``block`` on a highway are dealt into blocks of
    about that size, and every two blocks meet in a cell of their own. So its pairs spread over all tasks, and
    each sighting is copied once per block, not once per pair. Any two sightings pair in the one cell (`CELL`) where
    their blocks ``own`` add up to ``low`` + ``high``. All rows of a cell are in one task.
    """
    places = cameras.where(F.col("highway_num").isNotNull()).select("camera_id", "highway_num", "mile_marker")
    seen = trim_codes(photos, VEHICLE_KEY).dropna(subset=VEHICLE_KEY).join(F.broadcast(places), "camera_id")
    # Repeated photos only make the blocks a little smaller, so they need no removal here. At most one row per ``block`` photos is left.
    busy = seen.groupBy(*PAIR_KEY).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("camera_id", "photo_timestamp"), blocks).cast("int").alias("own")
    dealt = seen.join(F.broadcast(busy), PAIR_KEY, "left").select(*seen.columns, own, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    low, high = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    return _timed(dealt.select(*seen.columns, "own", low, high).repartition(*CELL).distinct())


def pairs_with_markers(photos: DataFrame, cameras: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs with both markers, elapsed microseconds, distance, hours, mph.

    Both sides of the join read the same shuffle.
    """
    met = met_sightings(photos, cameras, block)

    def side(n: int) -> DataFrame:
        return met.select(*CELL, *[F.col(c).alias(f"{c}{n}") for c in ("own", "camera_id", "photo_timestamp", "mile_marker", "us")])

    # Sightings of one block meet where it is joined with itself.
    of_both = F.col("own1") + F.col("own2") == F.col("low") + F.col("high")
    return _with_measures(side(1).join(side(2), CELL).where((F.col("us1") < F.col("us2")) & of_both).select(
        *PAIR_KEY, *[f"{c}{n}" for n in (1, 2) for c in ("camera_id", "photo_timestamp", "mile_marker", "us")]
    ))


def _unfolded(sightings: DataFrame, sides: list[str], kept: list[str] | None = None) -> DataFrame:
    """A pair for each sighting and each strictly earlier one in its ``_earlier``."""
    both = [*PAIR_KEY, *(kept or [])]
    return (
        sightings.select(*both, *[F.col(c).alias(f"{c}2") for c in sides], F.explode("_earlier").alias("_e"))
        .where(F.col("_e.us") < F.col("us2"))
        .select(*both, *[F.col(f"_e.{c}").alias(f"{c}1") for c in sides], *[f"{c}2" for c in sides])
    )


def photo_pairs(photos: DataFrame, cameras: DataFrame) -> DataFrame:
    """Every earlier/later pair of sightings of one vehicle on one highway."""
    return pairs_with_markers(photos, cameras).select(
        *PAIR_COLUMNS, "distance", "hours", "mph",
    )


def camera_spans(cameras: DataFrame) -> DataFrame:
    """Miles between the two outermost cameras of each highway."""
    return (
        cameras.where(F.col("highway_num").isNotNull() & F.col("mile_marker").isNotNull())
        .groupBy("highway_num")
        .agg((F.max("mile_marker") - F.min("mile_marker")).alias("span"))
    )


def speed_limits(highways: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per highway with a known limit: the limit and the violation window.

    ``window_us`` bounds the elapsed time of any pair faster than the limit:
    such a pair covers at most the span between the highway's outermost
    cameras, so it lasted less than ``span / limit`` hours. A limit <= 0 has
    no bound (``window_us`` null); a highway whose cameras all share one
    marker can have no violation and is left out.
    """
    posted = highways.where(F.col("speed_limit").isNotNull()).select("highway_num", "speed_limit")
    return _with_window(posted.join(camera_spans(cameras), "highway_num", "inner"))


def uniform_limits(cameras: DataFrame, limit: int) -> DataFrame:
    """The same speed limit on every highway that has cameras."""
    return _with_window(camera_spans(cameras).withColumn("speed_limit", F.lit(limit).cast("int")))


def _with_window(spans: DataFrame) -> DataFrame:
    span_tenths = (F.col("span") * 10).cast("bigint")
    per_tenth = speed.MICROS_PER_HOUR // 10
    window = F.floor(span_tenths * F.lit(per_tenth) / F.col("speed_limit")).cast("bigint") + 2
    return (
        spans.where((F.col("speed_limit") <= 0) | (F.col("span") > 0))
        .withColumn("window_us", F.when(F.col("speed_limit") > 0, window))
        .select("highway_num", "speed_limit", "window_us")
    )


#: Steps into which a window is divided to find the sightings within it.
TICKS = 1024


def pairs_within(photos: DataFrame, positions: DataFrame, windows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Pairs that lasted at most their highway's ``window_us`` microseconds.

    ``positions`` gives each camera's ``camera_id, highway_num, mile_marker``
    and any further columns, which come back numbered 1 and 2 like the
    markers. ``windows`` has one row per highway to look at: ``highway_num``,
    ``window_us`` (null for no bound) and any further columns.

    A vehicle's sightings weeks apart are never paired. For ``stored`` see `by_vehicle`.
    """
    cams = positions.where(F.col("highway_num").isNotNull() & F.col("mile_marker").isNotNull()).join(windows, "highway_num")
    places = [c for c in positions.columns if c not in ("camera_id", "highway_num")]
    per_highway = [c for c in windows.columns if c != "highway_num"]
    sides = ["camera_id", "photo_timestamp", "us", *places]
    joined = by_vehicle(
        photos, lambda p: looking_back(gathered_sightings(p, cams), sides, per_highway), lambda p: _bucket_join(p, cams, sides, per_highway), stored
    )
    return _with_measures(joined).where(F.col("window_us").isNull() | (F.col("elapsed_us") <= F.col("window_us")))


def looking_back(sightings: DataFrame, sides: list[str], per_highway: list[str]) -> DataFrame:
    """Each sighting with the earlier ones that may lie within its window, from one pass over every vehicle's sightings."""
    tick = F.greatest(F.ceil(F.col("window_us") / TICKS), F.lit(1))
    at = F.when(F.col("window_us").isNull(), F.lit(0)).otherwise(F.floor(F.col("us") / tick)).cast("bigint")
    # Rounding down can put a window's two ends one tick further apart.
    recent = Window.partitionBy(*SORTED_KEY).orderBy("_at").rangeBetween(-TICKS - 1, 0)
    met = _timed(sightings).withColumn("_at", at).withColumn("_earlier", F.collect_list(F.struct(*sides)).over(recent))
    return _unfolded(met.where(F.size("_earlier") > 1), sides, per_highway)


def _bucket_join(photos: DataFrame, cams: DataFrame, sides: list[str], per_highway: list[str]) -> DataFrame:
    """The same for vehicles with very many sightings.

    Sightings are joined with those of the same and the next time bucket of width ``window_us``. Both
    sides have their own shuffle, which lets Spark split the partitions of a vehicle that is seen far more than others.
    """
    bucket = F.when(F.col("window_us").isNull(), F.lit(0).cast("bigint")).otherwise(
        F.floor(F.col("us") / F.col("window_us")).cast("bigint")
    )
    s = _timed(clean_photos(photos).join(F.broadcast(cams), "camera_id")).withColumn("bucket", bucket)

    def numbered(n: int) -> list[F.Column]:
        return [F.col(c).alias(f"{c}{n}") for c in sides]

    own_and_next = F.when(F.col("window_us").isNull(), F.array("bucket")).otherwise(
        F.array(F.col("bucket"), F.col("bucket") + 1)
    )
    earlier = s.select(*PAIR_KEY, *per_highway, F.explode(own_and_next).alias("bucket"), *numbered(1))
    later = s.select(*PAIR_KEY, "bucket", *numbered(2))
    return earlier.join(later, [*PAIR_KEY, "bucket"], "inner").where(F.col("photo_timestamp2") > F.col("photo_timestamp1")).drop("bucket")


def camera_positions(cameras: DataFrame) -> DataFrame:
    return cameras.select("camera_id", "highway_num", "mile_marker")


def fast_pairs(photos: DataFrame, cameras: DataFrame, limits: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Pairs strictly faster than a per-highway limit, compared exactly.

    ``limits`` holds ``highway_num, speed_limit, window_us`` (see
    `speed_limits`). The result equals filtering all pairs.
    """
    fast = speed.faster_than(F.col("distance"), F.col("elapsed_us"), F.col("speed_limit"))
    return pairs_within(photos, camera_positions(cameras), limits, stored).where(fast).select(
        *PAIR_COLUMNS, "speed_limit", "mph"
    )


def speeding_pairs(photos: DataFrame, cameras: DataFrame, highways: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Pairs strictly faster than their highway's posted limit."""
    return fast_pairs(photos, cameras, speed_limits(highways, cameras), stored)


def violations_within(photos: DataFrame, cameras: DataFrame, highways: DataFrame, carried: list[str], having: Column) -> DataFrame:
    """Violations of the vehicles that have a photo for which ``having`` is true, with the columns ``carried`` of both photos, numbered 1 and 2.

    A vehicle's photos and then its violations are all in one task, so that counting them needs no further shuffle.
    """
    positions = camera_positions(cameras).where(F.col("mile_marker").isNotNull()).join(speed_limits(highways, cameras), "highway_num")
    marked = gathered_sightings(photos, positions, VEHICLE_KEY).withColumn("_having", F.max(having).over(Window.partitionBy(*VEHICLE_KEY[::-1])))
    pairs = _with_measures(looking_back(marked.where("_having"), ["camera_id", "photo_timestamp", "us", "mile_marker", *carried], ["speed_limit", "window_us"]))
    near = F.col("window_us").isNull() | (F.col("elapsed_us") <= F.col("window_us"))
    return pairs.where(near).where(speed.faster_than(F.col("distance"), F.col("elapsed_us"), F.col("speed_limit")))


def violations_from_pairs(pairs: DataFrame, highways: DataFrame) -> DataFrame:
    """The same violations, filtered from an already listed set of pairs.

    Needs ``elapsed_us`` and ``distance``; used where all pairs are listed
    anyway (per-highway pair statistics) and to cross-check the bucketed join.
    """
    limits = highways.where(F.col("speed_limit").isNotNull()).select("highway_num", "speed_limit")
    fast = speed.faster_than(F.col("distance"), F.col("elapsed_us"), F.col("speed_limit"))
    return pairs.join(limits, "highway_num", "inner").where(F.col("distance").isNotNull() & fast)
