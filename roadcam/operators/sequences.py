"""Per-vehicle time sequences, whatever a vehicle's share of the photos.

Several jobs need, for each sighting, the previous distinct time of the same
vehicle on the same highway (consecutive steps, trips, running counts). For
nearly all vehicles one shuffle brings their photos together, and windows do
the rest. A plate that stands for a third of all photos would fill one task that
way, so `by_vehicle` has such vehicles worked through apart: there the window
runs per (vehicle, hour) slice; the slices are then stitched with a
window over the per-slice summaries, which hold one row per hour in which a
vehicle was seen, not one row per photo.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcam.schemas import VEHICLE_KEY

SLICE = "_slice"
#: Vehicles are counted in this many groups, by hash.
GROUPS = 1 << 16
#: Photos of a group from which on its vehicles count as busy.
BUSY = 200_000
#: About what a photo takes in a shuffle.
PHOTO_BYTES = 40


def busy_from(spark: SparkSession) -> int:
    """`BUSY`, or fewer photos where Spark is set to split even smaller partitions of a join."""
    size = spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    return min(BUSY, spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size) // PHOTO_BYTES)


def by_vehicle(photos: DataFrame, usual: Callable[[DataFrame], DataFrame], busy: Callable[[DataFrame], DataFrame], stored: DataFrame | None = None) -> DataFrame:
    """What ``usual`` makes of the photos, with the photos of busy vehicles given to ``busy`` instead.

    Both must return the same rows for the same photos and treat every vehicle on its own. Photos without a
    plate or state are left out. Where ``photos`` take long to work out, busy vehicles can be found in ``stored`` ones.
    """
    has_vehicle = F.col("vehicle_state").isNotNull() & F.col("vehicle_license_plate").isNotNull()
    known, counted = photos.where(has_vehicle), (photos if stored is None else stored).where(has_vehicle)
    group = F.pmod(F.xxhash64(*[F.rtrim(F.col(c)) for c in VEHICLE_KEY]), F.lit(GROUPS)).cast("int")
    large = [r["group"] for r in counted.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_from(photos.sparkSession)).collect()]
    if not large:
        return usual(known)
    return usual(known.where(~group.isin(large))).unionByName(busy(known.where(group.isin(large))))


def _slice(ts: str):
    return F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")


def previous_times(times: DataFrame, key: list[str], ts: str, prev: str = "prev_ts") -> DataFrame:
    """Add ``prev``: the greatest earlier ``ts`` of the same key, or null.

    ``times`` must hold distinct (key, ts) rows.
    """
    sliced = times.withColumn(SLICE, _slice(ts))
    inside = sliced.withColumn(
        "_in", F.lag(ts).over(Window.partitionBy(*key, SLICE).orderBy(ts))
    )
    bounds = sliced.groupBy(*key, SLICE).agg(F.max(ts).alias("_last"))
    carried = bounds.select(
        *key, SLICE,
        F.lag("_last").over(Window.partitionBy(*key).orderBy(SLICE)).alias("_carry"),
    )
    return (
        inside.join(carried, [*key, SLICE], "inner")
        .withColumn(prev, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_in", "_carry", SLICE)
    )


def previous_rows(rows: DataFrame, key: list[str], ts: str, values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_ts`` and ``prev_<value>``: the row of the greatest earlier
    ``ts`` of the same key, or nulls.

    ``rows`` must hold distinct (key, ts) rows and should be partitioned by
    `slice_partitioning` of the same key, so the per-slice window and summary
    run without another shuffle of the rows; only the per-slice summaries,
    one row per key and hour, move again.
    """
    sliced = rows if SLICE in rows.columns else rows.withColumn(SLICE, _slice(ts))
    packed = F.struct(F.col(ts).alias("ts"), *[F.col(v).alias(v) for v in values])
    inside = sliced.withColumn("_in", F.lag(packed).over(Window.partitionBy(*key, SLICE).orderBy(ts)))
    last = sliced.groupBy(*key, SLICE).agg(F.max_by(packed, F.col(ts)).alias("_last"))
    carried = last.select(
        *key, SLICE, F.lag("_last").over(Window.partitionBy(*key).orderBy(SLICE)).alias("_carry"),
    )
    prev = F.coalesce(F.col("_in"), F.col("_carry"))
    return inside.join(carried, [*key, SLICE], "inner").select(
        *[c for c in rows.columns if c != SLICE],
        prev["ts"].alias("prev_ts"),
        *[prev[v].alias(f"{prefix}{v}") for v in values],
    )


def slice_partitioning(rows: DataFrame, key: list[str], ts: str) -> DataFrame:
    """Add the hour slice of ``ts`` and hash-partition by key and slice.

    Aggregations and windows whose keys include (key, slice) then reuse this
    partitioning instead of shuffling again; a hot key is spread over its
    hours.
    """
    return rows.withColumn(SLICE, _slice(ts)).repartition(*key, SLICE)


def earlier_counts(rows: DataFrame, key: list[str], ts: str, name: str = "earlier") -> DataFrame:
    """Add ``name``: how many rows of the same key have a strictly smaller ``ts``."""
    sliced = rows.withColumn(SLICE, _slice(ts))
    inside = sliced.withColumn(
        "_in", F.rank().over(Window.partitionBy(*key, SLICE).orderBy(ts)) - 1
    )
    sizes = sliced.groupBy(*key, SLICE).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        *key, SLICE,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    return (
        inside.join(before, [*key, SLICE], "inner")
        .withColumn(name, (F.col("_before") + F.col("_in")).cast("bigint"))
        .drop("_in", "_before", SLICE)
    )


def earlier_maximum(rows: DataFrame, key: list[str], ts: str, value: str, out: str, sliced: bool = True) -> DataFrame:
    """Add ``out``: the greatest ``value`` of all rows of the same key with a smaller ``ts``, or null.

    ``rows`` must hold distinct (key, ts) rows. Not ``sliced``, a key's rows meet in one task.
    """
    if not sliced:
        so_far = Window.partitionBy(*key).orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(out, F.max(value).over(so_far))
    cut = rows.withColumn(SLICE, _slice(ts))
    before = Window.unboundedPreceding, -1
    inside = cut.withColumn("_in", F.max(value).over(Window.partitionBy(*key, SLICE).orderBy(ts).rowsBetween(*before)))
    carried = cut.groupBy(*key, SLICE).agg(F.max(value).alias("_m")).select(
        *key, SLICE, F.max("_m").over(Window.partitionBy(*key).orderBy(SLICE).rowsBetween(*before)).alias("_carry")
    )
    return inside.join(carried, [*key, SLICE], "inner").withColumn(out, F.greatest("_in", "_carry")).drop("_in", "_carry", SLICE)


def last_flagged_times(times: DataFrame, key: list[str], ts: str, flag: str, out: str, sliced: bool = True) -> DataFrame:
    """Add ``out``: the latest ``ts`` at or before each row whose ``flag`` is true.

    Not ``sliced``, a key's rows meet in one task.
    """
    marked = F.when(F.col(flag), F.col(ts))
    if not sliced:
        return times.withColumn(out, F.max(marked).over(Window.partitionBy(*key).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)))
    cut = times.withColumn(SLICE, _slice(ts))
    inside = cut.withColumn(
        "_in",
        F.max(marked).over(
            Window.partitionBy(*key, SLICE).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    per_slice = cut.groupBy(*key, SLICE).agg(F.max(marked).alias("_m"))
    carried = per_slice.select(
        *key, SLICE,
        F.max("_m").over(
            Window.partitionBy(*key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry"),
    )
    return (
        inside.join(carried, [*key, SLICE], "inner")
        .withColumn(out, F.coalesce(F.col("_in"), F.col("_carry")))
        .drop("_in", "_carry", SLICE)
    )
