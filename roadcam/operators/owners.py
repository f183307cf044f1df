"""Charging violations to owners and storing tiered fines.

A violation is charged once to every distinct owner key that any vehicles
row lists for the violating vehicle, provided the owner exists. Violations
are first counted per vehicle, so only one row per violating vehicle is
joined with the registry, and then summed per owner; fleets with many
vehicles are handled by the partial (map-side) aggregation of that sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcam.functions.fines import tier_fine
from roadcam.schemas import OWNER_KEY, VEHICLE_KEY
from roadcam.sources.tables import clean_owners, clean_vehicles, trim_codes


def owner_keys(owners: DataFrame) -> DataFrame:
    """Distinct owner keys, trailing blanks removed."""
    return clean_owners(owners).select(*OWNER_KEY).distinct()


def vehicle_charges(vehicles: DataFrame, owners: DataFrame) -> DataFrame:
    """Distinct (vehicle key, owner key) pairs a violation is charged to.

    Both owner parts must be known and the owner must be in ``owners``.
    """
    listed = (
        clean_vehicles(vehicles)
        .where(F.col("owner_state").isNotNull() & F.col("owner_license_id").isNotNull())
        .select(*VEHICLE_KEY, *OWNER_KEY)
        .distinct()
    )
    return listed.join(owner_keys(owners), OWNER_KEY, "left_semi")


def violations_with_owner(violations: DataFrame, vehicles: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per (violating pair, owner charged for it)."""
    return violations.join(vehicle_charges(vehicles, owners), VEHICLE_KEY, "inner").select(
        "vehicle_state", "vehicle_license_plate", "camera_id1", "photo_timestamp1",
        "camera_id2", "photo_timestamp2", "highway_num", "owner_state", "owner_license_id",
    )


def violations_per_vehicle(violations: DataFrame) -> DataFrame:
    return violations.groupBy(*VEHICLE_KEY).agg(F.count(F.lit(1)).alias("violations"))


def violations_per_owner(violations: DataFrame, vehicles: DataFrame, owners: DataFrame) -> DataFrame:
    """Violations charged to each owner, over all its vehicles and highways."""
    return charged_to_owners(violations_per_vehicle(violations), vehicles, owners)


def charged_to_owners(per_vehicle: DataFrame, vehicles: DataFrame, owners: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same from each vehicle's number of ``violations``, for each value of the columns ``by``."""
    return (
        per_vehicle.join(vehicle_charges(vehicles, owners), VEHICLE_KEY, "inner")
        .groupBy(*OWNER_KEY, *by)
        .agg(F.sum("violations").cast("bigint").alias("speeding_violations"))
    )


def owner_fines(per_owner: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The tiered fine for each charged owner's count."""
    n = F.col("speeding_violations")
    return per_owner.select(*OWNER_KEY, *by, n, tier_fine(n).cast("bigint").alias("fine"))


def owners_after_fines(owners: DataFrame, fines: DataFrame, sets: int | None = None) -> DataFrame:
    """The whole owners table with new counts and fines for charged owners.

    Everyone else keeps the stored count and fine, stale, null or negative
    ones included; nobody is reset. With ``sets``, ``fines`` holds that many
    assessments, told apart by ``set`` from 0 on, and the result a table for each. Owners are copied
    for them after the join, so they are shuffled once, however many there are.
    """
    new = F.struct(F.col("speeding_violations").cast("int").alias("n"), F.col("fine").cast("int").alias("fine")).alias("_new")
    known = trim_codes(owners, OWNER_KEY).repartition(*OWNER_KEY).distinct()
    if sets is None:
        assessed = known.join(fines.select(*OWNER_KEY, new), OWNER_KEY, "left")
    else:
        of_sets = fines.groupBy(*OWNER_KEY).agg(F.map_from_entries(F.collect_list(F.struct("set", new))).alias("_of_sets"))
        copied = known.join(of_sets, OWNER_KEY, "left").select("*", F.explode(F.sequence(F.lit(0), F.lit(sets - 1))).alias("set"))
        assessed = copied.withColumn("_new", F.try_element_at("_of_sets", F.col("set")))
    return assessed.select(
        *([] if sets is None else ["set"]), *OWNER_KEY, "name", "address", "start_date", "expiration_date",
        F.coalesce("_new.n", "speeding_violations").alias("speeding_violations"), F.coalesce("_new.fine", "fine").alias("fine"),
    )


def stale_fines(owners: DataFrame, per_owner: DataFrame) -> DataFrame:
    """Owners with no violation now whose stored count or fine is not zero."""
    stored = clean_owners(owners).select(*OWNER_KEY, "speeding_violations", "fine")
    nonzero = (F.coalesce(F.col("fine"), F.lit(0)) != 0) | (F.coalesce(F.col("speeding_violations"), F.lit(0)) != 0)
    return stored.join(per_owner.select(*OWNER_KEY), OWNER_KEY, "left_anti").where(nonzero)


def fines_descending(owners: DataFrame) -> DataFrame:
    """All owners ranked by stored fine, highest first, unknown fines first.

    The rank is a global order, computed with a range-partitioned sort rather
    than a single-partition window, so it scales with the owners table.
    """
    from roadcam.operators.ranking import global_rank

    base = clean_owners(owners).select(*OWNER_KEY, "fine")
    return global_rank(
        base,
        [F.col("fine").desc_nulls_first(), F.col("owner_state").asc(), F.col("owner_license_id").asc()],
        "rank",
    )


def fine_histogram(after: DataFrame) -> DataFrame:
    """Owners per non-null fine amount (zero and negative ones included)."""
    return (
        after.where(F.col("fine").isNotNull())
        .groupBy("fine")
        .agg(F.count(F.lit(1)).alias("owners"))
    )


def weekly_violations(violations: DataFrame, vehicles: DataFrame, owners: DataFrame) -> DataFrame:
    """Per owner and calendar week: violations, that week's fine, and the week before.

    A violation belongs to the week (Monday to Sunday) of its later photo.
    ``previous_violations`` counts the week directly before, 0 if it had none.
    """
    week = F.date_trunc("week", F.col("photo_timestamp2")).cast("date").alias("week_start")
    per_vehicle = violations.groupBy(*VEHICLE_KEY, week).agg(F.count(F.lit(1)).alias("_n"))
    weekly = (
        per_vehicle.join(vehicle_charges(vehicles, owners), VEHICLE_KEY, "inner")
        .groupBy(*OWNER_KEY, "week_start")
        .agg(F.sum("_n").cast("bigint").alias("violations"))
    )
    by_week = Window.partitionBy(*OWNER_KEY).orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    return weekly.select(
        *OWNER_KEY, "week_start", "violations",
        tier_fine(F.col("violations")).cast("bigint").alias("fine"),
        F.when(follows, F.lag("violations").over(by_week)).otherwise(F.lit(0)).cast("bigint").alias("previous_violations"),
    )


def fine_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Owners whose count or fine differs between two owners tables.

    A null against a value is a difference. An owner in only one table always
    appears, with nulls for the other.
    """
    def side(owners: DataFrame, name: str) -> DataFrame:
        return clean_owners(owners).select(
            *OWNER_KEY,
            F.col("speeding_violations").alias(f"violations_{name}"), F.col("fine").alias(f"fine_{name}"),
            F.lit(True).alias(f"_{name}"),
        ).distinct()

    same = (
        F.col("_before").eqNullSafe(F.col("_after"))
        & F.col("violations_before").eqNullSafe(F.col("violations_after"))
        & F.col("fine_before").eqNullSafe(F.col("fine_after"))
    )
    return side(before, "before").join(side(after, "after"), OWNER_KEY, "full_outer").where(~same).select(
        *OWNER_KEY, "violations_before", "violations_after", "fine_before", "fine_after"
    )
