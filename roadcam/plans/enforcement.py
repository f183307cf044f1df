"""Speed enforcement jobs: pairs, violations, charges, fines and totals.

Each job takes a Spark session and the folder holding the stored tables and
returns a lazy DataFrame; jobs that must persist a result also write a new
table version (see `roadcam.sources.tables.write_version`). One assessment
of fines feeds every capped total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam import schemas
from roadcam.operators import analytics as A
from roadcam.operators import episodes as EP
from roadcam.operators import fines as FI
from roadcam.operators import owners as O
from roadcam.operators import pairs as P
from roadcam.operators import zones as Z
from roadcam.operators.sequences import by_vehicle
from roadcam.operators.violation_counts import violations_per_vehicle
from roadcam.session import configure
from roadcam.sources.tables import Tables, clean_owners, load_tables, table_home, write_version

DEMO_CAPS = [300, 240, 210, 165]


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables(configure(spark), data_dir)


# ------------------------------------------------ building blocks on Tables


def violations_of(t: Tables) -> DataFrame:
    return P.speeding_pairs(t.photos, t.cameras, t.highways)


def per_owner_of(t: Tables, counts: DataFrame | None = None) -> DataFrame:
    """Each owner's violations, counted without listing them, or from the ``counts`` of `violations_per_vehicle`."""
    if counts is None:
        counts = violations_per_vehicle(t.photos, t.cameras, t.highways)
    return O.charged_to_owners(counts, t.vehicles, t.owners)


def owners_after_of(t: Tables, counts: DataFrame | None = None) -> DataFrame:
    return O.owners_after_fines(t.owners, O.owner_fines(per_owner_of(t, counts)))


# ------------------------------------------------------------------- jobs


def photo_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return P.photo_sightings(t.photos, t.cameras)


def photo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs; also registered as the SQL view ``photo_pairs``."""
    t = _tables(spark, data_dir)
    pairs = P.photo_pairs(t.photos, t.cameras)
    pairs.createOrReplaceTempView("photo_pairs")
    return pairs


def speeding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return violations_of(_tables(spark, data_dir))


def violations_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return O.violations_with_owner(violations_of(t), t.vehicles, t.owners)


def violations_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_owner_of(_tables(spark, data_dir))


def owner_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.owner_fines(per_owner_of(_tables(spark, data_dir)))


def owners_after_fines(spark: SparkSession, data_dir: str, output_dir: str | None = None, counts: DataFrame | None = None) -> DataFrame:
    """The assessed owners table, written as a new version of ``owners``.

    ``counts`` are the stored photos' violations per vehicle, if they have been counted before.
    """
    t = _tables(spark, data_dir)
    path = write_version(owners_after_of(t, counts), output_dir or table_home(spark, data_dir, "owners"), note="owners after fines")
    return spark.read.schema(schemas.OWNERS).parquet(path)


def capped_fine_total(spark: SparkSession, data_dir: str, cap: int | None = 165) -> DataFrame:
    """Greedy total of the stored fines under ``cap``."""
    t = _tables(spark, data_dir)
    return FI.capped_total(clean_owners(t.owners), cap)


def fines_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.fines_descending(_tables(spark, data_dir).owners)


def fine_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.fine_histogram(owners_after_of(_tables(spark, data_dir))).select(
        F.col("fine").cast("int"), F.col("owners").cast("bigint")
    )


def determine_violations_and_fines(
    spark: SparkSession, data_dir: str, cap: int | None = 165, output_dir: str | None = None
) -> DataFrame:
    """Assess fines, store them as a new owners version, total them under ``cap``.

    A cap <= 0 changes nothing and returns -1. Otherwise the assessed owners
    are written first and the total is computed from what was written.
    """
    t = _tables(spark, data_dir)
    if cap is not None and cap <= 0:
        return FI.capped_total(t.owners.limit(0), cap)
    path = write_version(owners_after_of(t), output_dir or table_home(spark, data_dir, "owners"), note=f"fines assessed for cap {cap}")
    return FI.capped_total(spark.read.schema(schemas.OWNERS).parquet(path), cap)


def fine_totals_by_cap(spark: SparkSession, data_dir: str, caps: list[int | None] | None = None) -> DataFrame:
    """Greedy totals for several caps from one assessment."""
    t = _tables(spark, data_dir)
    return FI.capped_totals(owners_after_of(t), list(DEMO_CAPS if caps is None else caps))


def stale_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return O.stale_fines(t.owners, per_owner_of(t))


def top_speeding_owners(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return A.top_speeding_owners(per_owner_of(_tables(spark, data_dir)), k)


def owner_statement(spark: SparkSession, data_dir: str, as_of: str = "2026-05-01") -> DataFrame:
    t = _tables(spark, data_dir)
    per_owner = per_owner_of(t)
    after = O.owners_after_fines(t.owners, O.owner_fines(per_owner))
    return A.owner_statement(t.owners, t.vehicles, per_owner, after, as_of)


def uncharged_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.uncharged_violations(violations_of(t), t.vehicles, t.owners)


def expired_license_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    charged = O.violations_with_owner(violations_of(t), t.vehicles, t.owners)
    return A.expired_license_violations(charged, t.owners)


def vehicle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vehicle_violations(violations_of(_tables(spark, data_dir)))


def broken_camera_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.broken_camera_violations(violations_of(t), t.cameras)


def highway_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.highway_violation_summary(t.photos, t.cameras, t.highways, violations_of(t))


def violations_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.violations_by_hour(t.photos, t.cameras, violations_of(t))


def speed_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.speed_band_distribution(t.photos, t.cameras, t.highways)


def pair_counts_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.pair_counts_per_vehicle(t.photos, t.cameras)


def fastest_pairs_per_highway(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.fastest_pairs_per_highway(t.photos, t.cameras, k)


def cloned_plate_suspects(spark: SparkSession, data_dir: str, max_mph: int = 200) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.cloned_plate_suspects(t.photos, t.cameras, max_mph)


def segment_violation_hotspots(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return A.segment_violation_hotspots(violations_of(_tables(spark, data_dir)), k)


def sampled_violation_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    return A.sampled_violation_audit(violations_of(_tables(spark, data_dir)), fraction, seed)


def segment_travel_times(spark: SparkSession, data_dir: str, max_hours: float = 2) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.segment_travel_times(t.photos, t.cameras, max_hours)


def vehicle_trips(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    t = _tables(spark, data_dir)
    return A.vehicle_trips(t.photos, t.cameras, gap_minutes)


def zone_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations and fine per owner where stretches of road have their own limits."""
    t = _tables(spark, data_dir)
    violations = Z.zone_violations(t.photos, t.cameras, t.highways, t.speed_zones)
    return O.owner_fines(O.violations_per_owner(violations, t.vehicles, t.owners))


def repeat_offender_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations and fine per owner and week, next to the week before."""
    t = _tables(spark, data_dir)
    return O.weekly_violations(violations_of(t), t.vehicles, t.owners)


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping violations merged, to tell one fast drive past many cameras from repeated speeding."""
    t = _tables(spark, data_dir)

    def episodes(photos: DataFrame, sliced: bool) -> DataFrame:
        return EP.speeding_episodes(P.speeding_pairs(photos, t.cameras, t.highways), sliced)

    return by_vehicle(t.photos, lambda p: episodes(p, False), lambda p: episodes(p, True))


def fine_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each owner gets back for violations that rest on photos of cameras broken or planned to be off."""
    t = _tables(spark, data_dir)
    return EP.fine_refunds(t.photos, t.cameras, t.highways, t.vehicles, t.owners, t.camera_downtime)


def fines_within_cap(spark: SparkSession, data_dir: str, cap: int | None = 100_000) -> DataFrame:
    """The owners to bill so that their fines add up to the capped total."""
    return FI.fines_within_cap(owners_after_fines(spark, data_dir), cap)
