"""Data-quality checks: keys, references, lengths, duplicates, orphans.

Parquet has no constraints, so the rules a relational schema would enforce
on write are checked here as jobs that return the offending values. Each
check is a grouped count or an anti join, so it scales with the tables.
String codes compare after trailing blanks are removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcam import schemas
from roadcam.sources.tables import Tables, clean_photos, key_text, trim_codes


def _trim_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    strings = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    return trim_codes(df, strings)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: Tables) -> DataFrame:
    """Key values that have a null part or occur in more than one row."""
    found = []
    for name, key in schemas.PRIMARY_KEYS.items():
        df = _trim_strings(getattr(tables, name).select(*key), key)
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
        grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        bad = grouped.where(any_null | (F.col("n") > 1))
        found.append(bad.select(
            F.lit(name).alias("table_name"),
            key_text(bad, key).alias("key"),
            F.col("n").cast("bigint").alias("n"),
            F.when(any_null, F.lit("null")).otherwise(F.lit("duplicate")).alias("reason"),
        ))
    return _union(found)


def check_foreign_keys(tables: Tables) -> DataFrame:
    """References with no null part that resolve to no parent row."""
    found = []
    for constraint, child, cols, parent, parent_cols in schemas.FOREIGN_KEYS:
        c = _trim_strings(getattr(tables, child).select(*cols), cols)
        c = c.where(reduce(lambda a, b: a & b, [F.col(x).isNotNull() for x in cols]))
        p = _trim_strings(getattr(tables, parent).select(*parent_cols), parent_cols)
        p = p.select(*[F.col(pc).alias(cc) for pc, cc in zip(parent_cols, cols)]).distinct()
        missing = c.join(p, cols, "left_anti").groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        found.append(missing.select(
            F.lit(constraint).alias("constraint_name"),
            F.lit(child).alias("table_name"),
            key_text(missing, cols).alias("key"),
            F.col("n").cast("bigint").alias("n"),
        ))
    return _union(found)


def check_column_types(tables: Tables) -> DataFrame:
    """Stored text values longer than their column's declared width; each table is read once."""
    found = []
    length = F.char_length(F.rtrim("value"))
    for table in dict.fromkeys(name for name, _, _ in schemas.LENGTH_LIMITS):
        texts = F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"), F.lit(limit).alias("limit"))
            for name, column, limit in schemas.LENGTH_LIMITS if name == table
        ])
        too_long = F.filter(texts, lambda t: F.char_length(F.rtrim(t["value"])) > t["limit"])
        found.append(
            getattr(tables, table).select(F.explode(too_long).alias("t")).groupBy("t.column_name", "t.value").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", F.col("n").cast("bigint").alias("n"), length.cast("int").alias("length"))
        )
    return _union(found)


def duplicate_photos(photos: DataFrame) -> DataFrame:
    """Camera instants carried by more than one photo row; 'repeat' when all
    rows read the same plate, 'conflict' when they disagree."""
    trimmed = trim_codes(photos, schemas.VEHICLE_KEY)
    grouped = trimmed.groupBy("camera_id", "photo_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*schemas.VEHICLE_KEY)).alias("reads"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "camera_id", "photo_timestamp",
        F.col("rows").cast("bigint"), F.col("reads").cast("bigint"),
        F.when(F.col("reads") == 1, F.lit("repeat")).otherwise(F.lit("conflict")).alias("kind"),
    )


def orphan_photos(photos: DataFrame, cameras: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Photos naming an unknown camera or an unregistered (fully read) vehicle."""
    cams = cameras.select("camera_id", F.lit(True).alias("_cam"))
    vkeys = trim_codes(vehicles.select(*schemas.VEHICLE_KEY), schemas.VEHICLE_KEY).distinct().withColumn("_veh", F.lit(True))
    known = F.col("vehicle_state").isNotNull() & F.col("vehicle_license_plate").isNotNull()
    flagged = (
        clean_photos(photos)
        .join(cams, "camera_id", "left")
        .join(vkeys, schemas.VEHICLE_KEY, "left")
        .select(
            "camera_id", "vehicle_state", "vehicle_license_plate", "photo_timestamp",
            F.col("_cam").isNull().alias("unknown_camera"),
            (known & F.col("_veh").isNull()).alias("unknown_vehicle"),
        )
    )
    return flagged.where(F.col("unknown_camera") | F.col("unknown_vehicle"))


def camera_placement_check(cameras: DataFrame, highways: DataFrame) -> DataFrame:
    """Cameras whose position cannot be used to measure speed."""
    hw = highways.select("highway_num", "length", F.lit(True).alias("_hw"))
    joined = cameras.join(hw, "highway_num", "left")
    problem = (
        F.when(F.col("highway_num").isNull(), F.lit("no_highway"))
        .when(F.col("_hw").isNull(), F.lit("unknown_highway"))
        .when(F.col("mile_marker").isNull(), F.lit("no_marker"))
        .when(F.col("length").isNotNull() & (F.col("mile_marker") > F.col("length")), F.lit("beyond_length"))
    )
    return joined.select("camera_id", "highway_num", "mile_marker", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def vehicle_owner_conflicts(vehicles: DataFrame) -> DataFrame:
    """Vehicle keys listed with more than one distinct owner key."""
    v = trim_codes(vehicles, schemas.VEHICLE_KEY + schemas.OWNER_KEY)
    grouped = v.groupBy(*schemas.VEHICLE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*schemas.OWNER_KEY)).alias("owners"),
    )
    return grouped.where(F.col("owners") > 1).select(
        *schemas.VEHICLE_KEY, F.col("rows").cast("bigint"), F.col("owners").cast("bigint")
    )


def plate_misread_candidates(photos: DataFrame, vehicles: DataFrame) -> DataFrame:
    """For unregistered plates seen by cameras, registered plates of the same
    state and length that differ in exactly one character.

    Each plate is expanded into one masked variant per character position;
    two plates of equal length differ in exactly one position when they
    share a masked variant and differ at the masked position. This is an
    equi-join on (state, position, variant), never a comparison of all plates.
    """
    registered = trim_codes(vehicles.select(*schemas.VEHICLE_KEY), schemas.VEHICLE_KEY).where(
        F.col("vehicle_state").isNotNull() & F.col("vehicle_license_plate").isNotNull()
    ).distinct()
    photo_rows = clean_photos(photos).where(
        F.col("vehicle_state").isNotNull() & F.col("vehicle_license_plate").isNotNull()
    )
    seen = (
        photo_rows.groupBy(*schemas.VEHICLE_KEY).agg(F.count(F.lit(1)).alias("photos"))
        .join(registered, schemas.VEHICLE_KEY, "left_anti")
    )

    def variants(df: DataFrame, plate: str) -> DataFrame:
        pos = F.explode(F.sequence(F.lit(1), F.char_length(F.col(plate))))
        with_pos = df.where(F.char_length(F.col(plate)) > 0).withColumn("_pos", pos)
        masked = F.concat(
            F.expr(f"substr({plate}, 1, _pos - 1)"),
            F.lit("\u0000"),
            F.expr(f"substr({plate}, _pos + 1)"),
        )
        return with_pos.withColumn("_masked", masked).withColumn("_ch", F.expr(f"substr({plate}, _pos, 1)"))

    s = variants(seen.withColumnRenamed("vehicle_license_plate", "seen_plate"), "seen_plate")
    r = variants(registered.withColumnRenamed("vehicle_license_plate", "candidate_plate"), "candidate_plate")
    r = r.select("vehicle_state", "candidate_plate", "_pos", "_masked", F.col("_ch").alias("_rch"))
    return (
        s.join(r, ["vehicle_state", "_pos", "_masked"], "inner")
        .where(F.col("_ch") != F.col("_rch"))
        .select("vehicle_state", "seen_plate", "candidate_plate", F.col("photos").cast("bigint"))
    )
