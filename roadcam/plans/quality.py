"""Data-quality and loading jobs for the road and registry tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcam import schemas
from roadcam.operators import quality as Q
from roadcam.session import configure, scratch_path
from roadcam.sources import extracts as X
from roadcam.sources.tables import Tables, load_tables, trim_codes


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return load_tables(configure(spark), data_dir)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_primary_keys(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_foreign_keys(_tables(spark, data_dir))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_column_types(_tables(spark, data_dir))


def duplicate_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_photos(_tables(spark, data_dir).photos)


def orphan_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return Q.orphan_photos(t.photos, t.cameras, t.vehicles)


def camera_placement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return Q.camera_placement_check(t.cameras, t.highways)


def vehicle_owner_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.vehicle_owner_conflicts(_tables(spark, data_dir).vehicles)


def plate_misread_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return Q.plate_misread_candidates(t.photos, t.vehicles)


# ------------------------------------------------------------------ loading


def marked_rows(df: DataFrame, name: str) -> DataFrame:
    """Distinct rows with trimmed codes, and whether each is ``quarantined``.

    A row is loaded when its key has no null part and no other
    distinct row shares the key; otherwise every row with that key is quarantined.
    """
    key = schemas.PRIMARY_KEYS[name]
    rows = trim_codes(df, schemas.CODE_COLUMNS.get(name, [])).distinct()
    null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    # Rows without a key are spread, as they need not meet.
    same_key = Window.partitionBy(*key, F.when(null, F.xxhash64("*")))
    return rows.withColumn("quarantined", null | (F.count(F.lit(1)).over(same_key) > 1))


def load_registry_tables(
    spark: SparkSession, data_dir: str, database: str = "roadcam", location: str | None = None
) -> DataFrame:
    """Load the seven tables into catalog tables of ``database``.

    Every table is read with its declared schema, cleaned and written once, loaded and quarantined rows in
    folders of their own; its rows are counted on the way. The catalog table is the
    folder of loaded rows, and a rerun points it to a new one.
    Quarantined rows of all tables go to ``<database>.quarantine`` with their
    table name (each row as JSON, since the tables differ in shape). Returns
    the per-table counts.
    """
    t = _tables(spark, data_dir)
    root = location or scratch_path(spark, "warehouse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    run = f"{root}/load-{uuid.uuid4().hex}"
    counts, bad = [], []
    for name in schemas.REGISTRY_TABLES:
        read, written = Observation(), Observation()
        raw = getattr(t, name).observe(read, F.count(F.lit(1)).alias("rows"))
        marked = marked_rows(raw, name).observe(written, F.count_if(~F.col("quarantined")).alias("loaded"), F.count_if("quarantined").alias("quarantined"))
        marked.write.partitionBy("quarantined").parquet(f"{run}/{name}")
        counts.append((name, read.get["rows"], written.get["loaded"], written.get["quarantined"]))
        schema = schemas.SCHEMAS[name]
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.catalog.createTable(f"{database}.{name}", f"{run}/{name}/quarantined=false", "parquet", schema)
        rows = spark.read.schema(T.StructType([*schema, T.StructField("quarantined", T.BooleanType())])).parquet(f"{run}/{name}")
        bad.append(rows.where("quarantined").select(F.lit(name).alias("table_name"), F.to_json(F.struct(*schema.names), {"ignoreNullFields": "false"}).alias("row")))
    reduce(DataFrame.unionByName, bad).write.mode("overwrite").format("parquet").saveAsTable(f"{database}.quarantine")
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")


def load_delimited(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load text extracts into typed tables, and return the loaded rows as lines.

    Writes one typed table per extract, with each row's ``line_no``, and the
    lines that do not load to ``rejects``, each with its reason.
    """
    base = output_dir or scratch_path(spark, "extracts")
    checked = X.with_reasons(_tables(spark, data_dir).registry_lines)
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{base}/rejects")
    loaded = []
    for name in X.EXTRACT_TABLES:
        X.typed_rows(checked, name).write.parquet(f"{base}/{name}")
        loaded.append(X.as_lines(spark.read.parquet(f"{base}/{name}"), name))
    return reduce(DataFrame.unionByName, loaded)
