"""Reading the stored tables and writing new table versions.

Tables are Parquet datasets, one folder or file per table, read with the
declared schemas so that a drifting file fails loudly instead of silently
changing types. The readers stay lazy: Catalyst prunes columns and pushes
filters into the scans of whatever query uses them.

Parquet files cannot be updated in place, so every job that "changes" a
table (opening exits, storing fines, merging the photo feed) writes a new
version folder and then appends one row to the table's version log. The log
row is the commit: readers only ever see versions that the log lists, so a
job that dies half way leaves no partial version visible.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcam import schemas
from roadcam.session import checkpoint_root


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


@dataclass
class Tables:
    """Lazy handles on the stored tables of one data folder.

    Any table can be replaced by another DataFrame of the same schema (a
    newer version, a test fixture) by passing it to the constructor.
    """

    spark: SparkSession
    data_dir: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SCHEMAS:
            if name in self.overrides:
                return self.overrides[name]
            if self.data_dir is None:
                raise KeyError(f"no {name} table given")
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def replace(self, **tables: DataFrame) -> "Tables":
        return Tables(self.spark, self.data_dir, {**self.overrides, **tables})


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    return Tables(spark, None, dict(frames))


# ---------------------------------------------------------------- cleaning


def trim_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop trailing blanks from fixed-width code columns."""
    return df.withColumns({c: F.rtrim(F.col(c)) for c in columns})


def clean_photos(photos: DataFrame) -> DataFrame:
    """Distinct photos after trailing blanks are removed from state and plate.

    Exact repeats (the same upload delivered twice) count once everywhere.
    """
    return trim_codes(photos, schemas.CODE_COLUMNS["photos"]).distinct()


def clean_owners(owners: DataFrame) -> DataFrame:
    """Distinct owners rows, key codes without trailing blanks."""
    return trim_codes(owners, schemas.OWNER_KEY).distinct()


def clean_vehicles(vehicles: DataFrame) -> DataFrame:
    """Vehicles with every code column trimmed (rows are kept as they are)."""
    return trim_codes(vehicles, schemas.CODE_COLUMNS["vehicles"])


# ------------------------------------------------------- key rendering


def key_part(df: DataFrame, name: str) -> Column:
    """One key column as text: integers in decimal, timestamps as
    YYYY-MM-DD HH:MM:SS.ffffff, null as \\N."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("\\N"))


def key_text(df: DataFrame, columns: list[str]) -> Column:
    """Key values rendered as text and joined by '|', in the given order."""
    return F.concat_ws("|", *[key_part(df, c) for c in columns])


# ------------------------------------------------------- table versions

VERSION_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
    T.StructField("batches", T.ArrayType(T.LongType())),
    T.StructField("epoch", T.LongType()),
])


def _log_path(base: str) -> str:
    return f"{base.rstrip('/')}/_versions"


def version_log(spark: SparkSession, base: str) -> DataFrame:
    """The committed versions of a versioned table (empty when none)."""
    try:
        return spark.read.schema(VERSION_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(_log_path(base))
    except Exception as err:  # a table with no committed version has no log yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], VERSION_LOG_SCHEMA)
        raise


def latest_version(spark: SparkSession, base: str) -> dict | None:
    """The newest committed version as a dict, or None.

    The log has one small row per commit, so reading its last row is cheap.
    """
    rows = version_log(spark, base).orderBy(F.desc("version")).limit(1).collect()
    return rows[0].asDict() if rows else None


def table_home(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of all versions that jobs over ``data_dir`` write of a table, below ``spark.checkpoint.dir``."""
    data_dir = data_dir.rstrip("/")
    source = f"{data_dir.rsplit('/', 1)[-1]}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"
    return f"{checkpoint_root(spark)}/tables/{source}/{name}"


def _take_number(spark: SparkSession, base: str) -> int:
    """The next free version number, which no other writer can get.

    A number is taken by creating a file of that name, which succeeds for one writer
    only. The number of a writer that fails before its commit stays unused.
    """
    last = latest_version(spark, base)
    number = 0 if last is None else last["version"] + 1
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/_numbers")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    while not _create(files, jvm, jvm.org.apache.hadoop.fs.Path(folder, str(number))):
        number += 1
    return number


def _create(files: JavaObject, jvm: JVMView, path: JavaObject) -> bool:
    """Create an empty file; false if it exists."""
    if path.toUri().getScheme() in (None, "file") and files.getScheme() == "file":
        # Hadoop's local file system looks first and creates then; Java does both at once.
        return jvm.java.io.File(path.toUri().getPath()).createNewFile()
    try:
        files.create(path, False).close()
        return True
    except Py4JJavaError:
        if files.exists(path):
            return False
        raise


def commit_versions(spark: SparkSession, base: str, versions: list[tuple[str, str]], batches: list[int] | None = None, epoch: int | None = None) -> None:
    """Make what lies at each path the next version, with a note; all become visible together."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(_take_number(spark, base), path, now, note, batches, epoch) for path, note in versions]
    # Each commit has a folder of its own: writers of one folder would clear each other's unfinished files.
    spark.createDataFrame(rows, VERSION_LOG_SCHEMA).coalesce(1).write.parquet(f"{_log_path(base)}/{rows[0][0]}")


def write_version(
    df: DataFrame, base: str, note: str = "", batches: list[int] | None = None, epoch: int | None = None
) -> str:
    """Write ``df`` as the next version of the table at ``base`` and commit it.

    The data goes to a fresh folder first; the version becomes visible only
    when its row is appended to the log, so readers never see a partial one.
    Writers at the same time get a version each. Returns the folder of the new version.
    """
    path = f"{base.rstrip('/')}/data-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    commit_versions(df.sparkSession, base, [(path, note)], batches, epoch)
    return path


def write_versions(df: DataFrame, base: str, notes: dict[int, str]) -> None:
    """Write several whole versions at once and commit them together.

    ``df`` holds the rows of all versions, told apart by ``version``; ``notes``
    names every version, also one without rows. ``base`` must be a new table.
    """
    spark = df.sparkSession
    if latest_version(spark, base) is not None:
        raise ValueError(f"{base} already has versions")
    root = f"{base.rstrip('/')}/set-{uuid.uuid4().hex[:8]}"
    df.repartition("version").write.mode("errorifexists").partitionBy("version").parquet(root)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(v, f"{root}/version={v}", now, note, None, None) for v, note in notes.items()]
    spark.createDataFrame(rows, VERSION_LOG_SCHEMA).coalesce(1).write.parquet(f"{_log_path(base)}/all")


def read_version(spark: SparkSession, base: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """Read a committed version (the latest by default)."""
    if version is None:
        last = latest_version(spark, base)
        if last is None:
            raise FileNotFoundError(f"no committed version under {base}")
        path = last["path"]
    else:
        rows = version_log(spark, base).where(F.col("version") == version).collect()
        if not rows:
            raise FileNotFoundError(f"version {version} not committed under {base}")
        path = rows[0]["path"]
    return spark.read.schema(schema).parquet(path)


def write_version_parts(
    spark: SparkSession, base: str, parts: dict[str, DataFrame], note: str = "", epoch: int | None = None
) -> str:
    """Write several datasets as one version (e.g. a table and the record of
    the input batches it reflects); all become visible together at commit."""
    path = f"{base.rstrip('/')}/data-{uuid.uuid4().hex}"
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    commit_versions(spark, base, [(path, note)], epoch=epoch)
    return path


def read_part(spark: SparkSession, version_path: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{version_path}/{name}")


def committed_epoch(spark: SparkSession, base: str, epoch: int) -> bool:
    """Whether a streaming micro-batch already committed a version here.

    A micro-batch replayed after a failure finds its own commit and skips,
    which makes the table update exactly-once.
    """
    return version_log(spark, base).where(F.col("epoch") == epoch).limit(1).count() > 0
