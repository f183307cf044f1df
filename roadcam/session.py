"""Spark session settings and the shared checkpoint folder.

The jobs in this package are plain DataFrame plans. They rely on a few
session settings: adaptive query execution (so skewed join partitions are
split at run time and small shuffles are coalesced), UTC as the session time
zone (so nothing depends on where the cluster runs), and a shared checkpoint
folder for lineage cuts, table versions and streaming state.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here expects. On a cluster they come from the
# submitting user; `configure` only fills in what is missing.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings the session does not already set."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(app_name: str = "roadcam", partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{partitions}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every durable intermediate (table versions, streaming checkpoints,
    lineage cuts) lives below it, so executors on any node see the same data.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # A local session runs every task on this machine, so a folder of
        # its own is shared by all of them. A cluster must name one.
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="roadcam-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one run."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])
