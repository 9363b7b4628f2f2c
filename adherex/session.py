"""Spark session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting and partition coalescing, and no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(
    app: str = "adherex", cores: int | str = "*", shuffle_partitions: int = 8, **conf: str
) -> SparkSession:
    """A local-mode session for development, tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    settings = dict(SESSION_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.driver.memory"] = os.environ.get("ADHEREX_DRIVER_MEMORY", "16g")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, models and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``.  Only in local mode,
    where driver and executors share one machine, is a fresh folder created and
    registered when the setting is missing.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            configured = current.get()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="adherex-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), "adherex", *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the shared folder, so no run replaces the results of another."""
    return output_path(spark, *parts, uuid.uuid4().hex)
