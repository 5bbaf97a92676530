"""Spark session settings the jobs rely on.

All times are UTC: dates, hours and formatted times are derived in the
session time zone, so jobs pin it to UTC.  Adaptive execution is kept on so
Spark can coalesce small shuffle partitions, split skewed join partitions
and switch a join to broadcast only after it has measured the build side.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job expects; a cluster's own settings for anything else stand.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_SETTINGS` to an existing session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "clickpath", cores: str = "*", scratch: str | None = None) -> SparkSession:
    """A local session for development and tests.

    ``scratch`` names a folder for checkpoints and written tables; on a
    cluster the shared ``spark.checkpoint.dir`` and warehouse of the cluster
    configuration are used instead.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if scratch:
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut their lineage there.  A local session that names none gets a
    folder in its warehouse; on a cluster, where the folder must be shared,
    a missing setting is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Default root for tables the jobs write: ``<warehouse>/clickpath``."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "clickpath")
