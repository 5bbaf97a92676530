"""Writing result tables so that readers never see a partial write.

Spark's file committer writes a ``_SUCCESS`` marker only after every task
has committed.  A table folder without the marker is treated as incomplete:
a run stopped mid-write leaves nothing a later run would take as finished.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.session import checkpoint_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write committed."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder on whatever file system it names."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` if it is missing, so that a table can be read before its first row is written."""
    fs, hpath, _ = _fs_and_path(spark, path)
    fs.mkdirs(hpath)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return the table read back.

    Reading back gives later stages a materialised input with short lineage,
    which survives executor loss without recomputing the upstream plan.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint folder and return it read back.

    A Parquet table is compressed and columnar, and reading it gives later
    stages column pruning and measured sizes for adaptive execution.  Each
    call takes a fresh folder, so concurrent jobs never share one; like
    other checkpoints, old folders are left to the cluster's own clean-up.
    """
    spark = df.sparkSession
    folder = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def merged(stored: DataFrame, updates: DataFrame, keys: list[str], replace: DataFrame | None = None) -> DataFrame:
    """``stored`` with the rows of every key in ``replace`` exchanged for ``updates``.

    A key in ``replace`` without updates is deleted, and a key may have
    several rows.  ``replace`` must hold every key of ``updates``; by default
    it is just those keys.  Keys are never NULL.  Write the result to another
    place than ``stored`` was read from.
    """
    gone = (updates if replace is None else replace).select(*keys)
    return stored.join(gone, keys, "left_anti").select(*stored.columns).unionByName(updates)


def write_batch(rows: DataFrame, path: str, number: int) -> None:
    """Store ``rows`` as partition ``batch=<number>`` of the table at ``path``; a batch that runs again replaces itself."""
    writer = rows.withColumn("batch", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.option("compression", "zstd").partitionBy("batch").parquet(path)
