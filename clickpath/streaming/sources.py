"""Streaming readers for the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.operators import events as ev
from clickpath.sources import schemas
from clickpath.sources.stored import is_folder
from clickpath.sources.tables import TableLocations, is_table_name


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table with a declared schema.

    ``path`` is a catalog table's name, a folder of Parquet files, or one Parquet file; a file is
    streamed from its folder with a file-name filter, since the file
    source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_table_name(path):
        return spark.readStream.table(path).select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    if path.endswith(".parquet") and not is_folder(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def stream_raw(spark: SparkSession, tables: TableLocations, name: str) -> DataFrame:
    return stream_table(spark, tables.path(name), schemas.RAW_TABLES[name])


def stream_deliveries(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """The three event tables as one stream of deliveries tagged with ``table_name``."""
    return ev.deliveries(
        stream_raw(spark, tables, "page_views"), stream_raw(spark, tables, "screen_views"), stream_raw(spark, tables, "presses")
    )
