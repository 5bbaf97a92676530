"""Locating and reading the raw tracking tables with declared schemas."""

from __future__ import annotations

import dataclasses
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpath.sources import schemas


class MissingColumnError(ValueError):
    """A source table lacks a column its declared schema requires."""


@dataclass(frozen=True)
class TableLocations:
    """Where each raw table lives: a path Spark's Parquet reader accepts, or a catalog table's name."""

    page_views: str
    screen_views: str
    presses: str
    ticket_purchases: str
    identity_export: str
    link_creations: str
    received_until: str | None = None

    def as_of(self, received_until: str | None) -> "TableLocations":
        """The same tables limited to rows the collector had received by ``received_until`` (UTC).

        Tables without a ``received_at`` column (the account export and link
        creations) are not limited.
        """
        return dataclasses.replace(self, received_until=received_until)

    @classmethod
    def in_folder(cls, folder: str, received_until: str | None = None) -> "TableLocations":
        """Tables stored as ``<folder>/<name>.parquet``."""
        paths = {name: os.path.join(folder, f"{name}.parquet") for name in schemas.RAW_TABLES}
        return cls(**paths, received_until=received_until)

    @classmethod
    def in_schema(cls, schema: str, received_until: str | None = None) -> "TableLocations":
        """Catalog tables ``<schema>.<name>``; ``schema`` may start with a catalog's name."""
        return cls(**{name: f"{schema}.{name}" for name in schemas.RAW_TABLES}, received_until=received_until)

    def path(self, name: str) -> str:
        return getattr(self, name)


def is_table_name(location: str) -> bool:
    """True for a catalog table's name such as ``catalog.schema.table``, false for a path."""
    return "/" not in location and ":" not in location and not location.endswith(".parquet")


_FILE_SCHEMAS: dict[tuple, StructType] = {}


def _file_schema(spark: SparkSession, path: str) -> StructType:
    """The Parquet schema stored at ``path``, inferred once per session and table version.

    A job reads the same raw table several times (the event log feeds the
    sessions and the journey); inferring the schema each time runs a
    footer-reading job again.  The memo is keyed by the path's modification
    time and length, so a table rewritten in place is inferred anew; a glob
    is inferred on every read.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.read.parquet(path).schema
    status = fs.getFileStatus(hpath)
    key = (spark.sparkContext.applicationId, path, int(status.getModificationTime()), int(status.getLen()))
    if key not in _FILE_SCHEMAS:
        _FILE_SCHEMAS[key] = spark.read.parquet(path).schema
    return _FILE_SCHEMAS[key]


def read_whole(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table or a catalog table with all its columns."""
    return spark.table(path) if is_table_name(path) else spark.read.schema(_file_schema(spark, path)).parquet(path)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table or a catalog table and project it onto ``schema``.

    The table's own schema is checked first: every declared column must be
    present, otherwise :class:`MissingColumnError` is raised.  Columns are
    then cast to the declared types, so later joins and unions line up.
    Only the declared columns are selected, which lets Spark prune the rest
    of the file at the scan.
    """
    raw = read_whole(spark, path)
    present = {f.name.lower() for f in raw.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{path} lacks required column(s): {', '.join(missing)}")
    return raw.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, tables: TableLocations, name: str) -> DataFrame:
    """Read one of the six raw tables by its name (as of ``tables.received_until`` when set)."""
    schema = schemas.RAW_TABLES[name]
    df = read_table(spark, tables.path(name), schema)
    if tables.received_until is not None and "received_at" in schema.fieldNames():
        df = df.filter(F.col("received_at") <= F.lit(tables.received_until).cast("timestamp"))
    return df
