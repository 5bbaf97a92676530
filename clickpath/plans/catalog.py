"""The journey as a catalog table: inputs by name, the result under a three-part name.

A name in Spark's own catalog is switched to each new version by one change
of its location, after the version has been written whole.  Readers see the
old rows or the new ones, and a run that fails leaves the table as it was.
Folders of replaced versions stay until you remove them.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators.journey import JOURNEY_COLUMNS
from clickpath.plans import pipeline as pl
from clickpath.plans.core import input_tag
from clickpath.session import output_root
from clickpath.sources.schemas import RAW_TABLES
from clickpath.sources.tables import TableLocations, is_table_name, read_raw

SPARK_CATALOG = "spark_catalog"
DEFAULT_SCHEMA, DEFAULT_TABLE = "analytics", "user_journeys"


def quoted(*parts: str) -> str:
    """A table name whose parts may hold any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def replace_table(rows: DataFrame, catalog: str, schema: str, table: str) -> None:
    """Make ``rows`` the content of the catalog table, at once and only when they are complete.

    Catalogs other than Spark's own replace tables in a transaction of theirs.
    A table of other columns that held the name before is kept under a new
    name, ``<table>_replaced_<random>``.
    """
    spark, name, version = rows.sparkSession, quoted(catalog, schema, table), uuid.uuid4().hex
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(catalog, schema)}")
    if catalog != SPARK_CATALOG:
        rows.writeTo(name).createOrReplace()
        return
    folder = os.path.join(output_root(spark), "versions", schema, table, version)
    rows.write.option("compression", "zstd").parquet(folder)
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in rows.schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"ALTER TABLE {name} RENAME TO {quoted(schema, f'{table}_replaced_{version}')}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=rows.schema)


def store_journey(
    spark: SparkSession, inputs: TableLocations, catalog: str = SPARK_CATALOG, schema: str = DEFAULT_SCHEMA, table: str = DEFAULT_TABLE
) -> DataFrame:
    """Build the journey from six catalog tables, store it as ``catalog.schema.table`` and return that table.

    An input that doesn't exist, or lacks a column, is an error that names
    it, raised before anything is computed or stored.
    """
    pl.use_job_settings(spark)
    for name in RAW_TABLES:
        if not is_table_name(inputs.path(name)):
            raise ValueError(f"{name} is given by path, not by a catalog name: {inputs.path(name)}")
        read_raw(spark, inputs, name)
    journey = pl.user_journey(spark, inputs).select(*JOURNEY_COLUMNS).orderBy("session_id", "event_sequence")
    replace_table(journey, catalog, schema, table)
    return spark.table(quoted(catalog, schema, table))


def enter_tables(spark: SparkSession, folder: str, schema: str) -> TableLocations:
    """Enter the six tables of a folder in the catalog under ``schema``, where they aren't yet; files stay where they are."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    for name in RAW_TABLES:
        if not spark.catalog.tableExists(quoted(schema, name)):
            spark.catalog.createTable(quoted(schema, name), path=os.path.join(folder, f"{name}.parquet"), source="parquet")
    return TableLocations.in_schema(schema)


def journey_catalog_table(spark: SparkSession, folder: str | TableLocations) -> DataFrame:
    """Store the journey of ``folder`` as ``spark_catalog.analytics.user_journeys``, reading the inputs by catalog name."""
    inputs = folder if isinstance(folder, TableLocations) else enter_tables(spark, folder, re.sub(r"\W", "_", f"tracking_{input_tag(folder)}"))
    return store_journey(spark, inputs)
