"""Erasing accounts from all tracking tables and the stored journey."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import normalised_email
from clickpath.operators.journey import JOURNEY_COLUMNS
from clickpath.operators.joins import left_join_spreading_nulls
from clickpath.plans import pipeline as pl
from clickpath.plans.core import output_path
from clickpath.sources.schemas import RAW_TABLES
from clickpath.sources.stored import materialize
from clickpath.sources.tables import TableLocations, read_whole

EMAIL = "context_traits_email"
#: The account of a row is the first of these columns that isn't NULL.
ACCOUNT_COLUMNS = {
    "identity_export": ["id"],
    "link_creations": ["user_id", "context_traits_user_id", "context_traits_id"],
}


def _marked(rows: DataFrame, key: Column, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with column ``mark``: true where ``key`` is in the one column of ``keys``, else NULL."""
    keys = keys.toDF("_key").withColumn(mark, F.lit(True))
    return left_join_spreading_nulls(rows.withColumn("_key", key), keys, "_key").drop("_key")


def without_accounts(rows: DataFrame, accounts: list[str], requested: DataFrame, devices: DataFrame, emails: DataFrame) -> DataFrame:
    """``rows`` that belong to no requested account.

    A row without an account belongs to one when its device or its email
    does.  A row of another account stays, also on a shared device.
    """
    account = F.coalesce(*accounts)
    loose = account.isNull()
    marked = _marked(rows, account, requested, "_by_account")
    marked = _marked(marked, F.when(loose, F.col("anonymous_id")), devices, "_by_device")
    marks = ["_by_account", "_by_device"]
    if EMAIL in rows.columns:
        marked = _marked(marked, F.when(loose, normalised_email(EMAIL)), emails, "_by_email")
        marks.append("_by_email")
    return marked.filter(F.coalesce(*marks, F.lit(False)) == F.lit(False)).select(*rows.columns)


def erase_accounts(spark: SparkSession, folder: str | TableLocations, accounts: DataFrame, output: str | None = None) -> DataFrame:
    """Write copies of the six tables without the ``accounts`` (one column of ids), and the journey rebuilt from them.

    The copies and ``user_journey.parquet`` go to ``output``, which must not
    exist yet; by default to a new folder under the output root.  Everything
    is decided by the tables as they were before, so no row escapes because
    another was erased first.  Erasing the same ids from the copies again
    erases nothing.

    Returns a row per table with the number of rows before, erased and kept.
    """
    tables = pl.tables_in(spark, folder)
    output = output or os.path.join(output_path(spark, None, "erased", folder), uuid.uuid4().hex)
    requested = materialize(accounts.toDF("account").filter("account IS NOT NULL").distinct(), "erased_accounts")
    exported = read_whole(spark, tables.path("identity_export"))
    exported = exported.join(requested, exported["id"] == requested["account"], "left_semi")
    devices = materialize(exported.select("anonymous_id").filter("anonymous_id IS NOT NULL").distinct(), "erased_devices")
    emails = materialize(exported.select(normalised_email("email").alias("email")).filter("email != ''").distinct(), "erased_emails")
    copies, counts = TableLocations.in_folder(output), []
    for name in RAW_TABLES:
        rows = read_whole(spark, tables.path(name))
        kept = without_accounts(rows, ACCOUNT_COLUMNS.get(name, ["user_id"]), requested, devices, emails)
        kept.write.option("compression", "zstd").parquet(copies.path(name))
        counts.append((name, rows.count(), spark.read.schema(rows.schema).parquet(copies.path(name)).count()))
    journey = pl.user_journey(spark, copies).select(*JOURNEY_COLUMNS).orderBy("session_id", "event_sequence")
    journey.write.option("compression", "zstd").parquet(os.path.join(output, "user_journey.parquet"))
    report = [(name, before, before - after, after) for name, before, after in counts]
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_kept long")
