"""Jobs for the core stages: event log, repaired sessions, attribution and identity.

Every job takes the Spark session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs whose output
is a table other jobs build on also write it, under ``output`` (default:
``<warehouse>/clickpath``), and return the written table.

Each ``*_SQL`` constant states the job's result in plain SQL over the raw
tables, written as brute-force joins; tests run it in DuckDB against the
job's output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import journey as jn
from clickpath.operators.attribution import ACCESS_PURCHASES_CTE
from clickpath.operators.events import EVENT_LOG_CTE, VIEW_EVENTS_CTE
from clickpath.operators.repair import SESSION_REPAIR_CTE
from clickpath.operators.sessions import SESSIONS_CTE
from clickpath.plans import pipeline as pl
from clickpath.session import output_root
from clickpath.sources.stored import write_and_read
from clickpath.sources.tables import TableLocations

ACCESS_PREFIX = "/access/"


def output_path(spark: SparkSession, output: str | None, name: str, folder: str | TableLocations) -> str:
    """Location of a written table; by default one folder per input folder under the output root."""
    if output:
        return os.path.join(output, name)
    return os.path.join(output_root(spark), input_tag(folder), name)


def input_tag(folder: str | TableLocations) -> str:
    """Short stable tag naming the input tables, so outputs of different inputs never mix.

    Only a local path is made absolute; a location with a scheme, such as
    ``s3a://``, means the same from every working folder.
    """
    if isinstance(folder, TableLocations):
        base, place = "tables", repr(folder)
    else:
        base = os.path.basename(os.path.normpath(folder)) or "input"
        place = folder.rstrip("/") if ":" in folder else os.path.abspath(folder)
    return f"{base}-{hashlib.sha1(place.encode()).hexdigest()[:10]}"


def build_event_log(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge page views, screens and presses into one tagged log and write it."""
    tables = pl.tables_in(spark, folder)
    return write_and_read(pl.event_log(spark, tables), output_path(spark, output, "event_log", folder))


def view_events(spark: SparkSession, folder: str) -> DataFrame:
    """Page and screen rows of the log with the resource segment of each path."""
    return pl.view_events(spark, pl.tables_in(spark, folder))


def session_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Views with their session id filled from the nearest same-device event within 120 s."""
    return pl.repaired_views(spark, pl.tables_in(spark, folder))


def build_sessions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One row per resolved session, written as the session table."""
    tables = pl.tables_in(spark, folder)
    return write_and_read(pl.sessions(spark, tables), output_path(spark, output, "sessions", folder))


def access_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions built only from views whose raw path starts with ``/access/``."""
    return pl.sessions(spark, pl.tables_in(spark, folder), name_prefix=ACCESS_PREFIX)


def access_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase events of access resources."""
    return pl.access_purchases(spark, pl.tables_in(spark, folder))


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with the access purchases attributed to them."""
    return pl.purchase_attribution(spark, pl.tables_in(spark, folder))


def link_creators(spark: SparkSession, folder: str) -> DataFrame:
    """Creator account and email of every referral-link creation."""
    return pl.link_creators(spark, pl.tables_in(spark, folder))


def session_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw events of identified sessions joined to their session and purchase matches."""
    return pl.session_events(spark, pl.tables_in(spark, folder))


def classified_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every session event with category, funnel step label and stage number."""
    return jn.classified_events(pl.session_events(spark, pl.tables_in(spark, folder)))


def resolved_session_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Each identified session's account: export account of the device, else the purchaser."""
    tables = pl.tables_in(spark, folder)
    return jn.resolved_session_identity(
        pl.session_events(spark, tables), pl.read_raw(spark, tables, "identity_export")
    )


def referral_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Session events that arrived by a referral link, with the link's creator."""
    tables = pl.tables_in(spark, folder)
    return jn.referral_attribution(pl.session_events(spark, tables), pl.link_creators(spark, tables))


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_SESSIONS_CHAIN = (EVENT_LOG_CTE, VIEW_EVENTS_CTE, SESSION_REPAIR_CTE, SESSIONS_CTE)

SESSION_REPAIR_SQL = with_ctes(EVENT_LOG_CTE, VIEW_EVENTS_CTE, SESSION_REPAIR_CTE) + "SELECT * FROM session_repair"
SESSIONS_SQL = with_ctes(*_SESSIONS_CHAIN) + "SELECT * FROM sessions"
ACCESS_SESSIONS_SQL = SESSIONS_SQL.replace(
    "FROM event_log WHERE source IN ('page', 'screen')",
    "FROM event_log WHERE source IN ('page', 'screen') AND starts_with(event_name, '/access/')",
)
ACCESS_PURCHASES_SQL = with_ctes(ACCESS_PURCHASES_CTE) + "SELECT * FROM access_purchases"
