"""The shared stages of every job, built lazily from the raw table locations.

Each function returns a lazy DataFrame; Catalyst sees the whole plan of a
job at once, prunes columns down to the Parquet scans and pushes filters as
far as they go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import attribution as attr
from clickpath.operators import events as ev
from clickpath.operators import identity as ident
from clickpath.operators import journey as jn
from clickpath.operators.repair import repair_sessions
from clickpath.operators.sessions import build_sessions
from clickpath.session import use_job_settings
from clickpath.sources.stored import materialize
from clickpath.sources.tables import TableLocations, read_raw


def tables_in(spark: SparkSession, folder) -> TableLocations:
    """Table locations from a folder of ``<table>.parquet`` files, or given locations as they are."""
    use_job_settings(spark)
    if isinstance(folder, TableLocations):
        return folder
    return TableLocations.in_folder(folder)


def event_log(spark: SparkSession, tables: TableLocations) -> DataFrame:
    return ev.read_event_log(spark, tables)


def view_events(spark: SparkSession, tables: TableLocations, name_prefix: str | None = None) -> DataFrame:
    return ev.view_events(event_log(spark, tables), name_prefix)


def repaired_views(spark: SparkSession, tables: TableLocations, name_prefix: str | None = None) -> DataFrame:
    log = event_log(spark, tables)
    return repair_sessions(log, ev.view_events(log, name_prefix))


def sessions(spark: SparkSession, tables: TableLocations, name_prefix: str | None = None) -> DataFrame:
    return build_sessions(repaired_views(spark, tables, name_prefix))


def materialized_sessions(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """The sessions, written once as a table in the shared checkpoint folder.

    Jobs that read the sessions more than once (attribution joins them on
    session id, on device and back again) would otherwise redo the repair
    sweep for every reference; the written table also cuts the lineage.
    """
    return materialize(sessions(spark, tables), "sessions")


def access_purchases(spark: SparkSession, tables: TableLocations) -> DataFrame:
    return attr.read_access_purchases(spark, tables)


def purchase_attribution(spark: SparkSession, tables: TableLocations, session_table: DataFrame | None = None) -> DataFrame:
    s = session_table if session_table is not None else materialized_sessions(spark, tables)
    return attr.attribute_purchases(s, access_purchases(spark, tables))


def link_creators(spark: SparkSession, tables: TableLocations) -> DataFrame:
    return ident.read_link_creators(spark, tables)


def session_events(
    spark: SparkSession, tables: TableLocations, name_like: str | None = None, session_table: DataFrame | None = None
) -> DataFrame:
    return jn.session_events(event_log(spark, tables), purchase_attribution(spark, tables, session_table), name_like)


def journey_steps(spark: SparkSession, tables: TableLocations, session_table: DataFrame | None = None) -> DataFrame:
    """Classified journey rows without sequence numbers, for reports that only count them."""
    events = session_events(spark, tables, jn.ONBOARDING_LIKE, session_table)
    return jn.journey_steps(events, read_raw(spark, tables, "identity_export"), link_creators(spark, tables))


def user_journey(spark: SparkSession, tables: TableLocations, session_table: DataFrame | None = None) -> DataFrame:
    """The numbered journey; its rows are written once first, since numbering reads them twice."""
    return jn.number_journey(materialize(journey_steps(spark, tables, session_table), "journey_steps"))
