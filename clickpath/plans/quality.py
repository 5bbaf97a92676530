"""Data-quality jobs: repeated deliveries, de-duplicated and validated copies, tracking gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import trim_white_space
from clickpath.operators import events as ev
from clickpath.operators.events import DELIVERIES_CTE, EVENT_LOG_CTE, VIEW_EVENTS_CTE
from clickpath.operators.repair import SESSION_REPAIR_CTE, nearest_donor, repair_at_tolerances
from clickpath.operators.sessions import SESSIONS_CTE
from clickpath.plans import pipeline as pl
from clickpath.plans.core import output_path, with_ctes
from clickpath.plans.journey_jobs import labelled_step_rows
from clickpath.sources.schemas import EVENT_TABLES
from clickpath.sources.stored import write_table
from clickpath.sources.tables import read_raw


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once per event table, with copy counts and whether copies agree in every column."""
    tables = pl.tables_in(spark, folder)
    found = None
    for name in EVENT_TABLES:
        raw = read_raw(spark, tables, name)
        content = F.struct(*[c for c in raw.columns if c != "id"])
        counted = (
            raw.groupBy(F.lit(name).alias("table_name"), "id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(content).alias("_versions"))
            .filter(F.col("copies") >= 2)
            .select("table_name", "id", "copies", (F.col("_versions") == 1).alias("identical"))
        )
        found = counted if found is None else found.unionByName(counted)
    return found


def deduplicate(rows: DataFrame, keys=("table_name", "id")) -> DataFrame:
    """One row per key: the copy received first; remaining ties broken by the other columns."""
    others = [c for c in rows.columns if c not in keys and c != "received_at"]
    first = Window.partitionBy(*keys).orderBy(
        F.col("received_at").asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in others]
    )
    return rows.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1).drop("_rn")


def event_dedup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one de-duplicated table per event table and return their union.

    Each table is de-duplicated on its own message ids (one shuffle by id)
    and written with all of its columns to
    ``<output>/deduplicated/<table>.parquet``, so the folder can be read as
    raw tables.
    """
    tables = pl.tables_in(spark, folder)
    written = {}
    for name in EVENT_TABLES:
        path = output_path(spark, output, f"deduplicated/{name}.parquet", folder)
        write_table(deduplicate(read_raw(spark, tables, name), keys=("id",)), path)
        written[name] = spark.read.parquet(path)
    return ev.deliveries(written["page_views"], written["screen_views"], written["presses"]).select(*ev.DELIVERY_COLUMNS)


def quarantine_reason(name_col: str = "name") -> F.Column:
    """First failing check of an event row, or NULL when the row is clean."""
    return (
        F.when(F.col("timestamp").isNull(), "no_timestamp")
        .when(F.col("anonymous_id").isNull(), "no_device")
        .when(F.col(name_col).isNull() | (trim_white_space(name_col) == ""), "no_name")
    )


def event_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate every event row; write clean copies of the tables and a quarantine table with reasons."""
    tables = pl.tables_in(spark, folder)
    checked = []
    for name in EVENT_TABLES:
        raw = read_raw(spark, tables, name)
        name_col = "event" if name == "presses" else "name"
        with_reason = raw.withColumn("reason", quarantine_reason(name_col))
        write_table(with_reason.filter(F.col("reason").isNull()).drop("reason"), output_path(spark, output, f"clean/{name}", folder))
        checked.append(with_reason.select(F.lit(name).alias("table_name"), "id", "timestamp", "anonymous_id", "reason",
                                          F.to_json(F.struct(*raw.columns)).alias("row")))
    verdicts = checked[0].unionByName(checked[1]).unionByName(checked[2])
    write_table(verdicts.filter(F.col("reason").isNotNull()), output_path(spark, output, "quarantine", folder))
    return verdicts.drop("row")


def repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per view source: views, views without session id, and how many of those the repair can resolve."""
    tables = pl.tables_in(spark, folder)
    log = pl.event_log(spark, tables)
    views = ev.view_events(log)
    missing = views.filter(F.col("context_session_id").isNull())
    marked = nearest_donor(log, missing).groupBy("source").agg(
        F.sum(F.col("has_neighbour").cast("long")).alias("repairable")
    )
    counts = views.groupBy("source").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.col("context_session_id").isNull().cast("long")).alias("missing"),
    )
    return counts.join(marked, "source", "left").select(
        "source", "views", "missing",
        F.coalesce("repairable", F.lit(0)).cast("long").alias("repairable"),
        (F.col("missing") - F.coalesce("repairable", F.lit(0))).cast("long").alias("unresolved"),
    )


SENSITIVITY_TOLERANCES = (30, 60, 120, 300)


def session_repair_sensitivity(spark: SparkSession, folder: str, tolerances=SENSITIVITY_TOLERANCES) -> DataFrame:
    """How much the repair tolerance matters: per tolerance, repaired views, sessions and onboarding users.

    One row per tolerance in seconds: ``views`` and ``missing_views`` (views
    without a session id; the same for every tolerance), ``repaired_views``
    (missing views with a neighbour, before equal views collapse),
    ``sessions`` (resolved sessions) and ``onboarding_users`` (distinct
    signed-in users with a listed onboarding step in a resolved session,
    matched on session id and representative device as the funnel does).
    All tolerances come from one sweep of the views and donors.
    """
    tables = pl.tables_in(spark, folder)
    log = pl.event_log(spark, tables)
    rows = repair_at_tolerances(log, ev.view_events(log), tolerances)
    # One aggregation of the per-tolerance rows yields both the view counts
    # and the sessions (a session needs a row kept by the collapse).
    per_session = rows.groupBy("tolerance_seconds", F.col("session_id_filled").alias("context_session_id")).agg(
        F.count(F.lit(1)).alias("views"),
        F.sum(F.col("context_session_id").isNull().cast("long")).alias("missing_views"),
        F.sum(F.col("repaired").cast("long")).alias("repaired_views"),
        F.max(F.col("kept")).alias("_kept"),
        F.min(F.when(F.col("kept"), F.col("anonymous_id"))).alias("anonymous_id"),
    )
    is_session = F.col("context_session_id").isNotNull() & F.col("_kept")
    counts = per_session.groupBy("tolerance_seconds").agg(
        F.sum("views").alias("views"),
        F.sum("missing_views").alias("missing_views"),
        F.sum("repaired_views").alias("repaired_views"),
        F.sum(is_session.cast("long")).alias("sessions"),
    )
    sessions = per_session.filter(is_session).select("tolerance_seconds", "context_session_id", "anonymous_id")
    signed_in = (
        labelled_step_rows(spark, tables)
        .filter(F.col("user_id").isNotNull())
        .select("context_session_id", "anonymous_id", "user_id")
        .distinct()
    )
    users = (
        signed_in.join(sessions, ["context_session_id", "anonymous_id"], "inner")
        .groupBy("tolerance_seconds")
        .agg(F.count_distinct("user_id").alias("onboarding_users"))
    )
    return (
        counts.join(users, "tolerance_seconds", "left")
        .select(
            F.col("tolerance_seconds").cast("long").alias("tolerance_seconds"),
            F.col("views").cast("long").alias("views"),
            F.col("missing_views").cast("long").alias("missing_views"),
            F.col("repaired_views").cast("long").alias("repaired_views"),
            F.col("sessions").cast("long").alias("sessions"),
            F.coalesce("onboarding_users", F.lit(0)).cast("long").alias("onboarding_users"),
        )
    )


def orphan_press_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Session ids seen on presses that never became a resolved session."""
    tables = pl.tables_in(spark, folder)
    presses = read_raw(spark, tables, "presses").filter(F.col("context_session_id").isNotNull())
    per_session = presses.groupBy("context_session_id").agg(
        F.count(F.lit(1)).alias("presses"),
        F.count_distinct("anonymous_id").alias("devices"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    resolved = pl.sessions(spark, tables).select(F.col("session_id").alias("context_session_id"))
    return per_session.join(resolved, "context_session_id", "left_anti")


def multi_device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Client session ids reported from two or more devices."""
    log = pl.event_log(spark, pl.tables_in(spark, folder)).filter(
        F.col("context_session_id").isNotNull() & F.col("anonymous_id").isNotNull()
    )
    per_device = log.groupBy("context_session_id", "anonymous_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_device.groupBy("context_session_id")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.sum("_n").alias("events"),
            F.sort_array(F.collect_list("anonymous_id")).alias("devices_list"),
        )
        .filter(F.col("devices") >= 2)
    )


DUPLICATE_DELIVERIES_SQL = with_ctes(DELIVERIES_CTE) + """SELECT table_name, id, count(*) AS copies,
  count(DISTINCT ("timestamp", received_at, anonymous_id, context_session_id, user_id, context_traits_email, name, value, branch_link)) = 1 AS identical
FROM deliveries GROUP BY 1, 2 HAVING count(*) >= 2"""

EVENT_DEDUP_SQL = with_ctes(DELIVERIES_CTE) + """SELECT table_name, id, "timestamp", received_at, anonymous_id, context_session_id,
  user_id, context_traits_email, name, value, branch_link
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY received_at NULLS LAST, "timestamp" NULLS FIRST,
  anonymous_id NULLS FIRST, context_session_id NULLS FIRST, user_id NULLS FIRST, context_traits_email NULLS FIRST,
  name NULLS FIRST, value NULLS FIRST, branch_link NULLS FIRST) AS rn FROM deliveries) WHERE rn = 1"""

EVENT_QUARANTINE_SQL = with_ctes(DELIVERIES_CTE) + """SELECT table_name, id, "timestamp", anonymous_id,
  CASE WHEN "timestamp" IS NULL THEN 'no_timestamp' WHEN anonymous_id IS NULL THEN 'no_device'
       WHEN name IS NULL OR regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' THEN 'no_name' END AS reason
FROM deliveries"""

REPAIR_AUDIT_SQL = with_ctes(
    EVENT_LOG_CTE, VIEW_EVENTS_CTE,
    """donors AS (SELECT anonymous_id, "timestamp" AS d_ts FROM event_log
  WHERE context_session_id IS NOT NULL AND anonymous_id IS NOT NULL AND "timestamp" IS NOT NULL)""",
    """numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS vid FROM view_events)""",
    """with_nb AS (SELECT vid FROM numbered v WHERE v.context_session_id IS NULL AND EXISTS (
  SELECT 1 FROM donors d WHERE d.anonymous_id = v.anonymous_id AND abs(epoch_us(d.d_ts) - epoch_us(v."timestamp")) < 121000000))""",
) + """SELECT source, count(*) AS views, count(*) FILTER (WHERE context_session_id IS NULL) AS missing,
  count(*) FILTER (WHERE vid IN (SELECT vid FROM with_nb)) AS repairable,
  count(*) FILTER (WHERE context_session_id IS NULL) - count(*) FILTER (WHERE vid IN (SELECT vid FROM with_nb)) AS unresolved
FROM numbered GROUP BY source"""

ORPHAN_PRESS_SESSIONS_SQL = with_ctes(EVENT_LOG_CTE, VIEW_EVENTS_CTE, SESSION_REPAIR_CTE, SESSIONS_CTE) + """SELECT context_session_id,
  count(*) AS presses, count(DISTINCT anonymous_id) AS devices, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM presses WHERE context_session_id IS NOT NULL
  AND context_session_id NOT IN (SELECT session_id FROM sessions)
GROUP BY 1"""

MULTI_DEVICE_SESSIONS_SQL = with_ctes(EVENT_LOG_CTE) + """SELECT context_session_id, count(DISTINCT anonymous_id) AS devices,
  count(*) AS events, list_sort(list(DISTINCT anonymous_id)) AS devices_list
FROM event_log WHERE context_session_id IS NOT NULL AND anonymous_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT anonymous_id) >= 2"""
