"""Activity over time: daily actives, weekly retention, late arrivals and session lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import monday_week, seconds_between, utc_date
from clickpath.operators.events import DELIVERIES_CTE, EVENT_LOG_CTE, VIEW_EVENTS_CTE, read_deliveries
from clickpath.operators.quantiles import exact_median
from clickpath.operators.repair import SESSION_REPAIR_CTE
from clickpath.operators.sessionize import gap_sessions as derive_gap_sessions
from clickpath.operators.sessions import SESSIONS_CTE
from clickpath.plans import pipeline as pl
from clickpath.plans.core import with_ctes
from clickpath.sources.tables import read_raw

APPROX_RELATIVE_SD = 0.01
QUANTILE_ACCURACY = 10000
LATE_SECONDS = 3600


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: distinct devices, signed-in accounts and delivered messages across web and app."""
    rows = read_deliveries(spark, pl.tables_in(spark, folder)).filter(F.col("timestamp").isNotNull())
    return rows.groupBy(utc_date("timestamp").alias("activity_date")).agg(
        F.count_distinct("anonymous_id").alias("devices"),
        F.count_distinct("user_id").alias("accounts"),
        F.count_distinct(F.struct("table_name", "id")).alias("events"),
    )


def approx_daily_active_devices(spark: SparkSession, folder: str, rsd: float = APPROX_RELATIVE_SD) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimates of distinct devices and accounts."""
    rows = pl.event_log(spark, pl.tables_in(spark, folder)).filter(F.col("timestamp").isNotNull())
    return rows.groupBy(utc_date("timestamp").alias("activity_date")).agg(
        F.approx_count_distinct("anonymous_id", rsd).cast("double").alias("devices_estimate"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("accounts_estimate"),
    )


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Devices grouped by first-seen week; the share active in each later week."""
    log = pl.event_log(spark, pl.tables_in(spark, folder))
    device_weeks = (
        log.filter(F.col("anonymous_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("anonymous_id", monday_week("timestamp").alias("week"))
        .distinct()
    )
    with_cohort = device_weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("anonymous_id")))
    active = with_cohort.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("devices"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("devices"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).withColumn(
        "retention", F.col("devices") / F.col("cohort_size")
    )


def late_arrival_report(spark: SparkSession, folder: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per table and event day: rows (one per message id), rows later than ``late_seconds``, worst delay."""
    tables = pl.tables_in(spark, folder)
    parts = []
    for name in ("page_views", "screen_views", "presses", "ticket_purchases"):
        parts.append(read_raw(spark, tables, name).select(F.lit(name).alias("table_name"), "id", "timestamp", "received_at"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    once = rows.groupBy("table_name", "id").agg(F.min("timestamp").alias("timestamp"), F.min("received_at").alias("received_at"))
    lag = seconds_between("timestamp", "received_at")
    return once.groupBy("table_name", utc_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(lag > late_seconds, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )


def gap_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions derived from inactivity gaps per device."""
    return derive_gap_sessions(pl.event_log(spark, pl.tables_in(spark, folder)), gap_minutes)


def _durations(spark: SparkSession, folder: str) -> DataFrame:
    return (
        pl.sessions(spark, pl.tables_in(spark, folder))
        .filter(F.col("session_start").isNotNull())
        .select(utc_date("session_start").alias("session_date"), seconds_between("session_start", "session_end").alias("duration"))
    )


def session_duration_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of session start: sessions, mean, exact median and longest duration in seconds."""
    durations = _durations(spark, folder)
    stats = durations.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration").alias("mean_seconds"),
        F.max("duration").alias("max_seconds"),
    )
    medians = exact_median(durations, ["session_date"], "duration", bucket_width=1.0, out="median_seconds")
    return stats.join(medians, "session_date", "left").select(
        "session_date", "sessions", "mean_seconds", "median_seconds", "max_seconds"
    )


def approx_session_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day of session start: session count and approximate 50th, 90th and 99th percentile durations."""
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return (
        _durations(spark, folder)
        .groupBy("session_date")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
        .select(
            "session_date", "sessions",
            F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"), F.col("_q")[2].alias("p99_seconds"),
        )
    )


def _utc_date_sql(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


DAILY_ACTIVE_DEVICES_SQL = with_ctes(DELIVERIES_CTE) + f"""SELECT {_utc_date_sql('"timestamp"')} AS activity_date,
  count(DISTINCT anonymous_id) AS devices, count(DISTINCT user_id) AS accounts,
  count(DISTINCT (table_name, id)) AS events
FROM deliveries WHERE "timestamp" IS NOT NULL GROUP BY 1"""

WEEKLY_RETENTION_COHORTS_SQL = with_ctes(
    EVENT_LOG_CTE,
    """device_weeks AS (SELECT DISTINCT anonymous_id, CAST(date_trunc('week', timezone('UTC', "timestamp")) AS DATE) AS week
  FROM event_log WHERE anonymous_id IS NOT NULL AND "timestamp" IS NOT NULL)""",
    "cohorts AS (SELECT anonymous_id, min(week) AS cohort_week FROM device_weeks GROUP BY 1)",
    """active AS (SELECT c.cohort_week, CAST((d.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS devices
  FROM device_weeks d JOIN cohorts c USING (anonymous_id) GROUP BY 1, 2)""",
) + """SELECT cohort_week, week_offset, devices,
  max(CASE WHEN week_offset = 0 THEN devices END) OVER (PARTITION BY cohort_week) AS cohort_size,
  devices / max(CASE WHEN week_offset = 0 THEN devices END) OVER (PARTITION BY cohort_week) AS retention
FROM active"""

LATE_ARRIVAL_REPORT_SQL = """WITH rows_ AS (
  SELECT 'page_views' AS table_name, id, "timestamp", received_at FROM page_views
  UNION ALL SELECT 'screen_views', id, "timestamp", received_at FROM screen_views
  UNION ALL SELECT 'presses', id, "timestamp", received_at FROM presses
  UNION ALL SELECT 'ticket_purchases', id, "timestamp", received_at FROM ticket_purchases
),
once AS (SELECT table_name, id, min("timestamp") AS ts, min(received_at) AS rc FROM rows_ GROUP BY 1, 2)
SELECT table_name, CAST(timezone('UTC', ts) AS DATE) AS event_date, count(*) AS rows,
  count(*) FILTER (WHERE (epoch_us(rc) - epoch_us(ts)) / 1e6 > 3600) AS late_rows,
  max((epoch_us(rc) - epoch_us(ts)) / 1e6) AS max_lag_seconds
FROM once GROUP BY 1, 2"""

GAP_SESSIONS_SQL = with_ctes(
    EVENT_LOG_CTE,
    """flagged AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                   OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 1800000000 THEN 1 ELSE 0 END AS is_start
  FROM event_log WHERE anonymous_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY anonymous_id ORDER BY "timestamp")
)""",
    """numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY anonymous_id ORDER BY "timestamp", is_start DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
  FROM flagged
)""",
) + """SELECT anonymous_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
  count(DISTINCT context_session_id) AS client_sessions
FROM numbered GROUP BY anonymous_id, sno"""

SESSION_DURATION_DAILY_SQL = with_ctes(EVENT_LOG_CTE, VIEW_EVENTS_CTE, SESSION_REPAIR_CTE, SESSIONS_CTE) + """SELECT
  CAST(timezone('UTC', session_start) AS DATE) AS session_date, count(*) AS sessions,
  avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS mean_seconds,
  median((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS median_seconds,
  max((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS max_seconds
FROM sessions WHERE session_start IS NOT NULL GROUP BY 1"""
