"""Purchase reports: conversion per session, how purchases were matched, and per-resource funnels.

All of them start from the same two keyed joins as the attribution
(session id, or device and padded time window), so none of them needs a
join on an ``OR`` condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import seconds_between, utc_date
from clickpath.operators import attribution as attr
from clickpath.operators.attribution import ACCESS_PURCHASES_CTE
from clickpath.operators.events import EVENT_LOG_CTE, VIEW_EVENTS_CTE
from clickpath.plans import pipeline as pl
from clickpath.plans.core import with_ctes

ACCESS_PREFIX = "/access/"


def session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per resolved session: converted Yes/No, distinct purchases, first purchase time."""
    rows = pl.purchase_attribution(spark, pl.tables_in(spark, folder))
    return rows.groupBy("session_id").agg(
        F.when(F.count("buy_ticket_id") > 0, "Yes").otherwise("No").alias("converted"),
        F.count_distinct("buy_ticket_id").alias("purchases"),
        F.min("buy_timestamp").alias("first_purchase_at"),
    )


def _purchase_kinds(spark: SparkSession, folder: str):
    """Per purchase id of access purchases: copies, values, matched sessions and the match kind."""
    tables = pl.tables_in(spark, folder)
    purchases = pl.access_purchases(spark, tables)
    matches = attr.purchase_matches(pl.materialized_sessions(spark, tables), purchases)
    per_id = purchases.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("timestamp"),
        F.min("anonymous_id").alias("anonymous_id"),
        F.min("context_session_id").alias("context_session_id"),
        F.min("user_id").alias("user_id"),
        F.min("resource_id").alias("resource_id"),
    )
    matched = matches.groupBy(F.col("buy_ticket_id").alias("id")).agg(
        F.count_distinct("session_id").alias("sessions"), F.min("match_kind").alias("match_kind")
    )
    ledger = per_id.join(matched, "id", "left").select(
        "id", "copies", "timestamp", "anonymous_id", "context_session_id", "user_id", "resource_id",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("match_kind", F.lit("none")).alias("match_kind"),
    )
    return purchases, matches, ledger


def purchase_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per access purchase id with its copies, values, matched sessions and how it matched."""
    return _purchase_kinds(spark, folder)[2]


MATCH_KINDS = ("session_id", "interval", "none")


def purchase_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows and distinct sessions per match kind; all three kinds always appear.

    Purchase copies and matched sessions are stacked and counted in one
    aggregation; the three kinds are then joined onto a three-row list so
    an empty kind still shows zeros.
    """
    _, matches, ledger = _purchase_kinds(spark, folder)
    stacked = ledger.select("match_kind", F.col("copies").alias("_p"), F.lit(None).cast("long").alias("_s")).unionByName(
        matches.select("match_kind", F.lit(0).cast("long").alias("_p"), F.col("session_id").alias("_s"))
    )
    per_kind = stacked.groupBy("match_kind").agg(F.sum("_p").alias("_p"), F.count_distinct("_s").alias("_s"))
    kinds = spark.createDataFrame([(k,) for k in MATCH_KINDS], "match_kind string")
    return kinds.join(F.broadcast(per_kind), "match_kind", "left").select(
        "match_kind",
        F.coalesce("_p", F.lit(0)).cast("long").alias("purchases"),
        F.when(F.col("match_kind") == "none", F.lit(0)).otherwise(F.coalesce("_s", F.lit(0))).cast("long").alias("sessions"),
    )


def unattributed_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Access purchase rows (repeats kept) that match no session."""
    purchases, matches, _ = _purchase_kinds(spark, folder)
    matched_ids = matches.select(F.col("buy_ticket_id").alias("id")).distinct()
    return purchases.join(matched_ids, "id", "left_anti").select(*attr.PURCHASE_COLUMNS)


def time_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Per attributed (session, purchase): seconds from session start to the purchase, and how it matched."""
    tables = pl.tables_in(spark, folder)
    sessions = pl.materialized_sessions(spark, tables)
    matches = attr.purchase_matches(sessions, pl.access_purchases(spark, tables))
    firsts = matches.groupBy("session_id", "buy_ticket_id").agg(
        F.min("buy_timestamp").alias("buy_timestamp"), F.min("match_kind").alias("matched_by")
    )
    return firsts.join(sessions.select("session_id", "session_start"), "session_id", "inner").select(
        "session_id", "buy_ticket_id", seconds_between("session_start", "buy_timestamp").alias("seconds_after_start"),
        "matched_by",
    )


def checkout_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of session start: identified sessions that reached an access checkout page, and how many bought."""
    events = pl.session_events(spark, pl.tables_in(spark, folder))
    per_session = events.groupBy("session_id").agg(
        F.max(F.col("event_name").like("/access/%/checkout")).alias("_checkout"),
        F.max(F.col("buy_ticket_id").isNotNull()).alias("_converted"),
        F.min("session_start").alias("session_start"),
    ).filter(F.col("_checkout"))
    daily = per_session.groupBy(utc_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("checkout_sessions"),
        F.sum(F.col("_converted").cast("long")).alias("converted_sessions"),
    )
    return daily.select(
        "session_date", "checkout_sessions", "converted_sessions",
        (F.col("checkout_sessions") - F.col("converted_sessions")).alias("abandoned_sessions"),
        ((F.col("checkout_sessions") - F.col("converted_sessions")) / F.col("checkout_sessions")).alias("abandonment_rate"),
    )


def _resource_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Access views and access purchases in one shape, each with its event time.

    ``viewer`` and ``checkout_viewer`` are set on view rows, ``buyer`` and
    ``purchase`` on purchase rows, so one aggregation counts all four.
    """
    tables = pl.tables_in(spark, folder)
    views = (
        pl.view_events(spark, tables)
        .filter(
            F.col("anonymous_id").isNotNull() & F.col("event_name").startswith(ACCESS_PREFIX)
            & F.col("resource_id").isNotNull() & (F.col("resource_id") != "")
        )
        .select(
            "resource_id",
            "timestamp",
            F.col("anonymous_id").alias("viewer"),
            F.when(F.col("event_name") == F.concat(F.lit(ACCESS_PREFIX), "resource_id", F.lit("/checkout")), F.col("anonymous_id")).alias("checkout_viewer"),
            F.lit(None).cast("string").alias("buyer"),
            F.lit(None).cast("string").alias("purchase"),
        )
    )
    buys = pl.access_purchases(spark, tables).filter(F.col("resource_id").isNotNull()).select(
        "resource_id",
        "timestamp",
        F.lit(None).cast("string").alias("viewer"),
        F.lit(None).cast("string").alias("checkout_viewer"),
        F.col("anonymous_id").alias("buyer"),
        F.col("id").alias("purchase"),
    )
    return views.unionByName(buys)


def _resource_counts(rows: DataFrame, *group_by) -> DataFrame:
    return rows.groupBy(*group_by).agg(
        F.count_distinct("viewer").alias("viewers"),
        F.count_distinct("checkout_viewer").alias("checkout_viewers"),
        F.count_distinct("buyer").alias("buyers"),
        F.count_distinct("purchase").alias("purchases"),
    )


def resource_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per access resource: devices that viewed it, viewed its checkout, bought it; distinct purchases."""
    return _resource_counts(_resource_rows(spark, folder), "resource_id")


def resource_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The resource funnel per UTC day of the view or purchase, to follow a launch over time.

    A device counts on every day it viewed or bought; a NULL event time
    forms its own day.  Rows are grouped on (resource, day), so one hot
    resource spreads over its days.
    """
    rows = _resource_rows(spark, folder).withColumn("event_date", utc_date("timestamp"))
    return _resource_counts(rows, "resource_id", "event_date")


RESOURCE_FUNNEL_SQL = with_ctes(EVENT_LOG_CTE, VIEW_EVENTS_CTE, ACCESS_PURCHASES_CTE, """v AS (
  SELECT * FROM view_events WHERE anonymous_id IS NOT NULL AND starts_with(event_name, '/access/')
    AND resource_id IS NOT NULL AND resource_id <> ''
)""", """r AS (SELECT resource_id FROM v UNION SELECT resource_id FROM access_purchases WHERE resource_id IS NOT NULL)""") + """SELECT r.resource_id,
  (SELECT count(DISTINCT anonymous_id) FROM v WHERE v.resource_id = r.resource_id) AS viewers,
  (SELECT count(DISTINCT anonymous_id) FROM v WHERE v.resource_id = r.resource_id
     AND v.event_name = '/access/' || r.resource_id || '/checkout') AS checkout_viewers,
  (SELECT count(DISTINCT anonymous_id) FROM access_purchases p WHERE p.resource_id = r.resource_id) AS buyers,
  (SELECT count(DISTINCT id) FROM access_purchases p WHERE p.resource_id = r.resource_id) AS purchases
FROM r"""

RESOURCE_FUNNEL_DAILY_SQL = with_ctes(EVENT_LOG_CTE, VIEW_EVENTS_CTE, ACCESS_PURCHASES_CTE, """funnel_rows AS (
  SELECT resource_id, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, anonymous_id AS viewer,
         CASE WHEN event_name = '/access/' || resource_id || '/checkout' THEN anonymous_id END AS checkout_viewer,
         CAST(NULL AS VARCHAR) AS buyer, CAST(NULL AS VARCHAR) AS purchase
  FROM view_events WHERE anonymous_id IS NOT NULL AND starts_with(event_name, '/access/')
    AND resource_id IS NOT NULL AND resource_id <> ''
  UNION ALL
  SELECT resource_id, CAST(timezone('UTC', "timestamp") AS DATE), NULL, NULL, anonymous_id, id
  FROM access_purchases WHERE resource_id IS NOT NULL
)""") + """SELECT resource_id, event_date, count(DISTINCT viewer) AS viewers, count(DISTINCT checkout_viewer) AS checkout_viewers,
  count(DISTINCT buyer) AS buyers, count(DISTINCT purchase) AS purchases
FROM funnel_rows GROUP BY resource_id, event_date"""
