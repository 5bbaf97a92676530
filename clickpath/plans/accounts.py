"""Accounts, devices, emails and referral links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import normalised_email
from clickpath.operators.attribution import ACCESS_PURCHASES_CTE
from clickpath.operators.events import EVENT_LOG_CTE
from clickpath.plans import pipeline as pl
from clickpath.plans.core import with_ctes
from clickpath.sources.tables import read_raw

LEADERBOARD_SIZE = 100


def device_account_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Devices the account export ties to two or more accounts."""
    export = read_raw(spark, pl.tables_in(spark, folder), "identity_export").filter(F.col("anonymous_id").isNotNull())
    per_pair = export.groupBy("anonymous_id", "id").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_pair.groupBy("anonymous_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sort_array(F.collect_list("id")).alias("account_ids"),
            F.sum("_rows").alias("export_rows"),
        )
        .filter(F.col("accounts") >= 2)
    )


def email_account_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Event email traits matched to exported accounts, ignoring case and surrounding white space."""
    tables = pl.tables_in(spark, folder)
    seen = (
        pl.event_log(spark, tables)
        .select(normalised_email("email").alias("email"), "anonymous_id")
        .filter(F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )
    accounts = (
        read_raw(spark, tables, "identity_export")
        .select(normalised_email("email").alias("email"), F.col("id").alias("account_id"))
        .filter(F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )
    return seen.join(accounts, "email", "inner").groupBy("email", "account_id").agg(
        F.count_distinct("anonymous_id").alias("devices")
    )


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per exported account: devices, tracked events, sessions and access purchases.

    An event belongs to an account through its device or its signed-in
    user id; it counts once even when both apply, via
    ``|by device| + |by user| - |by both|`` over pre-aggregated counts, so no
    event row is ever paired with an account row.
    """
    tables = pl.tables_in(spark, folder)
    export = read_raw(spark, tables, "identity_export")
    accounts = export.select(F.col("id").alias("account_id")).distinct()
    owned = export.filter(F.col("anonymous_id").isNotNull()).select(F.col("id").alias("account_id"), "anonymous_id").distinct()
    log = pl.event_log(spark, tables)

    by_device = log.filter(F.col("anonymous_id").isNotNull()).groupBy("anonymous_id").agg(F.count(F.lit(1)).alias("_n"))
    by_user = log.filter(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("account_id")).agg(F.count(F.lit(1)).alias("_n"))
    by_both = log.filter(F.col("anonymous_id").isNotNull() & F.col("user_id").isNotNull()).groupBy(
        "anonymous_id", F.col("user_id").alias("account_id")
    ).agg(F.count(F.lit(1)).alias("_n"))
    dev_events = owned.join(by_device, "anonymous_id").groupBy("account_id").agg(F.sum("_n").alias("_d"))
    both_events = owned.join(by_both, ["anonymous_id", "account_id"]).groupBy("account_id").agg(F.sum("_n").alias("_b"))

    sid_by_device = log.filter(F.col("context_session_id").isNotNull() & F.col("anonymous_id").isNotNull()).select(
        "anonymous_id", "context_session_id").distinct()
    sid_by_user = log.filter(F.col("context_session_id").isNotNull() & F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("account_id"), "context_session_id").distinct()
    sessions = (
        owned.join(sid_by_device, "anonymous_id").select("account_id", "context_session_id")
        .unionByName(sid_by_user).groupBy("account_id").agg(F.count_distinct("context_session_id").alias("sessions"))
    )

    buys = pl.access_purchases(spark, tables)
    buy_by_device = buys.filter(F.col("anonymous_id").isNotNull()).select("anonymous_id", "id").distinct()
    buy_by_user = buys.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("account_id"), "id").distinct()
    purchases = (
        owned.join(buy_by_device, "anonymous_id").select("account_id", "id")
        .unionByName(buy_by_user).groupBy("account_id").agg(F.count_distinct("id").alias("purchases"))
    )
    devices = owned.groupBy("account_id").agg(F.count(F.lit(1)).alias("devices"))

    zero = F.lit(0)
    return (
        accounts.join(devices, "account_id", "left")
        .join(dev_events, "account_id", "left")
        .join(by_user, "account_id", "left")
        .join(both_events, "account_id", "left")
        .join(sessions, "account_id", "left")
        .join(purchases, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("devices", zero).cast("long").alias("devices"),
            (F.coalesce("_d", zero) + F.coalesce("_n", zero) - F.coalesce("_b", zero)).cast("long").alias("events"),
            F.coalesce("sessions", zero).cast("long").alias("sessions"),
            F.coalesce("purchases", zero).cast("long").alias("purchases"),
        )
    )


def link_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per created referral link: creations, and the events, devices and sessions that arrived with it."""
    tables = pl.tables_in(spark, folder)
    links = read_raw(spark, tables, "link_creations").groupBy(F.col("link")).agg(F.count(F.lit(1)).alias("creations"))
    arrivals = (
        pl.event_log(spark, tables)
        .filter(F.col("branch_link").isNotNull())
        .groupBy(F.col("branch_link").alias("link"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("anonymous_id").alias("devices"),
            F.count_distinct("context_session_id").alias("sessions"),
            F.min("timestamp").alias("first_seen"),
        )
    )
    zero = F.lit(0).cast("long")
    return links.join(arrivals, "link", "left").select(
        "link", "creations",
        F.coalesce("events", zero).alias("events"),
        F.coalesce("devices", zero).alias("devices"),
        F.coalesce("sessions", zero).alias("sessions"),
        "first_seen",
    )


def referral_leaderboard(spark: SparkSession, folder: str, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top referral-link creators by devices their links brought in, with how many of them later bought."""
    tables = pl.tables_in(spark, folder)
    owned = (
        pl.link_creators(spark, tables)
        .filter(F.col("branch_link_creator_user_id").isNotNull())
        .select(F.col("branch_link_creator_user_id").alias("creator_user_id"), F.col("branch_link").alias("link"))
        .distinct()
    )
    arrivals = (
        pl.event_log(spark, tables)
        .filter(F.col("branch_link").isNotNull() & F.col("anonymous_id").isNotNull())
        .groupBy(F.col("branch_link").alias("link"), "anonymous_id")
        .agg(F.min("timestamp").alias("first_at"))
    )
    referred = owned.join(arrivals, "link", "inner").groupBy("creator_user_id", "anonymous_id").agg(
        F.min("first_at").alias("first_at")
    )
    last_buy = (
        pl.access_purchases(spark, tables)
        .filter(F.col("anonymous_id").isNotNull())
        .groupBy("anonymous_id")
        .agg(F.max("timestamp").alias("last_buy"))
    )
    per_creator = (
        referred.join(last_buy, "anonymous_id", "left")
        .groupBy("creator_user_id")
        .agg(
            F.count(F.lit(1)).alias("referred_devices"),
            F.sum(F.coalesce((F.col("last_buy") >= F.col("first_at")).cast("long"), F.lit(0))).alias("buyers"),
        )
    )
    link_counts = owned.groupBy("creator_user_id").agg(F.count(F.lit(1)).alias("links"))
    top = (
        per_creator.join(link_counts, "creator_user_id", "inner")
        .orderBy(F.col("referred_devices").desc(), F.col("creator_user_id").asc())
        .limit(size)
    )
    rank = F.row_number().over(Window.orderBy(F.col("referred_devices").desc(), F.col("creator_user_id").asc()))
    return top.select(rank.cast("long").alias("rank"), "creator_user_id", "links", "referred_devices", F.col("buyers").cast("long"))


DEVICE_ACCOUNT_CONFLICTS_SQL = """SELECT anonymous_id, count(DISTINCT id) AS accounts, list_sort(list(DISTINCT id)) AS account_ids,
  count(*) AS export_rows
FROM identity_export WHERE anonymous_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2"""

EMAIL_ACCOUNT_MATCHES_SQL = with_ctes(EVENT_LOG_CTE, """ev AS (
  SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, anonymous_id FROM event_log WHERE email IS NOT NULL
)""", """ex AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, id AS account_id FROM identity_export WHERE email IS NOT NULL
)""") + """SELECT ex.email, ex.account_id, count(DISTINCT ev.anonymous_id) AS devices
FROM ex JOIN ev ON ev.email = ex.email WHERE ex.email <> '' GROUP BY 1, 2"""

ACCOUNT_ACTIVITY_SQL = with_ctes(EVENT_LOG_CTE, ACCESS_PURCHASES_CTE, """acc AS (SELECT DISTINCT id FROM identity_export)""",
    """own AS (SELECT DISTINCT id, anonymous_id FROM identity_export WHERE anonymous_id IS NOT NULL)""",
    """ev AS (SELECT *, row_number() OVER () AS rid FROM event_log)""",
    """hits AS (
  SELECT DISTINCT a.id, e.rid, e.context_session_id FROM acc a JOIN ev e
    ON e.user_id = a.id OR e.anonymous_id IN (SELECT anonymous_id FROM own o WHERE o.id = a.id)
)""", """buys AS (
  SELECT DISTINCT a.id, p.id AS pid FROM acc a JOIN access_purchases p
    ON p.user_id = a.id OR p.anonymous_id IN (SELECT anonymous_id FROM own o WHERE o.id = a.id)
)""") + """SELECT a.id AS account_id,
  (SELECT count(*) FROM own o WHERE o.id = a.id) AS devices,
  (SELECT count(*) FROM hits h WHERE h.id = a.id) AS events,
  (SELECT count(DISTINCT context_session_id) FROM hits h WHERE h.id = a.id) AS sessions,
  (SELECT count(DISTINCT pid) FROM buys b WHERE b.id = a.id) AS purchases
FROM acc a"""

LINK_PERFORMANCE_SQL = with_ctes(EVENT_LOG_CTE) + """SELECT l.link, l.creations,
  count(e.branch_link) AS events, count(DISTINCT e.anonymous_id) AS devices,
  count(DISTINCT e.context_session_id) AS sessions, min(e."timestamp") AS first_seen
FROM (SELECT link, count(*) AS creations FROM link_creations GROUP BY 1) l
LEFT JOIN event_log e ON e.branch_link = l.link GROUP BY l.link, l.creations"""
