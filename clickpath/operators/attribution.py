"""Purchase attribution: which sessions each access purchase belongs to.

A purchase with a session id matches the session with that id, with no
device or time test.  A purchase without one matches every session of its
device whose padded interval, from ``before`` ahead of the first view to
``after`` past the last, holds the purchase time (both ends included).  The
two arms are disjoint, so they run as two keyed joins and a ``UNION ALL``
instead of one join on an ``OR`` condition, which Spark could only run as a
nested loop.

The device arm joins on (device, block of time).  Blocks come in lengths of
1, 2, 4, ... hours.  A session uses the shortest length that is at least its
padded interval, so it touches two blocks at most, however long it lasts.  A
purchase is listed once per length, so a pair meets in exactly one block.
Blocks keep a busy device's sessions from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import MICROS_PER_SECOND, micros
from clickpath.sources.tables import TableLocations, read_raw

ACCESS = "access"
BEFORE_MINUTES = 5
AFTER_MINUTES = 30
MATCH_BLOCK_SECONDS = 3600
#: Block lengths up to 2**27 hours, more than the 10,000 years a timestamp can span.
BLOCK_LENGTHS = 28

PURCHASE_COLUMNS = [
    "id", "timestamp", "anonymous_id", "context_session_id", "user_id", "email", "resource_id", "resource_type",
]
BUY_COLUMNS = ["buy_ticket_id", "buy_timestamp", "analytics_user_id", "buy_email"]


def access_purchases(purchases: DataFrame, resource_type: str = ACCESS) -> DataFrame:
    """Purchases of one resource type (exact, case-sensitive), with the columns attribution needs."""
    return purchases.filter(F.col("resource_type") == resource_type).select(
        "id", "timestamp", "anonymous_id", "context_session_id", "user_id",
        F.col("context_traits_email").alias("email"), "resource_id", "resource_type",
    )


def read_access_purchases(spark: SparkSession, tables: TableLocations, resource_type: str = ACCESS) -> DataFrame:
    return access_purchases(read_raw(spark, tables, "ticket_purchases"), resource_type)


def purchase_matches(
    sessions: DataFrame,
    purchases: DataFrame,
    before_minutes: int = BEFORE_MINUTES,
    after_minutes: int = AFTER_MINUTES,
) -> DataFrame:
    """One row per (session, matching purchase row): ``session_id``, ``match_kind`` and the buy columns."""
    buy = purchases.select(
        F.col("id").alias("buy_ticket_id"),
        F.col("timestamp").alias("buy_timestamp"),
        F.col("user_id").alias("analytics_user_id"),
        F.col("email").alias("buy_email"),
        "anonymous_id",
        "context_session_id",
    )
    by_id = (
        buy.filter(F.col("context_session_id").isNotNull())
        .join(sessions.select("session_id"), F.col("context_session_id") == F.col("session_id"), "inner")
        .select("session_id", F.lit("session_id").alias("match_kind"), *BUY_COLUMNS)
    )

    shortest = MATCH_BLOCK_SECONDS * MICROS_PER_SECOND
    lo = F.col("session_start") - F.expr(f"INTERVAL {before_minutes} MINUTES")
    hi = F.col("session_end") + F.expr(f"INTERVAL {after_minutes} MINUTES")

    def block(time) -> Column:
        return F.floor(micros(time) / (F.lit(shortest) * F.pow(F.lit(2), F.col("doubling"))))

    padded = (
        sessions.filter(
            F.col("anonymous_id").isNotNull() & F.col("session_start").isNotNull() & F.col("session_end").isNotNull()
        )
        .select("session_id", F.col("anonymous_id").alias("s_device"), lo.alias("lo"), hi.alias("hi"))
        .withColumn(
            "doubling", F.ceil(F.log2(F.greatest(F.lit(1.0), (micros("hi") - micros("lo")) / shortest))).cast("int")
        )
        .withColumn("block", F.explode(F.sequence(block("lo"), block("hi"))))
        .withColumnRenamed("doubling", "s_doubling")
    )
    loose = (
        buy.filter(
            F.col("context_session_id").isNull() & F.col("anonymous_id").isNotNull() & F.col("buy_timestamp").isNotNull()
        )
        .withColumn("doubling", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_LENGTHS - 1))))
        .withColumn("block", block("buy_timestamp"))
    )
    by_device = loose.join(
        padded,
        (F.col("anonymous_id") == F.col("s_device"))
        & (F.col("doubling") == F.col("s_doubling"))
        & (loose["block"] == padded["block"])
        & F.col("buy_timestamp").between(F.col("lo"), F.col("hi")),
        "inner",
    ).select("session_id", F.lit("interval").alias("match_kind"), *BUY_COLUMNS)
    return by_id.unionByName(by_device)


def attribute_purchases(
    sessions: DataFrame,
    purchases: DataFrame,
    before_minutes: int = BEFORE_MINUTES,
    after_minutes: int = AFTER_MINUTES,
) -> DataFrame:
    """Sessions left-joined to their matching purchases (one row per pair, or one NULL row)."""
    matches = purchase_matches(sessions, purchases, before_minutes, after_minutes).drop("match_kind")
    return sessions.join(matches, "session_id", "left").select(
        "session_id", "anonymous_id", "session_start", "session_end", "branch_link", "resource_id",
        "analytics_email", *BUY_COLUMNS,
    )


ACCESS_PURCHASES_CTE = """access_purchases AS (
  SELECT id, "timestamp", anonymous_id, context_session_id, user_id, context_traits_email AS email,
         resource_id, resource_type
  FROM ticket_purchases WHERE resource_type = 'access'
)"""
