"""Resolved sessions: one row per repaired session id.

Bounds are the first and last view time.  The device, email, link and
resource of a session are representatives: each is the smallest non-NULL
value among the session's views (the four may come from different rows).
Every aggregate is decomposable, so Spark combines partial results before
the shuffle and a very large session costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_COLUMNS = [
    "session_id", "anonymous_id", "session_start", "session_end", "analytics_email", "branch_link", "resource_id",
]


def build_sessions(repaired: DataFrame) -> DataFrame:
    """Aggregate repaired views by ``session_id_filled``; views with no resolved id are dropped."""
    return (
        repaired.filter(F.col("session_id_filled").isNotNull())
        .groupBy(F.col("session_id_filled").alias("session_id"))
        .agg(
            F.min("anonymous_id").alias("anonymous_id"),
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.min("email").alias("analytics_email"),
            F.min("branch_link").alias("branch_link"),
            F.min("resource_id").alias("resource_id"),
        )
    )


SESSIONS_CTE = """sessions AS (
  SELECT session_id_filled AS session_id, min(anonymous_id) AS anonymous_id, min("timestamp") AS session_start,
         max("timestamp") AS session_end, min(email) AS analytics_email, min(branch_link) AS branch_link,
         min(resource_id) AS resource_id
  FROM session_repair WHERE session_id_filled IS NOT NULL GROUP BY session_id_filled
)"""
