"""Session-id repair: fill a view's missing session id from the nearest event.

Views without a client session id usually sit a minute or two from an event
of the same device that has one.  A *donor* is any log row (any source) with
a device, a time and a session id.  A donor is a neighbour of a view when
the devices are equal and the times are at most ``tolerance_seconds`` whole
seconds apart (the difference is truncated, so the real bound is under
``tolerance_seconds + 1`` seconds).  The nearest neighbour wins; among equal
distances the earlier donor, then the smaller session id.

Views that share source, name, time and device collapse to one row when
they have a neighbour; the kept row is the one with the smallest own
session id, then user id, email and link (NULLs last).  Views without a
neighbour all survive, with their own (possibly NULL) session id.

The nearest neighbour is found by a sorted sweep, not a band self-join:
views and donors are shuffled together by (device, time bucket) and two
running ``last(..., ignorenulls)`` windows carry the latest donor forward in
time order and in reverse time order.  Donors within the tolerance of a
bucket edge are copied into the adjacent bucket, so every view sees all of
its candidates inside its own partition.  Bucketing bounds the work of a
single task even for a device that sends a large share of all traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import MICROS_PER_SECOND, micros

TOLERANCE_SECONDS = 120
BUCKET_SECONDS = 3600

VIEW_COLUMNS = [
    "source", "event_name", "event_value", "timestamp", "anonymous_id",
    "context_session_id", "user_id", "email", "branch_link", "resource_id",
]


def nearest_donor(
    log: DataFrame,
    views: DataFrame,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Views with a device and a time, each with its nearest neighbour.

    Adds ``has_neighbour`` (bool), ``neighbour_session_id`` (NULL without a
    neighbour) and the helper columns ``_us``, ``_bucket`` and ``_gap_us``
    (microseconds to the neighbour).  Rows are
    hash-partitioned by (device, bucket), which later per-view windows reuse.
    """
    if bucket_seconds <= tolerance_seconds + 1:
        raise ValueError("bucket_seconds must exceed the tolerance")
    limit_us = (tolerance_seconds + 1) * MICROS_PER_SECOND
    width_us = bucket_seconds * MICROS_PER_SECOND

    located = views.filter(F.col("anonymous_id").isNotNull() & F.col("timestamp").isNotNull())
    view_rows = located.select(
        *VIEW_COLUMNS,
        micros("timestamp").alias("_us"),
        F.floor(micros("timestamp") / width_us).alias("_bucket"),
        F.lit(1).alias("_role"),
        F.lit(None).cast("long").alias("_donor_sid"),
    )

    donors = log.filter(
        F.col("context_session_id").isNotNull() & F.col("anonymous_id").isNotNull() & F.col("timestamp").isNotNull()
    ).select(
        "anonymous_id",
        micros("timestamp").alias("_us"),
        F.col("context_session_id").alias("_donor_sid"),
    )
    home = F.floor(F.col("_us") / width_us)
    reach = F.array(
        home,
        F.when(F.col("_us") - home * width_us < limit_us, home - 1),
        F.when((home + 1) * width_us - F.col("_us") < limit_us, home + 1),
    )
    donor_rows = donors.select(
        *[F.lit(None).cast(views.schema[c].dataType).alias(c) if c != "anonymous_id" else F.col(c) for c in VIEW_COLUMNS],
        "_us",
        F.explode(F.filter(reach, lambda b: b.isNotNull())).alias("_bucket"),
        F.lit(0).alias("_role"),
        "_donor_sid",
    )

    both = view_rows.unionByName(donor_rows)
    donor = F.when(F.col("_role") == 0, F.struct(F.col("_us").alias("t"), F.col("_donor_sid").alias("s")))
    by_device = Window.partitionBy("anonymous_id", "_bucket")
    running = (Window.unboundedPreceding, Window.currentRow)
    before = by_device.orderBy(F.col("_us").asc(), F.col("_role").asc(), F.col("_donor_sid").desc()).rowsBetween(*running)
    after = by_device.orderBy(F.col("_us").desc(), F.col("_role").asc(), F.col("_donor_sid").desc()).rowsBetween(*running)
    swept = (
        both.withColumn("_back", F.last(donor, ignorenulls=True).over(before))
        .withColumn("_fwd", F.last(donor, ignorenulls=True).over(after))
        .filter(F.col("_role") == 1)
    )
    back_gap = F.col("_us") - F.col("_back.t")
    fwd_gap = F.col("_fwd.t") - F.col("_us")
    chosen = F.when(
        F.col("_back").isNotNull() & (F.col("_fwd").isNull() | (back_gap <= fwd_gap)), F.col("_back")
    ).otherwise(F.col("_fwd"))
    has = chosen.isNotNull() & (F.abs(chosen.getField("t") - F.col("_us")) < limit_us)
    return swept.select(
        *VIEW_COLUMNS,
        "_us",
        "_bucket",
        F.coalesce(has, F.lit(False)).alias("has_neighbour"),
        F.when(has, chosen.getField("s")).alias("neighbour_session_id"),
        F.when(has, F.abs(chosen.getField("t") - F.col("_us"))).alias("_gap_us"),
    )


def repair_sessions(
    log: DataFrame,
    views: DataFrame,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Views with ``session_id_filled``: own id, else the nearest neighbour's, else NULL."""
    marked = _collapse_rank(nearest_donor(log, views, tolerance_seconds, bucket_seconds))
    kept = marked.filter(~F.col("has_neighbour") | (F.col("_rn") == 1)).select(
        *VIEW_COLUMNS, F.coalesce("context_session_id", "neighbour_session_id").alias("session_id_filled")
    )
    return kept.unionByName(_unlocated(views))


def _collapse_rank(marked: DataFrame) -> DataFrame:
    """Rank equal views (same device, bucket, source, name and time) by own session id, user, email, link."""
    same_view = Window.partitionBy("anonymous_id", "_bucket", "source", "event_name", "_us").orderBy(
        F.col("context_session_id").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("email").asc_nulls_last(),
        F.col("branch_link").asc_nulls_last(),
    )
    return marked.withColumn("_rn", F.row_number().over(same_view))


def _unlocated(views: DataFrame) -> DataFrame:
    """Views without a device or a time: never repaired, never collapsed."""
    return views.filter(F.col("anonymous_id").isNull() | F.col("timestamp").isNull()).select(
        *VIEW_COLUMNS, F.col("context_session_id").alias("session_id_filled")
    )


def repair_at_tolerances(log: DataFrame, views: DataFrame, tolerances, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The repair at several tolerances from one sweep.

    One row per view and tolerance: the view columns, ``tolerance_seconds``,
    ``session_id_filled`` (as ``repair_sessions`` would fill it at that
    tolerance), ``repaired`` (the view lacked a session id and has a
    neighbour) and ``kept`` (the row survives the collapse of equal views).
    Keeping the rows where ``kept`` holds gives exactly ``repair_sessions``
    at each tolerance.

    The nearest donor does not depend on the tolerance, only whether it is
    near enough does, and the collapse order of equal views does not depend
    on it either.  So one sweep at the largest tolerance (all candidates of
    a smaller tolerance are then in the view's bucket) finds the nearest
    donor and its distance, and each tolerance only decides which of those
    count.  View rows are repeated per tolerance after the shuffle.
    """
    tolerances = sorted({int(t) for t in tolerances})
    each = F.explode(F.array(*[F.lit(t) for t in tolerances])).alias("tolerance_seconds")
    marked = _collapse_rank(nearest_donor(log, views, tolerances[-1], bucket_seconds))
    near = F.col("has_neighbour") & (F.col("_gap_us") < (F.col("tolerance_seconds") + 1) * MICROS_PER_SECOND)
    located = marked.select("*", each).select(
        *VIEW_COLUMNS,
        "tolerance_seconds",
        F.coalesce("context_session_id", F.when(near, F.col("neighbour_session_id"))).alias("session_id_filled"),
        (F.col("context_session_id").isNull() & near).alias("repaired"),
        (~near | (F.col("_rn") == 1)).alias("kept"),
    )
    unlocated = _unlocated(views).select(
        *VIEW_COLUMNS, each, "session_id_filled", F.lit(False).alias("repaired"), F.lit(True).alias("kept")
    )
    return located.unionByName(unlocated)


# Reference SQL (DuckDB): brute-force band join instead of the sweep.
SESSION_REPAIR_CTE = """donors AS (
  SELECT anonymous_id, "timestamp" AS d_ts, context_session_id AS d_sid FROM event_log
  WHERE context_session_id IS NOT NULL AND anonymous_id IS NOT NULL AND "timestamp" IS NOT NULL
),
numbered_views AS MATERIALIZED (SELECT *, row_number() OVER () AS vid FROM view_events),
nearest AS (
  SELECT vid, d_sid FROM (
    SELECT v.vid, d.d_sid, row_number() OVER (
      PARTITION BY v.vid ORDER BY abs(epoch_us(d.d_ts) - epoch_us(v."timestamp")), d.d_ts, d.d_sid) AS rk
    FROM numbered_views v JOIN donors d
      ON d.anonymous_id = v.anonymous_id AND abs(epoch_us(d.d_ts) - epoch_us(v."timestamp")) < 121000000
  ) WHERE rk = 1
),
marked AS (
  SELECT v.*, n.d_sid AS neighbour_sid, n.vid IS NOT NULL AS has_nb
  FROM numbered_views v LEFT JOIN nearest n ON n.vid = v.vid
),
session_repair AS (
  SELECT source, event_name, event_value, "timestamp", anonymous_id, context_session_id, user_id, email,
         branch_link, resource_id, COALESCE(context_session_id, neighbour_sid) AS session_id_filled
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, event_name, "timestamp", anonymous_id, has_nb
      ORDER BY context_session_id NULLS LAST, user_id NULLS LAST, email NULLS LAST, branch_link NULLS LAST) AS rn
    FROM marked)
  WHERE NOT has_nb OR rn = 1
)"""
