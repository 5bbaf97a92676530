"""Inactivity-based sessions per device.

A new session starts at a device's first event and at every event more than
``gap`` after the previous one.  The work is split by (device, day): within
a day, ``lag`` finds each event's predecessor; the last event time of the
device's previous active day, and the start of the session still open at
the end of it, come from small per-day tables.  No task ever holds more
than one day of one device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import MICROS_PER_SECOND, micros

DAY_SECONDS = 86400


def session_starts(
    events: DataFrame, key: str = "anonymous_id", ts: str = "timestamp", gap_minutes: int = 30,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Events with a device and a time, plus ``session_start``: the start time of the session each belongs to."""
    gap_us = gap_minutes * 60 * MICROS_PER_SECOND
    width = bucket_seconds * MICROS_PER_SECOND
    rows = (
        events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .withColumn("_us", micros(ts))
        .withColumn("_b", F.floor(F.col("_us") / width))
    )
    by_key = Window.partitionBy(key).orderBy("_b")
    days = rows.groupBy(key, "_b").agg(F.max("_us").alias("_last")).withColumn(
        "_prev_last", F.lag("_last").over(by_key)
    ).drop("_last")
    local = Window.partitionBy(key, "_b").orderBy("_us")
    flagged = rows.join(days, [key, "_b"], "inner").withColumn(
        "_prev", F.coalesce(F.lag("_us").over(local), F.col("_prev_last"))
    ).withColumn("_start", F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > gap_us))
    flagged = flagged.withColumn(
        "_local_start",
        F.max(F.when(F.col("_start"), F.col("_us"))).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    open_at_end = (
        flagged.groupBy(key, "_b")
        .agg(F.max(F.when(F.col("_start"), F.col("_us"))).alias("_day_start"))
        .withColumn(
            "_carried",
            F.last("_day_start", ignorenulls=True).over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .drop("_day_start")
    )
    return (
        flagged.join(open_at_end, [key, "_b"], "inner")
        .withColumn("session_start_us", F.coalesce("_local_start", "_carried"))
        .drop("_us", "_b", "_prev_last", "_prev", "_start", "_local_start", "_carried")
    )


def gap_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per derived session: device, first and last time, rows, distinct client session ids."""
    return (
        session_starts(events, gap_minutes=gap_minutes)
        .groupBy("anonymous_id", "session_start_us")
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("context_session_id").alias("client_sessions"),
        )
        .drop("session_start_us")
    )
