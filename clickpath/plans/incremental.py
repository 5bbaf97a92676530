"""Incremental maintenance of the session table and the stored journey.

New rows are those the collector received after a point in time
(``received_at``).  A new row can change a session in only a few ways:
its own session id gains a row; a purchase attaches to a session; or a new
event re-decides the session-id repair of views on its device that are at
most the repair's tolerance away, moving them between sessions.  The id such
a view has or gets is its own or that of an event within the tolerance.  So
the *affected* sessions are among

* session ids carried by new events or new purchases,
* session ids carried by events within twice the tolerance of a new event of
  the same device, and
* for new purchases without a session id, all that their devices carry.

Affected sessions are built anew from the events that can matter to them:
those within twice the tolerance of one that carries the id.  Both searches
take whole hours of a device.  The sessions replace the stored rows of the
same ids; every other stored row stays.  The result equals a full rebuild,
and merging the same rows again changes nothing.  It is written whole to a
place of its own, so readers of the old table aren't disturbed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import MICROS_PER_SECOND, micros
from clickpath.operators import events as ev
from clickpath.operators.repair import BUCKET_SECONDS, TOLERANCE_SECONDS, repair_sessions
from clickpath.operators.sessions import build_sessions
from clickpath.plans import pipeline as pl
from clickpath.plans.core import output_path
from clickpath.sources.stored import materialize, merged, write_and_read
from clickpath.sources.tables import TableLocations, read_raw

SESSION_KEY = ["session_id"]


def _hour(us: Column) -> Column:
    return F.floor(us / (BUCKET_SECONDS * MICROS_PER_SECOND))


def _hours_near(events: DataFrame) -> DataFrame:
    """Distinct (``anonymous_id``, ``_hour``) within twice the repair's tolerance of ``events``, written once."""
    us, reach = micros("timestamp"), 2 * (TOLERANCE_SECONDS + 1) * MICROS_PER_SECOND
    placed = events.filter(F.col("anonymous_id").isNotNull() & F.col("timestamp").isNotNull())
    hours = placed.select("anonymous_id", _hour(us - reach).alias("_from"), _hour(us + reach).alias("_to")).distinct()
    return materialize(hours.select("anonymous_id", F.explode(F.sequence("_from", "_to")).alias("_hour")).distinct(), "hours")


def _in_hours(log: DataFrame, hours: DataFrame) -> DataFrame:
    """Rows of ``log`` in the given hours of their devices.

    Most changes lie in a few days.  The list of these days, which the
    calendar bounds, drops other rows before any are shuffled.
    """
    day = F.floor(F.col("_hour") / 24)
    placed = log.withColumn("_hour", _hour(micros("timestamp"))).withColumn("_day", day)
    recent = placed.join(F.broadcast(hours.select(day.alias("_day")).distinct()), "_day", "left_semi")
    return recent.join(hours, ["anonymous_id", "_hour"], "left_semi").select(*log.columns)


def _carried(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("context_session_id").alias("session_id"))


def affected_sessions(spark: SparkSession, tables: TableLocations, since: str, with_purchases: bool = True) -> DataFrame:
    """Distinct ``session_id`` of all sessions that rows received after ``since`` can change, and of some near them.

    Purchases change journey rows but no session row; ``with_purchases``
    tells whether theirs count.
    """
    after = F.col("received_at") > F.lit(since).cast("timestamp")
    log, fresh_events = pl.event_log(spark, tables), ev.read_deliveries(spark, tables).filter(after)
    ids = _carried(fresh_events).unionByName(_carried(_in_hours(log, _hours_near(fresh_events))))
    if with_purchases:
        fresh_buys = read_raw(spark, tables, "ticket_purchases").filter(after)
        devices = fresh_buys.filter(F.col("context_session_id").isNull()).select("anonymous_id").distinct()
        ids = ids.unionByName(_carried(fresh_buys)).unionByName(_carried(log.join(devices, "anonymous_id", "left_semi")))
    return ids.filter(F.col("session_id").isNotNull()).distinct()


def sessions_for(spark: SparkSession, tables: TableLocations, ids: DataFrame) -> DataFrame:
    """Session rows of the given ids, built only from events that can matter to them."""
    log, keys = pl.event_log(spark, tables), ids.select(F.col("session_id").alias("context_session_id"))
    placed = F.col("anonymous_id").isNotNull() & F.col("timestamp").isNotNull()
    near = _in_hours(log, _hours_near(log.join(keys, "context_session_id", "left_semi")))
    unplaced = log.filter(~placed).join(keys, "context_session_id", "left_semi").select(*log.columns)
    rows = materialize(near.unionByName(unplaced), "events_to_repair")
    found = build_sessions(repair_sessions(rows, ev.view_events(rows))).join(ids, "session_id", "left_semi")
    return materialize(found, "rebuilt_sessions")


def merge_sessions(spark: SparkSession, tables: TableLocations, stored: DataFrame, since: str) -> DataFrame:
    """The session table ``stored``, brought up to date with rows received after ``since`` (up to ``tables.received_until``)."""
    ids = materialize(affected_sessions(spark, tables, since, with_purchases=False), "affected_sessions")
    return merged(stored, sessions_for(spark, tables, ids), SESSION_KEY, replace=ids)


def refresh_journey(spark: SparkSession, tables: TableLocations, stored: DataFrame, since: str) -> DataFrame:
    """The journey ``stored``, with the sessions that rows received after ``since`` affect built anew."""
    ids = materialize(affected_sessions(spark, tables, since), "affected_sessions")
    return merged(stored, pl.user_journey(spark, tables, session_table=sessions_for(spark, tables, ids)), SESSION_KEY, replace=ids)


JOURNEY_CUTOFF = "2026-11-01 00:00:00"
SESSION_BATCH_ENDS = ("2026-09-16 00:00:00", "2026-10-01 00:00:00", "2026-10-16 00:00:00",
                      "2026-11-01 00:00:00", "2026-11-16 00:00:00")


def journey_incremental_refresh(
    spark: SparkSession, folder: str, cutoff: str = JOURNEY_CUTOFF, output: str | None = None
) -> DataFrame:
    """Store the journey as of ``cutoff``, then refresh it with every row received later."""
    tables = pl.tables_in(spark, folder)
    store = output_path(spark, output, "journey_refresh", folder)
    stored = write_and_read(pl.user_journey(spark, tables.as_of(cutoff)), os.path.join(store, "before"))
    return write_and_read(refresh_journey(spark, tables, stored, cutoff), os.path.join(store, "after"))


def session_table_merge(
    spark: SparkSession, folder: str, batch_ends: tuple[str, ...] = SESSION_BATCH_ENDS, output: str | None = None
) -> DataFrame:
    """Build the session table from rows received by the first of ``batch_ends``, then merge each later range in turn."""
    tables = pl.tables_in(spark, folder)
    store = output_path(spark, output, "session_merges", folder)
    stored = write_and_read(pl.sessions(spark, tables.as_of(batch_ends[0])), os.path.join(store, "0"))
    for number, (since, until) in enumerate(zip(batch_ends, (*batch_ends[1:], None)), 1):
        stored = write_and_read(merge_sessions(spark, tables.as_of(until), stored, since), os.path.join(store, str(number)))
    return stored
