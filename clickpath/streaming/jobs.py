"""Streaming jobs: ingest, live step users, live session bounds, purchase attribution, hourly counts.

``ingest_event_log`` reads the three event tables as file streams and appends
each message once to an event log table.  Spark keeps the ids of all messages
as state on the executors' disks, so a repeated delivery is known however late
it comes, and no row is dropped for being late.

The live reports follow that log as a stream of its own.  Each micro-batch
stores partial sums in a partition with the batch's number, so a batch that
runs again after a stop counts once.

``trigger`` defaults to ``availableNow`` (process everything present, then
stop); pass for example ``{"processingTime": "1 minute"}`` to keep running.
A report that keeps running expects ``ingest_event_log`` to run beside it with
the same ``output``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import seconds_between
from clickpath.functions.rules import step_label
from clickpath.operators.events import DELIVERIES_CTE, EVENT_LOG_CTE, VIEW_EVENTS_CTE
from clickpath.operators.repair import SESSION_REPAIR_CTE
from clickpath.operators.sessions import SESSIONS_CTE
from clickpath.plans import pipeline as pl
from clickpath.plans.core import output_path, with_ctes
from clickpath.plans.incremental import sessions_for
from clickpath.sources.stored import ensure_folder, materialize, write_and_read, write_batch
from clickpath.streaming.sources import stream_deliveries, stream_raw

AVAILABLE_NOW = {"availableNow": True}
#: Keeps state on disk instead of in memory, since it grows with the number of messages.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(stream: DataFrame, name: str, base: str, trigger: dict | None):
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = stream.writeStream.option("checkpointLocation", os.path.join(base, "_checkpoints", name))
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def _stops(trigger: dict | None) -> bool:
    return trigger is None or "availableNow" in trigger


def ingest_event_log(spark: SparkSession, folder: str, output: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Stream the three event tables into one event log table that holds every message once."""
    base = output_path(spark, output, "streams", folder)
    path = ensure_folder(spark, os.path.join(base, "event_log"))
    stream = stream_deliveries(spark, pl.tables_in(spark, folder))
    log = _start(stream.dropDuplicates(["table_name", "id"]), "event_log", base, trigger).option("compression", "zstd")
    log.format("parquet").start(path).awaitTermination()
    return spark.read.schema(stream.schema).parquet(path)


def _rollup(
    spark: SparkSession, folder: str, output: str | None, trigger: dict | None, name: str, shape, grain: list[str],
    measures: dict[str, tuple[Column, Column]],
) -> DataFrame:
    """Follow the event log and keep ``measures`` up to date per ``grain``.

    ``shape`` turns log rows into the rows to count.  Each measure has an
    aggregate over those rows and one that merges partial values.
    """
    base = output_path(spark, output, "streams", folder)
    if _stops(trigger):
        ingest_event_log(spark, folder, output)
    schema = stream_deliveries(spark, pl.tables_in(spark, folder)).schema
    stream = spark.readStream.schema(schema).parquet(ensure_folder(spark, os.path.join(base, "event_log")))
    path = ensure_folder(spark, os.path.join(base, name))

    def partial(rows: DataFrame) -> DataFrame:
        return shape(rows).groupBy(*grain).agg(*[first.alias(m) for m, (first, _) in measures.items()])

    _start(stream, name, base, trigger).foreachBatch(lambda rows, number: write_batch(partial(rows), path, number)).start().awaitTermination()
    stored = spark.read.schema(partial(spark.createDataFrame([], schema)).schema).parquet(path)
    return stored.groupBy(*grain).agg(*[merge.alias(m) for m, (_, merge) in measures.items()])


def live_step_users(spark: SparkSession, folder: str, output: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Keep distinct users and distinct events per onboarding step label up to date as events stream in."""
    def labelled(log: DataFrame) -> DataFrame:
        source = F.when(F.col("table_name") == "presses", "press").otherwise("view")
        rows = log.withColumns({"event_name": F.lower("name"), "event_value": F.col("value"), "source": source})
        return rows.filter(F.col("event_name").like("%onboarding%")).withColumn("step_label", step_label())

    events = {"events": (F.count(F.lit(1)), F.sum("events"))}
    counted = _rollup(spark, folder, output, trigger, "step_users", labelled, ["step_label", "user_id"], events)
    return counted.groupBy("step_label").agg(F.count_distinct("user_id").alias("users"), F.sum("events").alias("events"))


def live_session_bounds(spark: SparkSession, folder: str, output: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Maintain per client session its first and last time, event and view counts, and devices."""
    is_view = F.col("table_name").isin("page_views", "screen_views")
    measures = {
        "first_at": (F.min("timestamp"), F.min("first_at")),
        "last_at": (F.max("timestamp"), F.max("last_at")),
        "events": (F.count(F.lit(1)), F.sum("events")),
        "views": (F.count_if(is_view), F.sum("views")),
    }
    counted = _rollup(
        spark, folder, output, trigger, "session_bounds", lambda log: log.filter(F.col("context_session_id").isNotNull()),
        ["context_session_id", "anonymous_id"], measures,
    )
    return counted.groupBy("context_session_id").agg(
        *[merge.alias(m) for m, (_, merge) in measures.items()], F.count_distinct("anonymous_id").alias("devices")
    )


def live_hourly_event_counts(spark: SparkSession, folder: str, output: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Distinct events and devices per table and event-time hour; hours keep updating for late rows."""
    def timed(log: DataFrame) -> DataFrame:
        return log.filter(F.col("timestamp").isNotNull()).withColumn("hour_start", F.date_trunc("hour", "timestamp"))

    keys = ["table_name", "hour_start"]
    events = {"events": (F.count(F.lit(1)), F.sum("events"))}
    counted = _rollup(spark, folder, output, trigger, "hourly_counts", timed, [*keys, "anonymous_id"], events)
    return counted.groupBy(*keys).agg(F.sum("events").alias("events"), F.count_distinct("anonymous_id").alias("devices"))


def live_purchase_attribution(spark: SparkSession, folder: str, output: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Attribute streamed access purchases to repaired sessions by session id.

    Purchases are stored once each and stay candidates: a purchase that came
    before its session is matched once the session exists, a session whose
    start moves gives its purchases a new distance, and one that vanishes
    takes its matches along.  Only sessions that purchases name are built.
    Matching follows the stream when it stops, or every micro-batch when it
    keeps running.
    """
    base = output_path(spark, output, "streams", folder)
    tables = pl.tables_in(spark, folder)
    path = ensure_folder(spark, os.path.join(base, "purchases"))
    stream = stream_raw(spark, tables, "ticket_purchases").filter(
        (F.col("resource_type") == "access") & F.col("context_session_id").isNotNull()
    )

    def attribute() -> DataFrame:
        purchases = spark.read.schema(stream.schema).parquet(path)
        ids = materialize(purchases.select(F.col("context_session_id").alias("session_id")).distinct(), "purchase_sessions")
        rows = purchases.join(sessions_for(spark, tables, ids), F.col("context_session_id") == F.col("session_id")).select(
            F.col("id").alias("buy_ticket_id"), "session_id", purchases["timestamp"].alias("buy_timestamp"),
            seconds_between("session_start", "timestamp").alias("seconds_after_start"),
        )
        return write_and_read(rows, os.path.join(base, "purchase_attribution"))

    def sink(batch: DataFrame, number: int) -> None:
        write_batch(batch, path, number)
        if not _stops(trigger):
            attribute()

    _start(stream.dropDuplicates(["id"]), "purchases", base, trigger).foreachBatch(sink).start().awaitTermination()
    return attribute()


STREAMING_SESSION_BOUNDS_SQL = with_ctes(DELIVERIES_CTE) + """SELECT context_session_id, min("timestamp") AS first_at,
  max("timestamp") AS last_at, count(DISTINCT (table_name, id)) AS events,
  count(DISTINCT (table_name, id)) FILTER (WHERE table_name IN ('page_views', 'screen_views')) AS views,
  count(DISTINCT anonymous_id) AS devices
FROM deliveries WHERE context_session_id IS NOT NULL GROUP BY 1"""

STREAMING_PURCHASE_ATTRIBUTION_SQL = with_ctes(EVENT_LOG_CTE, VIEW_EVENTS_CTE, SESSION_REPAIR_CTE, SESSIONS_CTE) + """SELECT DISTINCT
  p.id AS buy_ticket_id, s.session_id, p."timestamp" AS buy_timestamp,
  (epoch_us(p."timestamp") - epoch_us(s.session_start)) / 1e6 AS seconds_after_start
FROM ticket_purchases p JOIN sessions s ON s.session_id = p.context_session_id
WHERE p.resource_type = 'access'"""

STREAMING_HOURLY_EVENT_COUNTS_SQL = with_ctes(DELIVERIES_CTE) + """SELECT table_name, date_trunc('hour', "timestamp") AS hour_start,
  count(DISTINCT id) AS events, count(DISTINCT anonymous_id) AS devices
FROM deliveries WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""
