"""Time that sessions spend on each onboarding step, on the web site and in the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import MICROS_PER_SECOND, micros
from clickpath.functions.rules import step_label
from clickpath.operators.events import VIEW_SOURCES
from clickpath.operators.funnel import listed_steps
from clickpath.operators.journey import lowered_log
from clickpath.operators.quantiles import exact_median
from clickpath.plans import pipeline as pl

HOUR_MICROS = 3600 * MICROS_PER_SECOND


def time_to_next(views: DataFrame, key: list[str]) -> DataFrame:
    """``key``, ``timestamp`` and ``micros`` until the next later timestamp of the key; the last one has no row.

    Each task sorts an hour of one key.  The last time of an hour takes the
    first one of the key's next hour from a table with a row per hour.
    """
    times = views.select(*key, "timestamp").distinct().withColumn("hour", F.floor(micros("timestamp") / HOUR_MICROS))
    hours = times.groupBy(*key, "hour").agg(F.min("timestamp").alias("first"))
    hours = hours.select(*key, "hour", F.lead("first").over(Window.partitionBy(*key).orderBy("hour")).alias("after"))
    following = F.lead("timestamp").over(Window.partitionBy(*key, "hour").orderBy("timestamp"))
    timed = times.withColumn("following", following).join(hours, [*key, "hour"])
    later = F.coalesce("following", "after")
    return timed.select(*key, "timestamp", (micros(later) - micros("timestamp")).alias("micros")).filter("micros IS NOT NULL")


def step_dwell_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and onboarding step: sessions with a time on it, and the median of those times in seconds.

    A view lasts until the session's next later view on the same source.
    Views of one step at one time count once, so repeated rows change nothing.
    """
    key = ["source", "context_session_id"]
    log = pl.event_log(spark, pl.tables_in(spark, folder)).filter(F.col("source").isin(*VIEW_SOURCES))
    log = log.filter("timestamp IS NOT NULL AND context_session_id IS NOT NULL")
    labelled = listed_steps(lowered_log(log).withColumn("step_label", step_label())).select(*key, "timestamp", "step_order", "step").distinct()
    spent = labelled.join(time_to_next(log, key), [*key, "timestamp"]).groupBy(*key, "step_order", "step")
    spent = spent.agg((F.sum("micros") / MICROS_PER_SECOND).alias("seconds"))
    step = ["source", "step_order", "step"]
    medians = exact_median(spent, step, "seconds", bucket_width=1.0, out="median_seconds")
    return spent.groupBy(*step).agg(F.count("*").alias("sessions")).join(medians, step).select(
        "source", F.col("step_order").cast("long").alias("step_order"), "step", "sessions", "median_seconds"
    )
