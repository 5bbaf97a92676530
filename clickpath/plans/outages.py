"""Periods in which tracking of a page, screen or press broke down.

Every hour of a name is compared with the same hour of the days around it.
Hours with far fewer devices than that are joined to one period, and a period
counts once so many devices are missing that chance is no explanation.  A
quiet night is no outage, since other nights are just as quiet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import normalised_path
from clickpath.operators.events import read_deliveries
from clickpath.plans import pipeline as pl

HOUR_SECONDS = 3600
#: Days before and after an hour that it is compared with.
AROUND_DAYS = 14
#: An hour is low below this share of the devices expected.
LOW_SHARE = 0.25
#: Hours with fewer devices expected, as at night, don't end a period.
TELLING_DEVICES = 5
#: Devices expected in a period, at least.  So few seen by chance: under one in a million.
LEAST_EXPECTED = 30
#: A client time is trusted if the row was received within so many days of it.
LATEST_DAYS = 7


def hourly_devices(events: DataFrame) -> DataFrame:
    """``source``, ``name``, ``hour`` (since the epoch) and ``devices`` for names with a device an hour on average.

    Rarer names can't show an outage within a day.  With them left out, the
    hours filled in between are never more than the devices counted.
    """
    hour = F.floor(F.unix_seconds("timestamp") / HOUR_SECONDS)
    counted = events.groupBy("source", "name", hour.alias("hour")).agg(F.count_distinct("anonymous_id").alias("devices"))
    end = counted.agg(F.max("hour")).scalar()
    names = counted.groupBy("source", "name").agg(F.min("hour").alias("first"), F.sum("devices").alias("all"))
    names = names.withColumn("last", end).filter(F.col("all") > F.col("last") - F.col("first"))
    hours = names.select("source", "name", F.explode(F.sequence("first", "last")).alias("hour"))
    return hours.join(counted, ["source", "name", "hour"], "left").fillna(0, ["devices"])


def find_outages(hours: DataFrame, low_share: float = LOW_SHARE, least_expected: float = LEAST_EXPECTED, around_days: int = AROUND_DAYS) -> DataFrame:
    """Periods of low hours in the output of :func:`hourly_devices`.

    ``hours`` is the length, ``devices`` what was seen and ``expected`` what
    other days suggest; ``still_open`` tells that the period reaches the last
    hour of the data, as it also does when a page was taken down.
    """
    name = ["source", "name"]
    day = F.floor(F.col("hour") / 24)
    same_hour = Window.partitionBy(*name, F.pmod("hour", F.lit(24))).orderBy(day).rangeBetween(-around_days, around_days)
    others = F.count("*").over(same_hour) - 1
    expected = (F.sum("devices").over(same_hour) - F.col("devices")) / F.when(others > 0, others)
    by_hour = Window.partitionBy(*name).orderBy("hour")  # one row per hour, so a few thousand a year
    low = hours.withColumn("expected", expected).withColumn("low", F.col("devices") <= low_share * F.col("expected"))
    normal = ~F.col("low") & (F.col("expected") >= TELLING_DEVICES)
    periods = low.withColumn("period", F.count_if(normal).over(by_hour)).filter(~normal)
    end = hours.agg(F.max("hour")).scalar()
    found = periods.groupBy(*name, "period").agg(
        F.min(F.when(F.col("low"), F.col("hour"))).alias("first"), F.max(F.when(F.col("low"), F.col("hour"))).alias("last"),
        F.sum("devices").alias("devices"), F.sum("expected").alias("expected"),
    )
    time = lambda hour: F.timestamp_seconds(hour * HOUR_SECONDS)
    found = found.filter((F.col("expected") >= least_expected) & (F.col("devices") <= low_share * F.col("expected")))
    return found.select(
        *name, time(F.col("first")).alias("outage_start"), time(F.col("last") + 1).alias("outage_end"),
        (F.col("last") + 1 - F.col("first")).alias("hours"), "devices", F.round("expected", 1).alias("expected"),
        (F.col("last") == end).alias("still_open"),
    )


def tracking_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of every page, screen and press, by normalised name and hour of the event.

    Devices are counted rather than events, so one busy or looping client
    neither hides an outage nor looks like one.  Rows whose client time is
    off by more than a week count nowhere.
    """
    source = F.regexp_replace("table_name", "(_view)?s$|es$", "")
    events = read_deliveries(spark, pl.tables_in(spark, folder)).filter("anonymous_id IS NOT NULL AND name IS NOT NULL")
    trusted = F.abs(F.unix_seconds("received_at") - F.unix_seconds("timestamp")) <= LATEST_DAYS * 24 * HOUR_SECONDS
    return find_outages(hourly_devices(events.filter(trusted).select(source.alias("source"), normalised_path("name").alias("name"), "timestamp", "anonymous_id")))
