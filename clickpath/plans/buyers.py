"""How long new devices take to buy, and which referral links bring buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import MICROS_PER_SECOND, micros
from clickpath.operators.attribution import ACCESS
from clickpath.operators.running import running_within
from clickpath.plans import pipeline as pl
from clickpath.sources.schemas import EVENT_TABLES
from clickpath.sources.stored import materialize
from clickpath.sources.tables import read_raw

DAY_MICROS = 86400 * MICROS_PER_SECOND


def purchase_curve(seen: DataFrame, bought: DataFrame, end: DataFrame) -> DataFrame:
    """Share of devices that have bought within so many days of their start, as a product-limit estimate.

    ``seen`` has a row per event and ``bought`` one per purchase
    (``anonymous_id``, ``received_at``); the one row of ``end`` says until
    when devices were observed.  A device that never bought counts as at risk
    up to its day at that end, so devices seen only lately don't lower the
    share.  Devices without a start time are left out.
    """
    starts = seen.filter("anonymous_id IS NOT NULL").groupBy("anonymous_id").agg(F.min("received_at").alias("start"))
    buys = bought.groupBy("anonymous_id").agg(F.min("received_at").alias("buy"))
    last = F.coalesce("buy", end.scalar())
    day = F.greatest(F.floor((micros(last) - micros("start")) / DAY_MICROS), F.lit(0))
    devices = starts.filter("start IS NOT NULL").join(buys, "anonymous_id", "left")
    leaving = devices.groupBy(day.alias("day")).agg(F.count("*").alias("devices"), F.count("buy").alias("buyers"))
    days = leaving.agg(F.max("day").alias("last")).filter("last IS NOT NULL").select(F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("day"))
    # From here on there is one row per day.
    later = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = days.join(leaving, "day", "left").select(
        "day", F.sum("devices").over(later).alias("at_risk"), F.coalesce("buyers", F.lit(0)).alias("buyers")
    )
    return counted.withColumn("bought_share", 1 - F.product(1 - F.col("buyers") / F.col("at_risk")).over(so_far))


def first_purchase_curve(spark: SparkSession, folder: str, resource_type: str = ACCESS) -> DataFrame:
    """Per day since a device was first seen: devices still at risk, buyers, and the share that has bought by then.

    Times are those at which rows were received, since device clocks can be
    wrong.
    """
    tables = pl.tables_in(spark, folder)
    columns = ["anonymous_id", "received_at"]
    views, screens, presses = (read_raw(spark, tables, name).select(columns) for name in EVENT_TABLES)
    seen = views.unionByName(screens).unionByName(presses)
    purchases = read_raw(spark, tables, "ticket_purchases")
    end = seen.unionByName(purchases.select(columns)).agg(F.max("received_at").alias("end"))
    return purchase_curve(seen, purchases.filter(F.col("resource_type") == resource_type), end)


def link_credit(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """Credit of each link for the purchases of devices that had arrived by it.

    ``touches`` has ``anonymous_id``, ``branch_link`` and ``timestamp``,
    ``purchases`` one row per purchase with ``anonymous_id`` and
    ``timestamp``; none of them is NULL.

    Purchases and touches of a device are never paired.  A link earns part of
    every purchase after its first touch, so running totals over the device's
    purchases, from the last to the first, give its linear credit.
    """
    touches = materialize(touches.select("anonymous_id", "branch_link", "timestamp").distinct(), "link_touches")
    firsts = touches.groupBy("anonymous_id", "branch_link").agg(F.min("timestamp").alias("timestamp")).withColumn("links", F.lit(1))
    bought = purchases.select("anonymous_id", "timestamp", F.lit(1).alias("bought"))

    rows = firsts.unionByName(bought, allowMissingColumns=True)
    rows = running_within(rows, "anonymous_id", "timestamp", [F.col("bought").asc_nulls_first()], {"earning": (F.sum, "links")})
    credited = rows.filter("earning > 0").withColumn("part", F.col("bought") / F.col("earning"))
    later = {"purchases": (F.sum, "bought"), "linear": (F.sum, "part")}
    credited = running_within(credited, "anonymous_id", "timestamp", [F.col("bought").desc_nulls_last()], later, backwards=True)
    earned = credited.filter("links = 1 AND purchases > 0")

    tied = firsts.groupBy("anonymous_id", "timestamp").agg(F.count("*").alias("tied"))
    earliest = tied.groupBy("anonymous_id").agg(F.min_by("tied", "timestamp").alias("tied"), F.min("timestamp").alias("timestamp"))
    first_touch = earned.join(earliest, ["anonymous_id", "timestamp"]).select("branch_link", (F.col("purchases") / F.col("tied")).alias("first_touch"))

    instants = touches.groupBy("anonymous_id", "timestamp").agg(F.count("*").alias("tied")).withColumn("touched", F.col("timestamp"))
    rows = instants.unionByName(bought, allowMissingColumns=True)
    rows = running_within(rows, "anonymous_id", "timestamp", [F.col("bought").asc_nulls_first()], {"latest": (F.max, "touched")})
    latest = rows.filter("bought = 1 AND latest IS NOT NULL").groupBy("anonymous_id", F.col("latest").alias("timestamp")).agg(F.count("*").alias("bought"))
    latest = latest.join(instants, ["anonymous_id", "timestamp"]).select("anonymous_id", "timestamp", (F.col("bought") / F.col("tied")).alias("last_touch"))
    last_touch = touches.join(latest, ["anonymous_id", "timestamp"]).select("branch_link", "last_touch")

    parts = earned.select("branch_link", "purchases", "linear")
    parts = parts.unionByName(first_touch, allowMissingColumns=True).unionByName(last_touch, allowMissingColumns=True)
    return parts.groupBy("branch_link").agg(
        F.sum("purchases").alias("purchases"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("first_touch", "last_touch", "linear")]
    )


def purchase_link_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Per referral link, the access purchases it helped to bring and its credit for them in three ways.

    ``first_touch`` credits the link by which the device arrived first,
    ``last_touch`` the latest one before the purchase, ``linear`` all of them
    in equal parts.  Links tied for first or latest share equally.
    """
    tables = pl.tables_in(spark, folder)
    complete = "anonymous_id IS NOT NULL AND timestamp IS NOT NULL"
    touches = pl.event_log(spark, tables).filter(f"branch_link IS NOT NULL AND {complete}")
    purchases = pl.access_purchases(spark, tables).filter(complete).groupBy("id").agg(F.min(F.struct("timestamp", "anonymous_id")).alias("p"))
    return link_credit(touches, purchases.select("p.*"))
