"""Feature helpers that stay distributed when one device sends a large share of traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import MICROS_PER_SECOND, micros
from clickpath.sources.stored import materialize

DAY_US = 86400 * MICROS_PER_SECOND


def events_before(markers: DataFrame, events: DataFrame, key: str = "anonymous_id", ts: str = "timestamp") -> DataFrame:
    """For each marker row (``key``, ``ts``, other columns): ``prior_events``, the key's events strictly before ``ts``.

    Markers and events are sorted together per (key, day); a running count
    gives the events earlier that day and a small per-day count table adds
    the days before.  No task holds more than one day of one key.
    """
    ev = events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, micros(ts).alias("_us"), F.lit(0).alias("_m"), F.lit(None).cast("long").alias("_mid")
    )
    mk = markers.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn("_mid", F.monotonically_increasing_id())
    mk = materialize(mk, "markers")
    marks = mk.select(key, micros(ts).alias("_us"), F.lit(1).alias("_m"), "_mid")
    both = ev.unionByName(marks).withColumn("_day", F.floor(F.col("_us") / DAY_US))
    running = Window.partitionBy(key, "_day").orderBy(F.col("_us"), F.col("_m").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = both.withColumn("_before_today", F.sum(1 - F.col("_m")).over(running)).filter(F.col("_m") == 1)
    per_day = (
        ev.withColumn("_day", F.floor(F.col("_us") / DAY_US)).groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"))
    )
    days = (
        marks.select(key, F.floor(F.col("_us") / DAY_US).alias("_day")).distinct()
        .unionByName(per_day.select(key, "_day")).distinct()
        .join(per_day, [key, "_day"], "left")
        .withColumn(
            "_earlier",
            F.coalesce(
                F.sum("_n").over(Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select(key, "_day", "_earlier")
    )
    counts = local.join(days, [key, "_day"], "inner").select(
        "_mid", (F.col("_before_today") + F.col("_earlier")).cast("long").alias("prior_events")
    )
    return mk.join(counts, "_mid", "left").drop("_mid")
