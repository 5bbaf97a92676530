"""Running totals within a key without funnelling a busy key into one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import MICROS_PER_SECOND, micros

BUCKET_SECONDS = 86400


def running_within(
    rows: DataFrame, key: str, time: str, ties: list[Column], totals: dict[str, tuple[Callable, str]], backwards: bool = False,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add running ``totals`` over the rows of ``key`` up to and including the current one.

    Rows run by ``time``, then ``ties``; ``backwards`` runs from the last
    time to the first (``ties`` then state the order wanted there).  A total
    is an aggregate function that merges its own results (``F.sum``,
    ``F.min``, ``F.max``) and the column it takes.  ``time`` is never NULL.

    Each task sorts one day of one key.  A small table of totals per day
    carries them over to the days that follow.
    """
    first = F.col(time).desc() if backwards else F.col(time).asc()
    day = F.floor(micros(time) / (bucket_seconds * MICROS_PER_SECOND))
    dated = rows.withColumn("_day", day)
    days = Window.partitionBy(key).orderBy(F.desc("_day") if backwards else F.asc("_day"))
    within = Window.partitionBy(key, "_day").orderBy(first, *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = dated.groupBy(key, "_day").agg(*[f(c).alias(f"_{name}") for name, (f, c) in totals.items()])
    carried = per_day.select(
        key, "_day", *[f(f"_{name}").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_{name}") for name, (f, _) in totals.items()]
    )
    both = dated.withColumns({name: f(c).over(within) for name, (f, c) in totals.items()}).join(carried, [key, "_day"])
    merge = {F.sum: lambda a, b: F.coalesce(a + b, a, b), F.min: F.least, F.max: F.greatest}
    merged = {name: merge[f](F.col(name), F.col(f"_{name}")) for name, (f, _) in totals.items()}
    return both.withColumns(merged).drop("_day", *[f"_{name}" for name in totals])
