"""Numbering rows within a group without funnelling a large group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import MICROS_PER_SECOND, micros

SEQUENCE_BUCKET_SECONDS = 3600
_NULL_TIME_BUCKET = -(2**62)


def number_within(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_breaks: list[Column],
    out: str = "seq",
    bucket_seconds: int = SEQUENCE_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: 1..n within ``key`` ordered by ``time_col`` (NULLs first), then ``tie_breaks``.

    The row number is computed per (key, time bucket) and shifted by the
    row count of the key's earlier buckets.  Each task then sorts one hour
    of one key, however long the key's history, and only the small table of
    per-bucket counts is grouped by the key alone.
    """
    width = bucket_seconds * MICROS_PER_SECOND
    bucket = F.coalesce(F.floor(micros(time_col) / width), F.lit(_NULL_TIME_BUCKET))
    tagged = df.withColumn("_sb", bucket)
    local = Window.partitionBy(key, "_sb").orderBy(F.col(time_col).asc_nulls_first(), *tie_breaks)
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    earlier = Window.partitionBy(key).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(key, "_sb")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    return (
        numbered.join(offsets, [key, "_sb"], "inner")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_sb", "_local", "_offset")
    )
