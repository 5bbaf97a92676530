"""Exact medians without gathering a group's values in one task.

Values are counted per (group, value bucket); a running sum over the small
table of bucket counts tells which bucket holds the middle rank(s).  Only
rows of those buckets are then ranked, each bucket in its own task, and the
middle value (or the mean of the two middle values) is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, bucket_width: float, out: str = "median") -> DataFrame:
    """One row per group with the exact median of ``value_col`` (NULL values ignored)."""
    rows = df.filter(F.col(value_col).isNotNull()).withColumn("_mb", F.floor(F.col(value_col) / bucket_width))
    ordered = Window.partitionBy(*group_cols).orderBy("_mb")
    counts = (
        rows.groupBy(*group_cols, "_mb")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(*group_cols)))
        .withColumn("_lo", F.floor((F.col("_total") + 1) / 2))
        .withColumn("_hi", F.floor(F.col("_total") / 2) + 1)
    )
    def holds(rank: str):
        return (F.col("_before") < F.col(rank)) & (F.col("_before") + F.col("_n") >= F.col(rank))

    needed = counts.filter(holds("_lo") | holds("_hi")).select(*group_cols, "_mb", "_before", "_lo", "_hi")
    ranked = rows.join(needed, [*group_cols, "_mb"], "inner").withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy(*group_cols, "_mb").orderBy(value_col))
    )
    return (
        ranked.filter((F.col("_rank") == F.col("_lo")) | (F.col("_rank") == F.col("_hi")))
        .groupBy(*group_cols)
        .agg(F.avg(F.col(value_col).cast("double")).alias(out))
    )
