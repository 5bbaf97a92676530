"""Funnel arithmetic: distinct users per step, conversion and drop-off.

A step's users are the distinct non-NULL raw ``user_id`` among rows with
its label; the funnel is not sequential, so conversion can exceed 100 and
drop-off can be negative.  Listed steps with no rows are skipped rather
than zero-filled, and "first" and "previous" refer to steps present.

Counting distinct users is the only heavy step and Spark runs it as a
two-level aggregation (by step and user, then by step), so it spreads over
the cluster however the rows are skewed.  The funnel windows see at most
one row per listed step per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import percent_or_special, round_one_decimal, step_display_name
from clickpath.functions.rules import ONBOARDING_STEPS, STEP_PREFIX

FUNNEL_COLUMNS = ["step_order", "step", "users", "conversion_rate", "drop_off", "drop_off_pct"]


def step_users(rows: DataFrame, label: str = "event_category_ordered", user: str = "user_id", group_by=()) -> DataFrame:
    """Distinct non-NULL users per non-NULL label (0 when a label has rows but no user)."""
    return (
        rows.filter(F.col(label).isNotNull())
        .groupBy(*group_by, F.col(label).alias("step_label"))
        .agg(F.count_distinct(F.col(user)).alias("users"))
    )


def step_users_ranked(rows: DataFrame) -> DataFrame:
    """Step counts, largest first, ties by label."""
    return step_users(rows).orderBy(F.col("users").desc(), F.col("step_label").asc())


def listed_steps(counts: DataFrame, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX) -> DataFrame:
    """Keep listed steps present in ``counts``; add ``step_order`` (1-based list position) and ``step``."""
    labels = F.array(*[F.lit(prefix + s) for s in steps])
    return (
        counts.withColumn("step_order", F.array_position(labels, F.col("step_label")))
        .filter(F.col("step_order") > 0)
        .withColumn("step", step_display_name("step_label", prefix))
    )


def funnel_conversion(counts: DataFrame, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX, group_by=()) -> DataFrame:
    """Listed steps with conversion from the first present step (per group)."""
    present = listed_steps(counts, steps, prefix)
    ordered = Window.partitionBy(*group_by).orderBy("step_order")
    first_users = F.first("users").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return present.select(
        *group_by,
        F.col("step_order").cast("long").alias("step_order"),
        "step",
        F.col("users").cast("long").alias("users"),
        round_one_decimal(percent_or_special(F.col("users"), first_users, float("nan"))).alias("conversion_rate"),
    )


def funnel_with_drop_off(counts: DataFrame, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX, group_by=()) -> DataFrame:
    """Conversion plus drop-off from the previous present step (0 on the first)."""
    conv = funnel_conversion(counts, steps, prefix, group_by)
    ordered = Window.partitionBy(*group_by).orderBy("step_order")
    previous = F.lag("users").over(ordered)
    drop = F.coalesce(previous - F.col("users"), F.lit(0)).cast("long")
    return conv.select(
        *group_by,
        "step_order",
        "step",
        "users",
        "conversion_rate",
        drop.alias("drop_off"),
        F.when(previous.isNull(), F.lit(0.0)).otherwise(percent_or_special(drop, previous, 0.0)).alias("drop_off_pct"),
    )


def onboarding_funnel(journey: DataFrame, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX, group_by=()) -> DataFrame:
    """The dashboard funnel from journey rows (optionally per group)."""
    labels = [prefix + s for s in steps]
    rows = journey.filter(F.col("event_category_ordered").isin(*labels))
    return funnel_with_drop_off(step_users(rows, group_by=group_by), steps, prefix, group_by)
