"""Jobs over the classified onboarding journey and its funnels.

The journey is the table the dashboard reads.  Funnels count distinct
signed-in users per listed onboarding step; the grouped variants compute
the same funnel separately per day, platform, arrival kind or cohort week,
so one plan serves every group at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.columns import monday_week, round_one_decimal, utc_date
from clickpath.functions.rules import ONBOARDING_STEPS, STEP_PREFIX, step_label, step_labels
from clickpath.operators import funnel as fn
from clickpath.operators import journey as jn
from clickpath.plans import pipeline as pl
from clickpath.plans.core import access_sessions, output_path
from clickpath.sources.stored import is_complete, materialize, write_and_read

APPROX_RELATIVE_SD = 0.01


def _journey(spark: SparkSession, folder: str) -> DataFrame:
    return pl.user_journey(spark, pl.tables_in(spark, folder))


def _steps(spark: SparkSession, folder: str) -> DataFrame:
    return pl.journey_steps(spark, pl.tables_in(spark, folder))


def build_user_journey(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The sequenced, classified onboarding journey, written ordered by session and sequence."""
    ordered = _journey(spark, folder).orderBy("session_id", "event_sequence")
    return write_and_read(ordered, output_path(spark, output, "user_journey", folder))


def load_journey(spark: SparkSession, folder: str, location: str | None = None, recompute: bool = False) -> DataFrame:
    """The stored journey when complete and not asked to recompute; else rebuild, store and return it.

    A table counts as stored only after its write committed, so a run
    stopped mid-write is redone by the next run.
    """
    path = location or output_path(spark, None, "journey_store", folder)
    if not recompute and is_complete(spark, path):
        return spark.read.parquet(path).select(*jn.JOURNEY_COLUMNS)
    ordered = _journey(spark, folder).orderBy("session_id", "event_sequence")
    return write_and_read(ordered, path).select(*jn.JOURNEY_COLUMNS)


def journey_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of journey rows, fan-out included."""
    return _steps(spark, folder).agg(F.count(F.lit(1)).alias("rows"))


def journey_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` journey rows by session and sequence.

    Only the journey of the ``n`` first sessions is built, as each session
    with an onboarding event has a row.
    """
    tables = pl.tables_in(spark, folder)
    sessions = pl.materialized_sessions(spark, tables)
    events = jn.lowered_log(pl.event_log(spark, tables), jn.ONBOARDING_LIKE).select(F.col("context_session_id").alias("session_id"), "anonymous_id")
    first = events.join(sessions, ["session_id", "anonymous_id"], "left_semi").select("session_id").distinct().orderBy("session_id").limit(n)
    few = materialize(sessions.join(F.broadcast(first), "session_id", "left_semi"), "first_sessions")
    return pl.user_journey(spark, tables, session_table=few).orderBy("session_id", "event_sequence").limit(n)


def stage_events(spark: SparkSession, folder: str, stage: int = 1) -> DataFrame:
    """Journey rows of one stage number (default 1, onboarding)."""
    return _journey(spark, folder).filter(F.col("event_category_ordered_numbered") == stage)


def step_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct signed-in users per step label, largest first."""
    return fn.step_users_ranked(_steps(spark, folder))


def funnel_conversion(spark: SparkSession, folder: str, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX) -> DataFrame:
    """Listed steps present, with conversion from the first present step."""
    return fn.funnel_conversion(fn.step_users(_steps(spark, folder)), steps, prefix)


def onboarding_funnel(spark: SparkSession, folder: str, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX) -> DataFrame:
    """Users, conversion and drop-off per listed onboarding step, from the journey."""
    return fn.onboarding_funnel(_steps(spark, folder), steps, prefix)


def dashboard_funnel(spark: SparkSession, folder: str, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX) -> DataFrame:
    """The dashboard's funnel straight from the raw tables.

    Purchases, export rows and link creators only repeat journey rows, and
    repeats change no distinct count, so the funnel needs just the
    onboarding events of resolved sessions: a semi-join of the labelled log
    against the sessions on (session id, representative device).  Events
    are labelled and cut to the listed steps before that join, so the
    shuffle carries only funnel rows.
    """
    return fn.funnel_with_drop_off(fn.step_users(_funnel_rows(spark, folder, steps, prefix)), steps, prefix)


def labelled_step_rows(spark: SparkSession, tables, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX) -> DataFrame:
    """Onboarding events of the listed steps that carry a session id and a device, labelled by step.

    Columns ``context_session_id``, ``anonymous_id``, ``user_id``,
    ``timestamp`` and ``event_category_ordered``.  Events are labelled and cut to the listed
    steps before any join, so later shuffles carry only funnel rows.
    """
    labels = step_labels(steps, prefix)
    log = jn.lowered_log(pl.event_log(spark, tables), jn.ONBOARDING_LIKE)
    return (
        log.filter(F.col("context_session_id").isNotNull() & F.col("anonymous_id").isNotNull())
        .withColumn("event_category_ordered", step_label())
        .filter(F.col("event_category_ordered").isin(*labels))
        .select("context_session_id", "anonymous_id", "user_id", "timestamp", "event_category_ordered")
    )


def _funnel_rows(spark: SparkSession, folder: str, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX) -> DataFrame:
    """Labelled step rows that belong to resolved sessions (same session id and representative device).

    These hold the same distinct (step, user) pairs as the journey.
    """
    tables = pl.tables_in(spark, folder)
    sessions = pl.sessions(spark, tables).select(
        F.col("session_id").alias("context_session_id"), "anonymous_id"
    )
    return labelled_step_rows(spark, tables, steps, prefix).join(
        sessions, ["context_session_id", "anonymous_id"], "left_semi"
    )


def session_depth_distribution(spark: SparkSession, folder: str, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX) -> DataFrame:
    """Per UTC day, how many resolved sessions reached 1, 2, ... distinct listed onboarding steps.

    A session's day is that of its earliest listed-step event (NULL when
    none of them has a time); signed-out sessions count too.  Separates
    sessions that leave after the first screen from those that stop late.
    Rows are first cut to distinct (session, step), so a long session adds
    at most one row per step to the shuffle.
    """
    rows = _funnel_rows(spark, folder, steps, prefix)
    per_session = rows.groupBy("context_session_id").agg(
        F.count_distinct("event_category_ordered").alias("steps_reached"),
        utc_date(F.min("timestamp")).alias("session_date"),
    )
    return per_session.groupBy("session_date", "steps_reached").agg(F.count(F.lit(1)).alias("sessions")).select(
        "session_date", F.col("steps_reached").cast("long").alias("steps_reached"), "sessions"
    )


WILSON_Z_95 = 1.959963984540054


def funnel_conversion_intervals(
    spark: SparkSession, folder: str, steps=ONBOARDING_STEPS, prefix: str = STEP_PREFIX, z: float = WILSON_Z_95
) -> DataFrame:
    """Share of starting users who reached each step, with a Wilson score interval (95 % by default).

    Starters are the signed-in users of the first listed step that any
    signed-in user reached.  Per step present: ``users`` (distinct signed-in
    users), ``continued_users`` (those of them who are starters),
    ``continued_rate`` (percent of starters) and ``ci_low``/``ci_high``
    (percent).  Unlike the plain funnel's conversion, the share is a true
    proportion, so a small day or cohort shows a wide interval instead of
    a confident number.

    Users are reduced to distinct (step, user) pairs before any join, so a
    user with many events adds at most one row per step; the per-step
    tables hold at most one row per listed step.
    """
    reached = fn.listed_steps(
        _funnel_rows(spark, folder, steps, prefix)
        .filter(F.col("user_id").isNotNull())
        .select(F.col("event_category_ordered").alias("step_label"), "user_id")
        .distinct(),
        steps,
        prefix,
    ).select(F.col("step_order").cast("long").alias("step_order"), "step", "user_id")
    first = reached.groupBy().agg(F.min("step_order").alias("step_order"))
    starters = reached.join(first, "step_order", "left_semi").select("user_id")
    flagged = reached.join(starters.withColumn("_starter", F.lit(1)), "user_id", "left")
    per_step = flagged.groupBy("step_order", "step").agg(
        F.count(F.lit(1)).alias("users"), F.count("_starter").alias("continued_users")
    )
    n = F.first("users").over(Window.orderBy("step_order").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return wilson_interval(per_step.withColumn("_n", n), "continued_users", "_n", z).select(
        "step_order", "step", "users", "continued_users",
        round_one_decimal(F.col("continued_users") / F.col("_n") * 100.0).alias("continued_rate"),
        "ci_low", "ci_high",
    )


def wilson_interval(df: DataFrame, successes: str, trials: str, z: float) -> DataFrame:
    """Add ``ci_low`` and ``ci_high``: the Wilson score interval of successes / trials, in percent, one decimal."""
    x = F.col(successes).cast("double")
    n = F.col(trials).cast("double")
    p = x / n
    z2 = z * z
    denom = F.lit(1.0) + z2 / n
    centre = (p + z2 / (2 * n)) / denom
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / denom
    return df.withColumn("ci_low", round_one_decimal(F.greatest(centre - half, F.lit(0.0)) * 100.0)).withColumn(
        "ci_high", round_one_decimal(F.least(centre + half, F.lit(1.0)) * 100.0)
    )


def daily_onboarding_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel per UTC day of the journey's event time."""
    rows = _steps(spark, folder).withColumn("event_date", F.to_date("timestamp"))
    return fn.onboarding_funnel(rows, group_by=["event_date"])


def weekly_funnel_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel per Monday-start UTC week, with each step's change from the week before.

    ``prev_week_users`` is the step's users in the calendar week seven days
    earlier (NULL when that week has no row for the step) and
    ``users_change`` the difference, so a drop after a release stands out.
    The comparison joins the aggregated funnel with itself: at most one row
    per listed step and week on either side.
    """
    rows = _steps(spark, folder).withColumn(
        "event_week", monday_week(F.to_date("timestamp"))
    )
    funnel = fn.onboarding_funnel(rows, group_by=["event_week"])
    previous = funnel.select(
        F.date_add("event_week", 7).alias("event_week"), "step_order", F.col("users").alias("prev_week_users")
    )
    return funnel.join(previous, ["event_week", "step_order"], "left").select(
        "event_week", "step_order", "step", "users", "conversion_rate", "prev_week_users",
        (F.col("users") - F.col("prev_week_users")).alias("users_change"),
    )


def funnel_by_resource(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel per access resource of the session (NULL for sessions without one).

    Shows which resources bring users who finish onboarding.  The resource
    comes from the session's views of ``/access/`` paths only; each session
    counts for one resource.
    """
    resources = access_sessions(spark, folder).select("session_id", "resource_id")
    rows = _steps(spark, folder).drop("resource_id").join(resources, "session_id", "left")
    return fn.onboarding_funnel(rows, group_by=["resource_id"])


def funnel_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel per UTC hour of day (0-23) of the session start, to see when users finish onboarding."""
    rows = _steps(spark, folder).withColumn("start_hour", F.hour("session_start").cast("long"))
    return fn.onboarding_funnel(rows, group_by=["start_hour"])


def funnel_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel per source (web pages, app screens, presses)."""
    return fn.onboarding_funnel(_steps(spark, folder), group_by=["source"])


def device_arrival(log: DataFrame) -> DataFrame:
    """``anonymous_id`` and ``arrival``: 'referred' if any of its events carries a link, else 'organic'."""
    return (
        log.filter(F.col("anonymous_id").isNotNull())
        .groupBy("anonymous_id")
        .agg(F.max(F.col("branch_link").isNotNull()).alias("_ref"))
        .select("anonymous_id", F.when(F.col("_ref"), "referred").otherwise("organic").alias("arrival"))
    )


def device_cohorts(log: DataFrame) -> DataFrame:
    """``anonymous_id`` and ``cohort_week``: the Monday-start week of the device's earliest event."""
    return (
        log.filter(F.col("anonymous_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("anonymous_id")
        .agg(F.min("timestamp").alias("_first"))
        .select("anonymous_id", monday_week("_first").alias("cohort_week"))
    )


def funnel_by_referral(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel of referred devices against organic ones."""
    tables = pl.tables_in(spark, folder)
    rows = pl.journey_steps(spark, tables).join(device_arrival(pl.event_log(spark, tables)), "anonymous_id", "inner")
    return fn.onboarding_funnel(rows, group_by=["arrival"])


def device_first_link(log: DataFrame) -> DataFrame:
    """``anonymous_id`` and ``link``: the link of the device's earliest linked event.

    Events without a time come after timed ones; among equal times the
    smallest link wins.  The minimum of a struct is a decomposable
    aggregate, so a device with a very large share of events is combined
    before the shuffle.
    """
    first = F.min(F.struct(F.col("timestamp").isNull(), F.col("timestamp"), F.col("branch_link")))
    return (
        log.filter(F.col("anonymous_id").isNotNull() & F.col("branch_link").isNotNull())
        .groupBy("anonymous_id")
        .agg(first.getField("branch_link").alias("link"))
    )


def referral_link_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel per referral link, to compare the traffic each link brings.

    A device belongs to the link of its earliest linked event (first
    touch).  ``devices`` counts all devices credited to the link, whether
    or not they reached a funnel step; every link whose devices reached a
    listed step is reported, however few devices it has.
    """
    tables = pl.tables_in(spark, folder)
    firsts = device_first_link(pl.event_log(spark, tables))
    rows = pl.journey_steps(spark, tables).join(firsts, "anonymous_id", "inner")
    devices = firsts.groupBy("link").agg(F.count(F.lit(1)).alias("devices"))
    funnel = fn.onboarding_funnel(rows, group_by=["link"])
    return funnel.join(devices, "link", "inner").select("link", "devices", *fn.FUNNEL_COLUMNS)


def funnel_by_cohort_week(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel per first-seen week of the device."""
    tables = pl.tables_in(spark, folder)
    rows = pl.journey_steps(spark, tables).join(device_cohorts(pl.event_log(spark, tables)), "anonymous_id", "inner")
    return fn.onboarding_funnel(rows, group_by=["cohort_week"])


def returning_device_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel of devices first seen in an earlier week against that of devices in their first week.

    A device counts as ``first_week`` or ``returning`` by the week of each
    event, so over time it can be in both groups.
    """
    tables = pl.tables_in(spark, folder)
    rows = pl.journey_steps(spark, tables).filter(F.col("timestamp").isNotNull())
    rows = rows.join(device_cohorts(pl.event_log(spark, tables)), "anonymous_id")
    group = F.when(monday_week("timestamp") > F.col("cohort_week"), "returning").otherwise("first_week")
    return fn.onboarding_funnel(rows.withColumn("device_group", group), group_by=["device_group"])


def approx_step_users(spark: SparkSession, folder: str, rsd: float = APPROX_RELATIVE_SD) -> DataFrame:
    """Estimated distinct users per present funnel step (HyperLogLog++, ``rsd`` relative error)."""
    labels = step_labels()
    rows = _steps(spark, folder).filter(F.col("event_category_ordered").isin(*labels))
    counts = rows.groupBy(F.col("event_category_ordered").alias("step_label")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )
    return fn.listed_steps(counts).select(
        F.col("step_order").cast("long").alias("step_order"), "step", F.col("users").alias("users_estimate")
    )


def signed_out_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per step label, how much journey activity comes from signed-out visitors."""
    rows = _steps(spark, folder).filter(F.col("event_category_ordered").isNotNull())
    out = F.col("user_id").isNull()
    return rows.groupBy(F.col("event_category_ordered").alias("step_label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(out.cast("long")).alias("signed_out_rows"),
        (F.sum(out.cast("long")) / F.count(F.lit(1))).alias("signed_out_share"),
        F.count_distinct("anonymous_id").alias("devices"),
        F.count_distinct(F.when(out, F.col("anonymous_id"))).alias("signed_out_devices"),
    )
