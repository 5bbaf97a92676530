"""The routes that sessions take through onboarding, and what each step is worth."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.rules import STEP_PREFIX, step_label, step_labels
from clickpath.operators.funnel import listed_steps
from clickpath.operators.journey import lowered_log
from clickpath.plans import pipeline as pl
from clickpath.plans.paths import collapsed_paths, session_paths
from clickpath.sources.stored import materialize

LEAST_PERCENT, LEAST_SESSIONS = 2, 10
START, FINISHED, LEFT = "start", "finished", "left"
LAST_STEP = f"{STEP_PREFIX}close"


def frequent_sequences(paths: DataFrame, least_percent: float = LEAST_PERCENT, least_sessions: int = LEAST_SESSIONS) -> DataFrame:
    """Sequences of two or more labels that enough of ``paths`` (``path``) contain, with any labels in between."""
    total = paths.count()
    found = paths.sparkSession.createDataFrame([], "sequence array<array<string>>, freq long")
    if total:
        # A little lower than asked, as rounding must not lose a sequence; the filter below is exact.
        support = max(least_percent / 100, least_sessions / total) * (1 - 1e-9)
        miner = PrefixSpan(minSupport=min(1.0, support), maxPatternLength=2**31 - 1, sequenceCol="steps")
        found = miner.findFrequentSequentialPatterns(paths.select(F.transform("path", lambda label: F.array(label)).alias("steps")))
    enough = (F.col("freq") >= least_sessions) & (100 * F.col("freq") >= least_percent * total) & (F.size("sequence") > 1)
    return found.filter(enough).select(
        F.flatten("sequence").alias("sequence"), F.size("sequence").cast("long").alias("steps"),
        F.col("freq").alias("sessions"), (F.col("freq") / F.lit(total)).alias("share"),
    )


def frequent_step_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Onboarding step sequences that at least 2 % of all session paths, and at least 10, contain."""
    return frequent_sequences(materialize(session_paths(spark, folder).select("path"), "session_paths"))


def finish_chances(moves: dict[tuple[str, str], int], without: str | None = None) -> dict[str, float]:
    """Chance to reach ``FINISHED`` from each place, when visitors move on by the shares in ``moves``.

    Everyone who arrives at ``without`` leaves.
    """
    places = sorted({a for a, _ in moves} - {without})
    stay, finish = np.eye(len(places)), np.zeros(len(places))
    for i, place in enumerate(places):
        total = sum(n for (a, _), n in moves.items() if a == place)
        for (a, b), n in moves.items():
            if a == place and b in places:
                stay[i, places.index(b)] -= n / total
            elif a == place and b == FINISHED:
                finish[i] += n / total
    return dict(zip(places, np.linalg.solve(stay, finish).tolist()))


def step_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per onboarding step, the chance to finish from it, and the share of finishers lost if all who arrive there left.

    Paths end at the first close.  The driver solves the equations of a chain
    with one place per listed step; Spark counts the moves.
    """
    tables = pl.tables_in(spark, folder)
    log = pl.event_log(spark, tables).filter("context_session_id IS NOT NULL AND timestamp IS NOT NULL")
    labelled = lowered_log(log).select(F.col("context_session_id").alias("session_id"), "timestamp", step_label().alias("label"))
    paths = collapsed_paths(labelled.filter(F.col("label").isin(*step_labels())))
    close = F.array_position("path", LAST_STEP)
    paths = materialize(paths.select(F.when(close > 0, F.slice("path", F.lit(1), close.cast("int"))).otherwise(F.col("path")).alias("path")), "step_paths")
    end = F.when(F.element_at("path", -1) == LAST_STEP, FINISHED).otherwise(LEFT)
    walk = F.zip_with(F.concat(F.array(F.lit(START)), "path"), F.concat("path", F.array(end)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    moves = {(r.a, r.b): r["count"] for r in paths.select(F.inline(walk)).groupBy("a", "b").count().collect()}  # at most a hundred
    chances = finish_chances(moves) if moves else {}
    rows = []
    for label in sorted(chances.keys() - {START}):
        lost = 1 - finish_chances(moves, label)[START] / chances[START] if chances[START] else None
        rows.append((label, chances[label], lost))
    effects = spark.createDataFrame(rows, "step_label string, finish_chance double, removal_effect double")
    sessions = paths.select(F.explode(F.array_distinct("path")).alias("step_label")).groupBy("step_label").agg(F.count("*").alias("sessions"))
    return listed_steps(sessions.join(F.broadcast(effects), "step_label")).select(
        F.col("step_order").cast("long").alias("step_order"), "step", "sessions", "finish_chance", "removal_effect"
    )
