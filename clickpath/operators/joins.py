"""Join helpers for keys that are often NULL or very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.columns import stable_salt

NULL_KEY_SPREAD = 512


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str, spread: int = NULL_KEY_SPREAD) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` that does not pile NULL keys into one task.

    A NULL key never matches, but a plain hash join still sends every
    NULL-keyed row to the same shuffle partition.  Here the join runs on
    (key, spread): left rows with a NULL key get a spread value taken from a
    hash of their content (deterministic, so retried tasks agree), and a
    flag that no right row carries, so they still match nothing.  Right rows
    with a NULL key are dropped first; they could never match.

    ``right`` must not have columns named like ``left``'s other than ``key``.
    """
    salt = F.when(F.col(key).isNull(), stable_salt(spread, *left.columns)).otherwise(F.lit(-1))
    l = left.withColumn("_jk", F.coalesce(F.col(key), F.lit(""))).withColumn("_js", salt)
    r = right.filter(F.col(key).isNotNull()).withColumnRenamed(key, "_jk").withColumn("_js", F.lit(-1).cast("long"))
    return l.join(r, ["_jk", "_js"], "left").drop("_jk", "_js")
