"""Mixing sources to target weights by repeating and sampling whole documents.

A source's repetition rate is its target over its size.  Each document is
taken ``floor(rate)`` times, and once more with a probability equal to the
rest, drawn from a hash of the document, so every run takes the same copies.
All of it is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.session import checkpoint_dir

#: Given to sources in code-point order, over and over.
WEIGHTS = (5, 2, 1)
#: The mix's words as a share of all words, and the most copies of a source it may hold.
BUDGET = 1.5
MOST_COPIES = 2.0
SEED = 20
#: A rate table of up to so many sources is sent to every task; a longer one is joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than the space and the controls 0x09-0x0D; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def repetition_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` for each source of ``sizes`` (``source``, ``size``).

    Sources share ``budget`` times all words by weight.  A target stops at
    ``most`` times its source; what is over goes to the others by weight.
    In the order of limit over weight, the sources that stop are a leading
    part, so running sums find the common level at which the rest settle.
    The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)
    limited = totals.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stopped_before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (budget * F.sum("source_size").over(everywhere) - stopped_before) / weight_left
    fits = F.when(level * F.col("weight") <= F.col("limit"), F.struct(F.row_number().over(order).alias("place"), level.alias("level")))
    settled = limited.withColumn("fits", fits).withColumn("level", F.min("fits").over(everywhere)["level"])
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    rate = F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)
    return settled.select("source", "source_size", target.alias("target"), rate.alias("rate"))


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    rates = rates.withColumnRenamed("source", "_source").checkpoint()
    side = F.broadcast(rates) if rates.count() <= BROADCAST_SOURCES else rates
    return rows.join(side, F.col("source").eqNullSafe(F.col("_source")), "left")


def _draw() -> Column:
    """A number from 0 to 1 that depends on the document only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", "text"), 11) / F.lit(2.0**53)


def _copies(rate: Column, draw: Column) -> Column:
    whole = F.floor(rate)
    return (whole + F.when(draw < rate - whole, 1).otherwise(0)).cast("int")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` in the mix: each row as often as it is taken.

    A NULL source is a source.  A NULL or wordless text has size 0 and is
    taken at its source's rate.  A source without words is left out.
    Repeated rows draw alike.
    """
    checkpoint_dir(docs.sparkSession)
    rates = repetition_rates(docs.select("source", word_count(F.col("text")).alias("size")))
    rated = _with_rates(docs.select("source", F.struct(*docs.columns).alias("_row"), _draw().alias("_draw")), rates)
    taken = rated.select("_row", F.explode(F.array_repeat(F.lit(0), _copies(F.col("rate"), F.col("_draw")))))
    return taken.select("_row.*")


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document in ``folder``, in words."""
    checkpoint_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw().alias("draw")).checkpoint()
    return _with_rates(sized, repetition_rates(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("rate"), F.col("draw"))).alias("taken")
    )
