"""Iterative graph operators on edge DataFrames.

Both run a loop of joins and aggregations on the driver's side of Spark
(the driver only counts changed rows) and cut the growing lineage every
round with a reliable ``checkpoint()`` into the cluster's shared
``spark.checkpoint.dir``, so a lost executor costs one round, not the
whole history.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.session import checkpoint_dir

#: Links per task; a small graph isn't spread over many tiny files.
ROWS_PER_PARTITION = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``: the smallest node of its connected component.

    ``edges`` has columns ``src`` and ``dst`` of one type.  Alternates two
    steps until the links stay the same: every larger neighbour of a node is
    linked to the node's smallest neighbour, then every smaller one is.  Each
    component shrinks to a star around its smallest node in a number of
    rounds that grows with the logarithm of its size.  Joins are on nodes,
    never on component labels, and one side has one row per node, so adaptive
    execution can split the rows of a node with very many links.
    """
    checkpoint_dir(edges.sparkSession)
    links = (
        edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .filter(F.col("hi") != F.col("lo"))
        .distinct()
        .checkpoint()
    )
    parts = 1 + links.count() // ROWS_PER_PARTITION
    before = None
    while True:
        links = links.coalesce(parts)
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            links.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = (
            both.filter(F.col("other") > F.col("node"))
            .join(lowest, "node")
            .select(F.col("other").alias("hi"), F.col("low").alias("lo"))
            .coalesce(parts)
        )
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("low"))
        smaller = larger.join(lowest, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        links = (
            smaller.filter(F.col("hi") != F.col("lo"))
            .unionByName(lowest.select("hi", F.col("low").alias("lo")))
            .coalesce(parts)
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    links = links.coalesce(parts)
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )


def reachable_pairs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first reachability: ``start``, ``node``, ``depth`` (fewest edges) for every ``start`` in ``nodes``.

    ``nodes`` has a string column ``node``; ``edges`` has ``src`` and
    ``dst``.  Every start reaches itself at depth 0.  Each round extends the
    newest frontier by one edge and keeps only pairs not seen before, so
    cycles end the search instead of looping.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    step = edges.select("src", "dst").distinct().checkpoint()
    frontier = nodes.select(F.col("node").alias("start"), "node").distinct().withColumn("depth", F.lit(0)).checkpoint()
    seen = frontier
    for depth in itertools.count(1):
        reached = (
            frontier.join(step.withColumnRenamed("src", "node"), "node")
            .select("start", F.col("dst").alias("node"))
            .distinct()
            .join(seen.select("start", "node"), ["start", "node"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if reached.isEmpty():
            return seen
        seen = seen.unionByName(reached).checkpoint()
        frontier = reached
