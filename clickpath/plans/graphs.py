"""Graph jobs: people stitched from devices and accounts, and referral chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.rules import step_labels
from clickpath.operators.events import EVENT_LOG_CTE
from clickpath.operators.funnel import funnel_with_drop_off
from clickpath.operators.graph import connected_components, reachable_pairs
from clickpath.plans import pipeline as pl
from clickpath.plans.core import with_ctes
from clickpath.sources.tables import read_raw

DEVICE = "device:"
ACCOUNT = "account:"


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of devices and accounts linked by export rows and signed-in events."""
    tables = pl.tables_in(spark, folder)
    export = read_raw(spark, tables, "identity_export").select(F.col("id").alias("account"), F.col("anonymous_id").alias("device"))
    signed_in = pl.event_log(spark, tables).select(F.col("user_id").alias("account"), F.col("anonymous_id").alias("device"))
    pairs = export.unionByName(signed_in).filter(F.col("account").isNotNull() & F.col("device").isNotNull()).distinct()
    edges = pairs.select(
        F.concat(F.lit(ACCOUNT), "account").alias("src"), F.concat(F.lit(DEVICE), "device").alias("dst")
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    is_device = F.col("node").startswith(DEVICE)
    return components.join(sizes, "component").select(
        F.when(is_device, "device").otherwise("account").alias("node_type"),
        F.when(is_device, F.expr(f"substring(node, {len(DEVICE) + 1})")).otherwise(F.expr(f"substring(node, {len(ACCOUNT) + 1})")).alias("node_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def _referral_graph(spark: SparkSession, folder: str):
    raw = read_raw(spark, pl.tables_in(spark, folder), "link_creations")
    source = F.coalesce("branch_link", "context_traits_branch_link")
    edges = raw.filter(source.isNotNull() & (source != F.col("link"))).select(F.col("link").alias("src"), source.alias("dst")).distinct()
    links = raw.select(F.col("link").alias("node")).distinct()
    return links, edges


def referral_chain_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Per created link: the original links its referral chains lead back to, and the shortest distance to one."""
    links, edges = _referral_graph(spark, folder)
    pairs = reachable_pairs(links, edges)
    has_out = edges.select(F.col("src").alias("node")).distinct().withColumn("_out", F.lit(True))
    roots = pairs.join(has_out, "node", "left").filter(F.col("_out").isNull())
    per_link = roots.groupBy(F.col("start").alias("link")).agg(
        F.sort_array(F.collect_list("node")).alias("roots"), F.min("depth").cast("long").alias("depth")
    )
    return links.select(F.col("node").alias("link")).join(per_link, "link", "left").select(
        "link", F.coalesce("roots", F.array().cast("array<string>")).alias("roots"), "depth"
    )


def referral_tree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per link or source: how many links lead to it directly or through chains, and how deep."""
    links, edges = _referral_graph(spark, folder)
    pairs = reachable_pairs(links, edges).filter(F.col("start") != F.col("node"))
    below = pairs.groupBy(F.col("node").alias("link")).agg(
        F.count_distinct("start").alias("descendants"), F.max("depth").cast("long").alias("max_depth")
    )
    direct = edges.groupBy(F.col("dst").alias("link")).agg(F.count_distinct("src").alias("direct"))
    every = links.select(F.col("node").alias("link")).unionByName(edges.select(F.col("dst").alias("link"))).distinct()
    zero = F.lit(0).cast("long")
    return every.join(below, "link", "left").join(direct, "link", "left").select(
        "link",
        F.coalesce("descendants", zero).alias("descendants"),
        F.coalesce("direct", zero).alias("direct"),
        F.coalesce("max_depth", zero).alias("max_depth"),
    )


IDENTITY_CLUSTERS_SQL = with_ctes(
    EVENT_LOG_CTE,
    """pairs AS (
  SELECT DISTINCT 'account:' || id AS a, 'device:' || anonymous_id AS b FROM identity_export WHERE id IS NOT NULL AND anonymous_id IS NOT NULL
  UNION SELECT DISTINCT 'account:' || user_id, 'device:' || anonymous_id FROM event_log WHERE user_id IS NOT NULL AND anonymous_id IS NOT NULL
)""",
    "edges AS (SELECT a AS s, b AS d FROM pairs UNION SELECT b, a FROM pairs)",
) + """, RECURSIVE_PLACEHOLDER"""
IDENTITY_CLUSTERS_SQL = IDENTITY_CLUSTERS_SQL.replace("WITH ", "WITH RECURSIVE ", 1).replace(", RECURSIVE_PLACEHOLDER", """,
reach(n, m) AS (SELECT s, s FROM edges UNION SELECT r.n, e.d FROM reach r JOIN edges e ON e.s = r.m),
comp AS (SELECT n, min(m) AS cluster_id FROM reach GROUP BY n),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM comp GROUP BY 1)
SELECT CASE WHEN starts_with(n, 'device:') THEN 'device' ELSE 'account' END AS node_type,
  CASE WHEN starts_with(n, 'device:') THEN substr(n, 8) ELSE substr(n, 9) END AS node_id,
  c.cluster_id, s.cluster_size
FROM comp c JOIN sizes s USING (cluster_id)""")

_REFERRAL_EDGES = """edges AS (
  SELECT DISTINCT link AS s, COALESCE(branch_link, context_traits_branch_link) AS d FROM link_creations
  WHERE COALESCE(branch_link, context_traits_branch_link) IS NOT NULL AND COALESCE(branch_link, context_traits_branch_link) <> link
),
links AS (SELECT DISTINCT link FROM link_creations),
walk(start, node, depth) AS (
  SELECT link, link, 0 FROM links
  UNION SELECT w.start, e.d, w.depth + 1 FROM walk w JOIN edges e ON e.s = w.node
  WHERE w.depth < (SELECT count(*) FROM links)
),
pairs AS (SELECT start, node, min(depth) AS depth FROM walk GROUP BY 1, 2)"""

REFERRAL_CHAIN_ROOTS_SQL = "WITH RECURSIVE " + _REFERRAL_EDGES + """,
roots AS (SELECT start, list_sort(list(node)) AS roots, min(depth) AS depth FROM pairs
  WHERE node NOT IN (SELECT s FROM edges) GROUP BY 1)
SELECT l.link, COALESCE(r.roots, []::VARCHAR[]) AS roots, r.depth::BIGINT AS depth
FROM links l LEFT JOIN roots r ON r.start = l.link"""

REFERRAL_TREE_SIZES_SQL = "WITH RECURSIVE " + _REFERRAL_EDGES + """,
every AS (SELECT link FROM links UNION SELECT d FROM edges)
SELECT v.link,
  (SELECT count(DISTINCT start) FROM pairs p WHERE p.node = v.link AND p.start <> v.link) AS descendants,
  (SELECT count(DISTINCT s) FROM edges e WHERE e.d = v.link) AS direct,
  COALESCE((SELECT max(depth) FROM pairs p WHERE p.node = v.link AND p.start <> v.link), 0)::BIGINT AS max_depth
FROM every v"""


def person_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The onboarding funnel counting distinct people (identity clusters) instead of account ids.

    Accounts linked through shared devices or the export belong to one
    person, so a person who signed in with several accounts counts once per
    step.  Signed-in journey rows always join their account to the graph
    (the row itself is an account-device edge), so every counted account
    has a person.
    """
    tables = pl.tables_in(spark, folder)
    people = identity_clusters(spark, folder).filter(F.col("node_type") == "account").select(
        F.col("node_id").alias("user_id"), F.col("cluster_id").alias("person")
    )
    steps = (
        pl.journey_steps(spark, tables)
        .filter(F.col("event_category_ordered").isin(*step_labels()))
        .select(F.col("event_category_ordered").alias("step_label"), "user_id")
        .distinct()
    )
    counts = steps.join(people, "user_id", "left").groupBy("step_label").agg(F.count_distinct("person").alias("users"))
    return funnel_with_drop_off(counts).withColumnRenamed("users", "people")
