"""The unified event log and the view events taken from it.

Page views, app screens and presses arrive in three tables with slightly
different columns.  The log gives them one shape, tagged by ``source``:

``source, event_name, event_value, timestamp, anonymous_id,
context_session_id, user_id, email, branch_link``

It is a ``UNION ALL``: repeated deliveries stay repeated, since later stages
define how they count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.columns import path_segment
from clickpath.sources.tables import TableLocations, read_raw

LOG_COLUMNS = [
    "source", "event_name", "event_value", "timestamp", "anonymous_id",
    "context_session_id", "user_id", "email", "branch_link",
]
VIEW_SOURCES = ("page", "screen")


def normalize_pages(pages: DataFrame) -> DataFrame:
    """Page views in log shape; the link falls back to the device-trait link."""
    return pages.select(
        F.lit("page").alias("source"),
        F.col("name").alias("event_name"),
        F.lit(None).cast("string").alias("event_value"),
        "timestamp", "anonymous_id", "context_session_id", "user_id",
        F.col("context_traits_email").alias("email"),
        F.coalesce("branch_link", "context_traits_branch_link").alias("branch_link"),
    )


def normalize_screens(screens: DataFrame) -> DataFrame:
    """App screens in log shape; screens carry no link trait, so no fallback."""
    return screens.select(
        F.lit("screen").alias("source"),
        F.col("name").alias("event_name"),
        F.lit(None).cast("string").alias("event_value"),
        "timestamp", "anonymous_id", "context_session_id", "user_id",
        F.col("context_traits_email").alias("email"),
        F.col("branch_link"),
    )


def normalize_presses(presses: DataFrame) -> DataFrame:
    """Presses in log shape: the control name is the event name, its value the event value."""
    return presses.select(
        F.lit("press").alias("source"),
        F.col("event").alias("event_name"),
        F.col("value").alias("event_value"),
        "timestamp", "anonymous_id", "context_session_id", "user_id",
        F.col("context_traits_email").alias("email"),
        F.coalesce("branch_link", "context_traits_branch_link").alias("branch_link"),
    )


def unify_events(pages: DataFrame, screens: DataFrame, presses: DataFrame) -> DataFrame:
    """Three-way ``UNION ALL`` of the normalised event tables."""
    return normalize_pages(pages).unionByName(normalize_screens(screens)).unionByName(normalize_presses(presses))


def read_event_log(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Read the three event tables with declared schemas and unify them."""
    return unify_events(
        read_raw(spark, tables, "page_views"),
        read_raw(spark, tables, "screen_views"),
        read_raw(spark, tables, "presses"),
    )


def view_events(log: DataFrame, name_prefix: str | None = None) -> DataFrame:
    """Page and screen rows of the log, with ``resource_id`` taken from the path.

    ``resource_id`` is the third ``/``-piece of the raw name (``/access/<id>``
    gives ``<id>``).  ``name_prefix`` optionally keeps only names that begin
    with it, case-sensitively, as the earlier access-only session build did.
    """
    views = log.filter(F.col("source").isin(*VIEW_SOURCES))
    if name_prefix is not None:
        views = views.filter(F.col("event_name").startswith(name_prefix))
    return views.withColumn("resource_id", path_segment("event_name", 2))


# Reference SQL (DuckDB, tables registered as views under their names).
EVENT_LOG_CTE = """event_log AS (
  SELECT 'page' AS source, name AS event_name, CAST(NULL AS VARCHAR) AS event_value, "timestamp",
         anonymous_id, context_session_id, user_id, context_traits_email AS email,
         COALESCE(branch_link, context_traits_branch_link) AS branch_link
  FROM page_views
  UNION ALL
  SELECT 'screen', name, CAST(NULL AS VARCHAR), "timestamp", anonymous_id, context_session_id, user_id,
         context_traits_email, branch_link
  FROM screen_views
  UNION ALL
  SELECT 'press', event, value, "timestamp", anonymous_id, context_session_id, user_id,
         context_traits_email, COALESCE(branch_link, context_traits_branch_link)
  FROM presses
)"""

VIEW_EVENTS_CTE = """view_events AS (
  SELECT *, CASE WHEN len(string_split(event_name, '/')) >= 3 THEN string_split(event_name, '/')[3] END AS resource_id
  FROM event_log WHERE source IN ('page', 'screen')
)"""

EVENT_LOG_SQL = f"WITH {EVENT_LOG_CTE}\nSELECT * FROM event_log"
VIEW_EVENTS_SQL = f"WITH {EVENT_LOG_CTE},\n{VIEW_EVENTS_CTE}\nSELECT * FROM view_events"


DELIVERY_COLUMNS = [
    "table_name", "id", "timestamp", "received_at", "anonymous_id", "context_session_id", "user_id",
    "context_traits_email", "name", "value", "branch_link",
]


def deliveries(pages: DataFrame, screens: DataFrame, presses: DataFrame) -> DataFrame:
    """Delivered rows of the three event tables with their message ids, tagged by ``table_name``.

    ``name`` is the page or screen name, or the press's control name;
    ``value`` is set for presses only; ``branch_link`` is each table's own
    link column.
    """
    def shape(df: DataFrame, table: str, name: str, value) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"), "id", "timestamp", "received_at", "anonymous_id",
            "context_session_id", "user_id", "context_traits_email", F.col(name).alias("name"),
            value.alias("value"), "branch_link",
        )

    return (
        shape(pages, "page_views", "name", F.lit(None).cast("string"))
        .unionByName(shape(screens, "screen_views", "name", F.lit(None).cast("string")))
        .unionByName(shape(presses, "presses", "event", F.col("value")))
    )


def read_deliveries(spark: SparkSession, tables: TableLocations) -> DataFrame:
    return deliveries(
        read_raw(spark, tables, "page_views"), read_raw(spark, tables, "screen_views"), read_raw(spark, tables, "presses")
    )


DELIVERIES_CTE = """deliveries AS (
  SELECT 'page_views' AS table_name, id, "timestamp", received_at, anonymous_id, context_session_id, user_id,
         context_traits_email, name, CAST(NULL AS VARCHAR) AS value, branch_link FROM page_views
  UNION ALL
  SELECT 'screen_views', id, "timestamp", received_at, anonymous_id, context_session_id, user_id,
         context_traits_email, name, CAST(NULL AS VARCHAR), branch_link FROM screen_views
  UNION ALL
  SELECT 'presses', id, "timestamp", received_at, anonymous_id, context_session_id, user_id,
         context_traits_email, event, value, branch_link FROM presses
)"""
