"""Declared schemas of the raw tracking tables.

Each reader selects exactly these columns with these types, so a job never
depends on schema inference and fails early when a source lacks a column.
Extra source columns are ignored.
"""

from pyspark.sql import types as T

_COMMON = [
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("anonymous_id", T.StringType()),
    T.StructField("context_session_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("context_traits_email", T.StringType()),
]


def _schema(*fields):
    return T.StructType(list(fields))


PAGE_VIEWS = _schema(
    T.StructField("id", T.StringType()),
    *_COMMON,
    T.StructField("name", T.StringType()),
    T.StructField("branch_link", T.StringType()),
    T.StructField("context_traits_branch_link", T.StringType()),
)

SCREEN_VIEWS = _schema(
    T.StructField("id", T.StringType()),
    *_COMMON,
    T.StructField("name", T.StringType()),
    T.StructField("branch_link", T.StringType()),
)

PRESSES = _schema(
    T.StructField("id", T.StringType()),
    *_COMMON,
    T.StructField("event", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("branch_link", T.StringType()),
    T.StructField("context_traits_branch_link", T.StringType()),
)

TICKET_PURCHASES = _schema(
    T.StructField("id", T.StringType()),
    *_COMMON,
    T.StructField("resource_id", T.StringType()),
    T.StructField("resource_type", T.StringType()),
)

IDENTITY_EXPORT = _schema(
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("anonymous_id", T.StringType()),
)

LINK_CREATIONS = _schema(
    T.StructField("link", T.StringType()),
    T.StructField("branch_link", T.StringType()),
    T.StructField("context_traits_branch_link", T.StringType()),
    T.StructField("anonymous_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("context_traits_user_id", T.StringType()),
    T.StructField("context_traits_id", T.StringType()),
    T.StructField("context_traits_email", T.StringType()),
)

# Table name -> declared schema, for the six raw inputs.
RAW_TABLES = {
    "page_views": PAGE_VIEWS,
    "screen_views": SCREEN_VIEWS,
    "presses": PRESSES,
    "ticket_purchases": TICKET_PURCHASES,
    "identity_export": IDENTITY_EXPORT,
    "link_creations": LINK_CREATIONS,
}

EVENT_TABLES = ("page_views", "screen_views", "presses")

# The unified event log every event-based job starts from.
EVENT_LOG = _schema(
    T.StructField("source", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("anonymous_id", T.StringType()),
    T.StructField("context_session_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("branch_link", T.StringType()),
)
