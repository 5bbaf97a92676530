"""Purchases, link creators and duplicate handling on rows worked out by hand."""

from datetime import datetime, timedelta

from clickpath.operators.attribution import attribute_purchases, purchase_matches
from clickpath.plans import journey_jobs, quality
from clickpath.sources.schemas import RAW_TABLES
from clickpath.sources.tables import TableLocations, read_raw

NOON = datetime(2026, 9, 1, 12)
SESSIONS = (
    "session_id long, anonymous_id string, session_start timestamp, session_end timestamp, analytics_email string, "
    "branch_link string, resource_id string"
)
PURCHASES = (
    "id string, timestamp timestamp, anonymous_id string, context_session_id long, user_id string, email string, "
    "resource_id string, resource_type string"
)


def test_purchases_match_by_session_or_by_device_and_time(spark):
    minutes = lambda n: NOON + timedelta(minutes=n)
    sessions = [(1, "d1", NOON, minutes(10), None, None, None), (2, "d1", minutes(35), minutes(36), None, None, None), (3, "d2", NOON, NOON, None, None, None)]
    purchases = [
        ("by_session", minutes(600), "other", 1, "u", None, "r", "access"),
        ("both_intervals", minutes(32), "d1", None, "u", None, "r", "access"),  # within 30 minutes after one, 5 before the other
        ("edge", minutes(-5), "d1", None, "u", None, "r", "access"),
        ("too_early", minutes(-6), "d1", None, "u", None, "r", "access"),
        ("unknown_session", NOON, "d2", 99, "u", None, "r", "access"),
    ]
    matched = attribute_purchases(spark.createDataFrame(sessions, SESSIONS), spark.createDataFrame(purchases, PURCHASES))
    got = sorted((r.session_id, r.buy_ticket_id or "") for r in matched.collect())
    assert got == [(1, "both_intervals"), (1, "by_session"), (1, "edge"), (2, "both_intervals"), (3, "")]


def test_a_session_of_many_years_adds_few_rows(spark):
    old = datetime(1970, 1, 1)
    sessions = spark.createDataFrame([(1, "d1", old, NOON, None, None, None)], SESSIONS)
    times = {"start": old, "middle": datetime(2001, 5, 6), "end": NOON + timedelta(minutes=30), "after": NOON + timedelta(minutes=31)}
    bought = [(name, at, "d1", None, None, None, "r", "access") for name, at in times.items()]
    matches = purchase_matches(sessions, spark.createDataFrame(bought, PURCHASES))
    assert sorted(r.buy_ticket_id for r in matches.collect()) == ["end", "middle", "start"]


def test_deduplicated_tables_can_be_read_as_raw_tables(spark, odd, tmp_path):
    union = quality.event_dedup(spark, odd, str(tmp_path))
    tables = TableLocations.in_folder(f"{tmp_path}/deduplicated")
    rows = sum(read_raw(spark, tables, name).count() for name in ("page_views", "screen_views", "presses"))
    assert rows == union.count() == union.select("table_name", "id").distinct().count()


def test_funnels_agree_and_resources_come_from_access_pages(spark, small):
    dashboard, journey = (f(spark, small) for f in (journey_jobs.dashboard_funnel, journey_jobs.onboarding_funnel))
    assert sorted(map(tuple, dashboard.collect())) == sorted(map(tuple, journey.collect()))
    resources = {r.resource_id for r in journey_jobs.funnel_by_resource(spark, small).select("resource_id").distinct().collect()}
    assert not resources & {"intro", "pick-genres", "Loading", ""}
