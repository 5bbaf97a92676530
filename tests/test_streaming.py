"""Streams that meet late files, wrong clocks, early purchases and restarts, on rows made up for the test."""

from datetime import datetime, timedelta

import pytest

from clickpath.sources.schemas import RAW_TABLES
from clickpath.streaming import jobs as streaming

NOON = datetime(2026, 10, 1, 12)


@pytest.fixture
def feed(spark, tmp_path):
    """A folder of raw tables, and a function that delivers one more file to a table."""
    folder = tmp_path / "tables"

    def deliver(table, *rows):
        schema = RAW_TABLES[table]
        data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(data, schema).write.mode("append").parquet(str(folder / f"{table}.parquet"))

    for name in RAW_TABLES:
        deliver(name)
    return f"file:{folder}", deliver


def view(id, at=NOON, received=None, **values):
    return {"id": id, "timestamp": at, "received_at": received or at, "name": "/onboarding/main", "anonymous_id": "d", **values}


def test_late_files_fast_clocks_and_repeats(spark, feed, tmp_path):
    folder, deliver = feed
    out = str(tmp_path / "out")
    deliver("page_views", view("a"), view("a"), view("fast", NOON + timedelta(days=900), NOON))
    assert streaming.ingest_event_log(spark, folder, out).count() == 2
    deliver("page_views", view("a"), view("late", NOON - timedelta(days=5)), view("late", NOON - timedelta(days=5)))
    for _ in range(2):
        assert sorted(r.id for r in streaming.ingest_event_log(spark, folder, out).collect()) == ["a", "fast", "late"]
        hours = {r.hour_start: (r.events, r.devices) for r in streaming.live_hourly_event_counts(spark, folder, out).collect()}
        assert hours == {NOON + timedelta(days=d): (1, 1) for d in (0, 900, -5)}


def test_reports_add_up_over_batches(spark, feed, tmp_path):
    folder, deliver = feed
    out = str(tmp_path / "out")
    for i in range(3):
        deliver("page_views", view(f"v{i}", NOON + timedelta(hours=i), context_session_id=7, anonymous_id=f"d{i % 2}", user_id="u"))
        session = streaming.live_session_bounds(spark, folder, out).first()
        assert (session.first_at, session.last_at) == (NOON, NOON + timedelta(hours=i))
        assert (session.events, session.views, session.devices) == (i + 1, i + 1, min(i + 1, 2))
        steps = streaming.live_step_users(spark, folder, out).collect()
        assert [(r.users, r.events) for r in steps] == [(1, i + 1)]


def test_a_copy_received_days_later_adds_no_row(spark, feed, tmp_path):
    folder, deliver = feed
    out = str(tmp_path / "out")
    deliver("page_views", view("a"), view(None))
    deliver("presses", {**view("a"), "event": "press"})
    assert streaming.ingest_event_log(spark, folder, out).count() == 3
    deliver("page_views", view("a", received=NOON + timedelta(days=9)), view("b"))
    assert streaming.ingest_event_log(spark, folder, out).count() == 4
    assert sum(r.events for r in streaming.live_step_users(spark, folder, out).collect()) == 3


def test_a_vanished_session_takes_its_purchase_match_along(spark, feed, tmp_path):
    """A view without a session id moves to a nearer press of another session, which leaves its first one empty."""
    folder, deliver = feed
    out = str(tmp_path / "out")
    press = lambda id, seconds, session: {**view(id, NOON + timedelta(seconds=seconds)), "event": "press", "context_session_id": session}
    deliver("ticket_purchases", view("buy", resource_type="access", context_session_id=5))
    deliver("presses", press("p", 60, 5))
    deliver("page_views", view("v"))
    assert [r.session_id for r in streaming.live_purchase_attribution(spark, folder, out).collect()] == [5]
    deliver("presses", press("late", 10, 6))
    assert streaming.live_purchase_attribution(spark, folder, out).count() == 0


def test_purchase_before_its_session_is_matched_later(spark, feed, tmp_path):
    folder, deliver = feed
    out = str(tmp_path / "out")
    deliver("ticket_purchases", view("buy", resource_type="access", context_session_id=7))
    assert streaming.live_purchase_attribution(spark, folder, out).count() == 0
    for minutes in (1, 3):  # the second view moves the session's start
        deliver("page_views", view(f"v{minutes}", NOON - timedelta(minutes=minutes), context_session_id=7))
        for _ in range(2):
            got = streaming.live_purchase_attribution(spark, folder, out).collect()
            assert [(r.buy_ticket_id, r.session_id, r.seconds_after_start) for r in got] == [("buy", 7, minutes * 60.0)]


def test_the_log_is_stored_as_compactly_as_other_tables(spark, feed, tmp_path):
    folder, deliver = feed
    deliver("page_views", view("a"))
    streaming.ingest_event_log(spark, folder, str(tmp_path / "out"))
    files = [f.name for f in (tmp_path / "out/streams/event_log").glob("part-*")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
