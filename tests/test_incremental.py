"""Which sessions new rows reach, on rows made up for the test."""

from datetime import datetime, timedelta

import pytest

from clickpath.plans import incremental
from clickpath.plans import pipeline as pl
from clickpath.sources.schemas import RAW_TABLES

NOON = datetime(2026, 10, 1, 12)
SINCE = "2026-10-20 00:00:00"
LATE = datetime(2026, 10, 21)


@pytest.fixture
def tables_with(spark, tmp_path):
    def write(**rows):
        for name, schema in RAW_TABLES.items():
            data = [tuple(row.get(f.name) for f in schema.fields) for row in rows.get(name, [])]
            spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return pl.tables_in(spark, str(tmp_path))

    return write


def row(id, at, session, received=None, **values):
    shared = {"name": "/home", "event": "press", "anonymous_id": "d", "context_session_id": session}
    return {"id": id, "timestamp": at, "received_at": received or at, **shared, **values}


def test_a_late_row_affects_only_sessions_near_it(spark, tables_with):
    """The late press takes a view without a session id from session 2; session 1 is days away."""
    tables = tables_with(
        page_views=[row("a", NOON - timedelta(days=5), 1), row("b", NOON, None)],
        presses=[row("p", NOON + timedelta(seconds=100), 2), row("late", NOON + timedelta(seconds=10), 3, LATE)],
    )
    before = pl.sessions(spark, tables.as_of(SINCE))
    assert {r.session_id for r in before.collect()} == {1, 2}
    assert {r.session_id for r in incremental.affected_sessions(spark, tables, SINCE).collect()} == {2, 3}
    merged = incremental.merge_sessions(spark, tables, before, SINCE).collect()
    assert sorted(merged) == sorted(pl.sessions(spark, tables).collect())
    assert {r.session_id for r in merged} == {1, 3}


def test_a_purchase_with_a_session_id_affects_only_that_session(spark, tables_with):
    tables = tables_with(
        page_views=[row("a", NOON - timedelta(days=5), 1), row("b", NOON, 2)],
        ticket_purchases=[row("buy", NOON, 2, LATE, resource_type="access")],
    )
    assert [r.session_id for r in incremental.affected_sessions(spark, tables, SINCE).collect()] == [2]
