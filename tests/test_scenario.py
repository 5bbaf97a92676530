"""Every job on the journey against results worked out by hand from the visits in ``tests/scenario.py``."""

from datetime import date

import pytest
from clickpath.plans import accounts, journey_jobs, purchases
from clickpath.sources.schemas import RAW_TABLES
from tests.scenario import ROWS, at, write_scenario

INF = float("inf")

#: The journey's 19 columns.  Session 1 has each row twice, once per purchase; its repaired view isn't among them.
JOURNEY = [
    (1, 1, "2024-01-01 10:00:00", "page", "/onboarding", "", "a1", "u1", "e1@x.org", "u1", "e1@x.org", "2024-01-01 10:00:00", "2024-01-01 10:03:00", "Loading", "L1", "Yes", "onboarding", "1.onboarding_main", 1),
    (1, 2, "2024-01-01 10:00:00", "page", "/onboarding", "", "a1", "u1", "e1@x.org", "u1", "e1@x.org", "2024-01-01 10:00:00", "2024-01-01 10:03:00", "Loading", "L1", "Yes", "onboarding", "1.onboarding_main", 1),
    (1, 3, "2024-01-01 10:01:00", "page", "/onboarding/loading", "", "a1", "u1", None, "u1", "e1@x.org", "2024-01-01 10:00:00", "2024-01-01 10:03:00", "Loading", None, "Yes", "onboarding", "1.onboarding_loading", 1),
    (1, 4, "2024-01-01 10:01:00", "page", "/onboarding/loading", "", "a1", "u1", None, "u1", "e1@x.org", "2024-01-01 10:00:00", "2024-01-01 10:03:00", "Loading", None, "Yes", "onboarding", "1.onboarding_loading", 1),
    (2, 1, "2024-01-01 11:00:00", "screen", "/onboarding", "", "a2", "u2", None, "x2", None, "2024-01-01 11:00:00", "2024-01-01 11:00:30", "pick-genres", None, "No", "onboarding", "1.onboarding_main", 1),
    (2, 2, "2024-01-01 11:00:30", "screen", "/onboarding/pick-genres", "", "a2", None, None, "x2", None, "2024-01-01 11:00:00", "2024-01-01 11:00:30", "pick-genres", None, "No", "onboarding", "1.onboarding_pick_genres", 1),
    (4, 1, "2024-01-01 13:00:00", "page", "/onboarding", "", "a4", "u4", None, None, None, "2024-01-01 13:00:00", "2024-01-01 13:00:00", None, None, "No", "onboarding", "1.onboarding_main", 1),
    (4, 2, "2024-01-01 13:00:10", "press", "artistonboarding", "", "a4", "u4", None, None, None, "2024-01-01 13:00:00", "2024-01-01 13:00:00", None, None, "No", "onboarding", "1.onboarding_pick_artists", 1),
    (5, 1, "2024-01-09 09:00:00", "page", "/onboarding", "", "a5", "u5", None, "u5", None, "2024-01-09 09:00:00", "2024-01-09 09:02:00", "R1", None, "Yes", "onboarding", "1.onboarding_main", 1),
    (5, 2, "2024-01-09 09:00:20", "page", "/onboarding/loading", "", "a5", "u5", None, "u5", None, "2024-01-09 09:00:00", "2024-01-09 09:02:00", "R1", None, "Yes", "onboarding", "1.onboarding_loading", 1),
    (5, 3, "2024-01-09 09:01:00", "page", "/onboarding", "", "a5", "u5", None, "u5", None, "2024-01-09 09:00:00", "2024-01-09 09:02:00", "R1", None, "Yes", "onboarding", "1.onboarding_main", 1),
]


def same(got, want):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(map(tuple, got), key=key) == [pytest.approx(r) if any(isinstance(x, float) for x in r) else r for r in sorted(want, key=key)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_scenario(spark, str(tmp_path_factory.mktemp("scenario") / "tables"))


def test_purchases_export_rows_and_links_multiply_the_journey(spark, tmp_path):
    """Two purchases, two accounts of the device and two creations of the link make eight rows of one view."""
    page = {**ROWS["page_views"][0], "context_traits_email": None}
    data = {
        "page_views": [page],
        "ticket_purchases": ROWS["ticket_purchases"][:1] * 2,
        "identity_export": [{"id": "x1", "anonymous_id": "a1"}, {"id": "y1", "anonymous_id": "a1"}],
        "link_creations": [{"link": "L1", "anonymous_id": "a9"}] * 2,
    }
    for name, schema in RAW_TABLES.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in data.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = journey_jobs.build_user_journey(spark, str(tmp_path)).collect()
    assert sorted(r.event_sequence for r in rows) == list(range(1, 9))
    assert sorted(r.session_user_id for r in rows) == ["x1"] * 4 + ["y1"] * 4


def test_a_device_returns_in_a_later_week(spark, tmp_path):
    """Device a5 is seen a week before its onboarding."""
    early = {**ROWS["page_views"][4], "id": "e0", "name": "/", "context_session_id": 9, "timestamp": at("09:00:00", 2)}
    data = {**ROWS, "page_views": [*ROWS["page_views"], early]}
    for name, schema in RAW_TABLES.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in data[name]]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    funnel = journey_jobs.returning_device_funnel(spark, str(tmp_path)).filter("device_group = 'returning'")
    assert same(funnel.collect(), [("returning", 1, "Main", 1, 100.0, 0, 0.0), ("returning", 2, "Loading", 1, 100.0, 0, 0.0)])
