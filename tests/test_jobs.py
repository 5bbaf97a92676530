"""Behaviour of jobs without a single exact answer: restarts, estimates, models and plans."""

import os
import tempfile

import pytest

from clickpath.plans import activity, journey_jobs
from clickpath.plans import pipeline as pl
from clickpath.sources.stored import is_complete
from clickpath.streaming import jobs as streaming


def test_journey_load_reads_only_complete_tables(spark, small):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "journey")
    os.makedirs(store)
    open(os.path.join(store, "part-0.parquet"), "w").close()  # a stopped write: files but no commit marker
    first = journey_jobs.load_journey(spark, small, location=store)
    assert is_complete(spark, store)
    again = journey_jobs.load_journey(spark, small, location=store)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert again.count() == journey_jobs.journey_row_count(spark, small).first()["rows"]


def test_streaming_ingest_restart_neither_loses_nor_repeats(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = streaming.ingest_event_log(spark, small, output=out).count()
    second = streaming.ingest_event_log(spark, small, output=out).count()
    assert first == second
    assert first == spark.read.parquet(os.path.join(small, "page_views.parquet")).select("id").distinct().count() + \
        spark.read.parquet(os.path.join(small, "screen_views.parquet")).select("id").distinct().count() + \
        spark.read.parquet(os.path.join(small, "presses.parquet")).select("id").distinct().count()


def _within(est, exact, rel):
    return (exact == 0 and est == 0) or abs(est - exact) <= rel * exact


def test_approx_step_users_within_five_percent(spark, odd):
    exact = {r.step_order: r.users for r in journey_jobs.onboarding_funnel(spark, odd).collect()}
    est = {r.step_order: r.users_estimate for r in journey_jobs.approx_step_users(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


def test_approx_daily_active_within_five_percent(spark, odd):
    exact = {r.activity_date: r for r in activity.daily_active_devices(spark, odd).collect()}
    est = {r.activity_date: r for r in activity.approx_daily_active_devices(spark, odd).collect()}
    assert set(est) == set(exact)
    for d, r in exact.items():
        assert _within(est[d].devices_estimate, r.devices, 0.05) and _within(est[d].accounts_estimate, r.accounts, 0.05)


def test_approx_quantiles_within_rank_error(spark, odd):
    durations = {}
    for r in activity._durations(spark, odd).collect():
        durations.setdefault(r.session_date, []).append(r.duration)
    for r in activity.approx_session_duration_quantiles(spark, odd).collect():
        vals = sorted(durations[r.session_date])
        assert r.sessions == len(vals)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert v in vals
            below = sum(x < v for x in vals) / len(vals)
            at_most = sum(x <= v for x in vals) / len(vals)
            assert below - 0.01 <= q <= at_most + 0.01


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [journey_jobs.dashboard_funnel, journey_jobs.onboarding_funnel])
def test_plans_avoid_pairwise_joins_and_python(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_funnel_from_the_journey_reads_the_log_once(spark, small):
    plan = _plan(journey_jobs.onboarding_funnel(spark, small)).split("Initial Plan")[0]
    assert plan.count("/page_views.parquet]") == 1


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(pl.access_purchases(spark, pl.tables_in(spark, small)))
    assert "PushedFilters: [IsNotNull(resource_type), EqualTo(resource_type,access)]" in plan
    assert "received_at" not in plan.split("ReadSchema")[1]


def test_repair_sweep_shuffles_once(spark, small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(pl.repaired_views(spark, pl.tables_in(spark, small)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(anonymous_id") == 1
    assert plan.count("Exchange") == 1


@pytest.fixture(scope="module")
def empty_folder(spark):
    from clickpath.sources.schemas import RAW_TABLES

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", [
    journey_jobs.dashboard_funnel, journey_jobs.onboarding_funnel, journey_jobs.journey_row_count,
    activity.session_duration_daily,
])
def test_empty_tables(spark, empty_folder, job):
    rows = job(spark, empty_folder).collect()
    if job in (journey_jobs.dashboard_funnel, journey_jobs.onboarding_funnel, activity.session_duration_daily):
        assert rows == []
    elif job is journey_jobs.journey_row_count:
        assert rows[0]["rows"] == 0
    else:
        assert [r.devices for r in rows] == [0] * 8
