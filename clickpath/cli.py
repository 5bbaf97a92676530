"""Command line: run one job over a folder of tables and show or write its result.

    python -m clickpath list
    python -m clickpath run dashboard_funnel /data/tracking --show 20
    python -m clickpath run user_journey /data/tracking --write /data/out/journey
    python -m clickpath store journey /data/tracking /data/store/journey --until "2026-11-01 00:00:00"
    python -m clickpath refresh journey /data/tracking /data/store/journey /data/store/journey-new --since "2026-11-01 00:00:00"

On a cluster, submit it with ``spark-submit -m clickpath ...`` or call the
job functions from your own application; the session of the environment is
used when one is active.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from clickpath.plans import (
    accounts, activity, buyers, catalog, core, dwell, graphs, incremental, journey_jobs, models, outages, paths, pipeline,
    purchases, quality, routes,
)
from clickpath.streaming import jobs as streaming

JOBS = {
    "event_log": core.build_event_log,
    "view_events": core.view_events,
    "session_repair": core.session_repair,
    "sessions": core.build_sessions,
    "access_sessions": core.access_sessions,
    "access_purchases": core.access_purchases,
    "purchase_attribution": core.purchase_attribution,
    "link_creators": core.link_creators,
    "session_events": core.session_events,
    "classified_events": core.classified_events,
    "resolved_session_identity": core.resolved_session_identity,
    "referral_attribution": core.referral_attribution,
    "user_journey": journey_jobs.build_user_journey,
    "journey_load": journey_jobs.load_journey,
    "journey_row_count": journey_jobs.journey_row_count,
    "journey_preview": journey_jobs.journey_preview,
    "stage_events": journey_jobs.stage_events,
    "step_users": journey_jobs.step_users,
    "funnel_conversion": journey_jobs.funnel_conversion,
    "onboarding_funnel": journey_jobs.onboarding_funnel,
    "dashboard_funnel": journey_jobs.dashboard_funnel,
    "daily_onboarding_funnel": journey_jobs.daily_onboarding_funnel,
    "funnel_by_platform": journey_jobs.funnel_by_platform,
    "funnel_by_referral": journey_jobs.funnel_by_referral,
    "referral_link_funnel": journey_jobs.referral_link_funnel,
    "weekly_funnel_trend": journey_jobs.weekly_funnel_trend,
    "funnel_by_resource": journey_jobs.funnel_by_resource,
    "funnel_time_of_day": journey_jobs.funnel_time_of_day,
    "session_depth_distribution": journey_jobs.session_depth_distribution,
    "funnel_conversion_intervals": journey_jobs.funnel_conversion_intervals,
    "funnel_by_cohort_week": journey_jobs.funnel_by_cohort_week,
    "approx_step_users": journey_jobs.approx_step_users,
    "signed_out_share": journey_jobs.signed_out_share,
    "daily_active_devices": activity.daily_active_devices,
    "approx_daily_active_devices": activity.approx_daily_active_devices,
    "weekly_retention_cohorts": activity.weekly_retention_cohorts,
    "late_arrival_report": activity.late_arrival_report,
    "gap_sessions": activity.gap_sessions,
    "session_duration_daily": activity.session_duration_daily,
    "approx_session_duration_quantiles": activity.approx_session_duration_quantiles,
    "duplicate_deliveries": quality.duplicate_deliveries,
    "event_dedup": quality.event_dedup,
    "event_quarantine": quality.event_quarantine,
    "repair_audit": quality.repair_audit,
    "session_repair_sensitivity": quality.session_repair_sensitivity,
    "orphan_press_sessions": quality.orphan_press_sessions,
    "multi_device_sessions": quality.multi_device_sessions,
    "session_conversion": purchases.session_conversion,
    "purchase_ledger": purchases.purchase_ledger,
    "purchase_match_audit": purchases.purchase_match_audit,
    "unattributed_purchases": purchases.unattributed_purchases,
    "time_to_purchase": purchases.time_to_purchase,
    "checkout_abandonment": purchases.checkout_abandonment,
    "resource_funnel": purchases.resource_funnel,
    "resource_funnel_daily": purchases.resource_funnel_daily,
    "top_paths_daily": paths.top_paths_daily,
    "heavy_hitter_paths": paths.heavy_hitter_paths,
    "step_transitions": paths.step_transitions,
    "session_paths": paths.session_paths,
    "step_backtracking": paths.step_backtracking,
    "last_step_reached": paths.last_step_reached,
    "ordered_funnel": paths.ordered_funnel,
    "time_between_steps": paths.time_between_steps,
    "category_counts": paths.category_counts,
    "stage_users": paths.stage_users,
    "device_account_conflicts": accounts.device_account_conflicts,
    "email_account_matches": accounts.email_account_matches,
    "account_activity": accounts.account_activity,
    "link_performance": accounts.link_performance,
    "referral_leaderboard": accounts.referral_leaderboard,
    "identity_clusters": graphs.identity_clusters,
    "referral_chain_roots": graphs.referral_chain_roots,
    "referral_tree_sizes": graphs.referral_tree_sizes,
    "person_funnel": graphs.person_funnel,
    "streaming_event_ingest": streaming.ingest_event_log,
    "streaming_step_users": streaming.live_step_users,
    "streaming_session_bounds": streaming.live_session_bounds,
    "streaming_purchase_attribution": streaming.live_purchase_attribution,
    "streaming_hourly_event_counts": streaming.live_hourly_event_counts,
    "journey_incremental_refresh": incremental.journey_incremental_refresh,
    "session_table_merge": incremental.session_table_merge,
    "conversion_propensity": models.conversion_propensity,
    "device_behavior_clusters": models.device_behavior_clusters,
    "automated_device_detection": models.automated_device_detection,
    "journey_catalog_table": catalog.journey_catalog_table,
    "first_purchase_curve": buyers.first_purchase_curve,
    "purchase_link_credit": buyers.purchase_link_credit,
    "tracking_outages": outages.tracking_outages,
    "step_dwell_by_platform": dwell.step_dwell_by_platform,
    "returning_device_funnel": journey_jobs.returning_device_funnel,
    "frequent_step_sequences": routes.frequent_step_sequences,
    "step_removal_effect": routes.step_removal_effect,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickpath", description="Run clickstream and funnel jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding <table>.parquet for the six raw tables")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--write", help="write the result as Parquet to this path instead of printing")
    for command, text in (("store", "build a table from scratch"), ("refresh", "bring a stored table up to date with rows received after --since")):
        p = sub.add_parser(command, help=text)
        p.add_argument("table", choices=["journey", "sessions"])
        p.add_argument("folder")
        if command == "refresh":
            p.add_argument("stored", help="path of the table as it is")
            p.add_argument("--since", required=True, help="rows received after this UTC time are new")
        p.add_argument("output", help="path to write to; nothing may exist there yet")
        p.add_argument("--until", help="only rows received by this UTC time")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = SparkSession.getActiveSession() or SparkSession.builder.appName("clickpath").getOrCreate()
    if args.command in ("store", "refresh"):
        tables = pipeline.tables_in(spark, args.folder).as_of(args.until)
        if args.command == "store":
            result = (pipeline.user_journey if args.table == "journey" else pipeline.sessions)(spark, tables)
        else:
            refresh = incremental.refresh_journey if args.table == "journey" else incremental.merge_sessions
            result = refresh(spark, tables, spark.read.parquet(args.stored), args.since)
        result.write.option("compression", "zstd").parquet(args.output)
        print(f"{args.output}: {spark.read.parquet(args.output).count()} rows")
        return 0
    result = JOBS[args.job](spark, args.folder)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
