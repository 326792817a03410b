"""Each query against its SQL statement run by DuckDB over the same tables."""

import pytest

from stridelake.queries import dashboard, derived, device, features, jobs, progress, records, sessions, weekly

from .oracle import assert_same_rows, data_dir

CASES = [
    (records.activity_records, records.ACTIVITY_RECORDS_SQL),
    (records.lap_records, records.LAP_RECORDS_SQL),
    (records.dedup_activities, records.DEDUP_ACTIVITIES_SQL),
    (records.dedup_laps, records.DEDUP_LAPS_SQL),
    (records.ledger_load, records.LEDGER_LOAD_SQL),
    (records.new_activities, records.NEW_ACTIVITIES_SQL),
    (records.laps_of_new_activities, records.LAPS_OF_NEW_ACTIVITIES_SQL),
    (records.rebuild_ledger, records.REBUILD_LEDGER_SQL),
    (records.insert_only_merge, records.INSERT_ONLY_MERGE_SQL),
    (records.key_audit, records.KEY_AUDIT_SQL),
    (records.feed_quarantine, records.FEED_QUARANTINE_SQL),
    (derived.split_title, derived.SPLIT_TITLE_SQL),
    (derived.parse_week_session, derived.PARSE_WEEK_SESSION_SQL),
    (derived.activity_units, derived.ACTIVITY_UNITS_SQL),
    (derived.parse_start, derived.PARSE_START_SQL),
    (derived.fill_workout_type, derived.FILL_WORKOUT_TYPE_SQL),
    (derived.drop_unlabelled, derived.DROP_UNLABELLED_SQL),
    (derived.lap_zone_distance, derived.LAP_ZONE_DISTANCE_SQL),
    (derived.zone_totals, derived.ZONE_TOTALS_SQL),
    (derived.zone_totals_first_start, derived.ZONE_TOTALS_FIRST_START_SQL),
    (derived.activity_zone_shares, derived.ACTIVITY_ZONE_SHARES_SQL),
    (derived.assign_plan_ids, derived.ASSIGN_PLAN_IDS_SQL),
    (derived.assign_plan_ids_shared, derived.ASSIGN_PLAN_IDS_SHARED_SQL),
    (derived.map_plan_aliases_query, derived.MAP_PLAN_ALIASES_SQL),
    (derived.apply_deletions, derived.APPLY_DELETIONS_SQL),
    (derived.apply_patches, derived.APPLY_PATCHES_SQL),
    (weekly.cumulative_weekly_volume, weekly.CUMULATIVE_WEEKLY_VOLUME_SQL),
    (weekly.weekly_total, weekly.WEEKLY_TOTAL_SQL),
    (weekly.update_weekly_volume, weekly.UPDATE_WEEKLY_VOLUME_SQL),
    (weekly.alias_weekly_volume, weekly.ALIAS_WEEKLY_VOLUME_SQL),
    (weekly.training_order, weekly.TRAINING_ORDER_SQL),
    (dashboard.weekly_summary, dashboard.WEEKLY_SUMMARY_SQL),
    (dashboard.plan_period_filter, dashboard.PLAN_PERIOD_FILTER_SQL),
    (dashboard.kpi_weekly_volume, dashboard.KPI_WEEKLY_VOLUME_SQL),
    (dashboard.kpi_total_distance, dashboard.KPI_TOTAL_DISTANCE_SQL),
    (dashboard.dashboard_summary, dashboard.DASHBOARD_SUMMARY_SQL),
    (dashboard.date_bounds, dashboard.DATE_BOUNDS_SQL),
    (dashboard.distinct_plans, dashboard.DISTINCT_PLANS_SQL),
    (dashboard.distinct_session_types, dashboard.DISTINCT_SESSION_TYPES_SQL),
    (dashboard.distance_by_session_type, dashboard.DISTANCE_BY_SESSION_TYPE_SQL),
    (dashboard.session_type_share, dashboard.SESSION_TYPE_SHARE_SQL),
    (dashboard.weekday_histogram, dashboard.WEEKDAY_HISTOGRAM_SQL),
    (dashboard.heartrate_box_stats, dashboard.HEARTRATE_BOX_STATS_SQL),
    (dashboard.distance_trend, dashboard.DISTANCE_TREND_SQL),
    (dashboard.duration_distance_points, dashboard.DURATION_DISTANCE_POINTS_SQL),
    (dashboard.speed_series, dashboard.SPEED_SERIES_SQL),
    (dashboard.latest_first, dashboard.LATEST_FIRST_SQL),
    (dashboard.latest_listings, dashboard.LATEST_LISTINGS_SQL),
    (progress.plan_week_compliance, progress.PLAN_WEEK_COMPLIANCE_SQL),
    (progress.zone_weekly_volume, progress.ZONE_WEEKLY_VOLUME_SQL),
    (progress.heartrate_trend, progress.HEARTRATE_TREND_SQL),
    (progress.lap_pace_drift, progress.LAP_PACE_DRIFT_SQL),
    (progress.weekly_load_alerts, progress.WEEKLY_LOAD_ALERTS_SQL),
    (progress.training_load, progress.TRAINING_LOAD_SQL),
    (jobs.transform_laps, jobs.TRANSFORM_LAPS_SQL),
    (jobs.transform_activities, jobs.TRANSFORM_ACTIVITIES_SQL),
    (jobs.incremental_sync, jobs.INCREMENTAL_SYNC_SQL),
    (jobs.backfill, jobs.BACKFILL_SQL),
    (jobs.corrected_history, jobs.CORRECTED_HISTORY_SQL),
    (features.impute_mean, features.IMPUTE_MEAN_SQL),
    (features.standardize_features, features.STANDARDIZE_FEATURES_SQL),
    (features.tfidf_session_type, features.TFIDF_SESSION_TYPE_SQL),
    (device.sport_period_filter, device.SPORT_PERIOD_FILTER_SQL),
    (device.device_export, device.DEVICE_EXPORT_SQL),
    (sessions.merged_sessions, sessions.MERGED_SESSIONS_SQL),
    (sessions.personal_bests, sessions.PERSONAL_BESTS_SQL),
]


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, query, sql, store):
    root = data_dir(store)
    assert_same_rows(query(spark, root), root, sql)
