"""Test that every query expressible in SQL matches DuckDB's rows, column names and types."""

import pytest

from ebbwatch.plans import (
    behaviour,
    cohorts,
    evaluation,
    features,
    incremental,
    ingestion,
    quality,
    reporting,
    rollout,
    scoring,
    streams,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.event_json_ingest: ingestion.TYPED_LOG_SQL,
    ingestion.feature_csv_ingest: ingestion.TYPED_FEATURE_FILES_SQL,
    ingestion.labelled_events: ingestion.LABELLED_EVENTS_SQL,
    quality.cleaning_audit: quality.CLEANING_AUDIT_SQL,
    quality.ingest_audit: quality.LINE_AUDIT_SQL,
    quality.log_schema_discovery: quality.LOG_SCHEMA_SQL,
    quality.log_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.page_mix_drift: quality.PAGE_DRIFT_SQL,
    quality.delivery_audit: quality.DELIVERY_AUDIT_SQL,
    quality.heavy_accounts: quality.HEAVY_ACCOUNTS_SQL,
    quality.feature_drift: quality.FEATURE_DRIFT_SQL,
    reporting.etl_job: reporting.RAW_LOG_FEATURES_SQL,
    reporting.level_report: reporting.LEVEL_REPORT_SQL,
    reporting.page_report: reporting.PAGE_REPORT_SQL,
    reporting.song_report: reporting.SONG_REPORT_SQL,
    reporting.page_chart_job: reporting.PAGE_SERIES_SQL,
    reporting.level_chart_job: reporting.LEVEL_SERIES_SQL,
    reporting.song_histogram: reporting.SONG_HISTOGRAM_SQL,
    reporting.report_reconciliation: reporting.RECONCILIATION_SQL,
    features.user_features: features.USER_FEATURES_SQL,
    features.engagement_features: features.ENGAGEMENT_FEATURES_SQL,
    features.user_page_counts: features.USER_PAGE_COUNTS_SQL,
    features.feature_table_preview: features.PREVIEW_SQL,
    features.training_vectors: features.TRAINING_VECTORS_SQL,
    features.scaled_features: features.SCALED_FEATURES_SQL,
    features.weekly_training_snapshots: features.WEEKLY_SNAPSHOTS_SQL,
    incremental.feature_table_upsert: incremental.MERGED_FEATURES_SQL,
    incremental.page_report_refresh: incremental.REFRESHED_PAGE_REPORT_SQL,
    incremental.event_store_merge: incremental.DISTINCT_LABELLED_EVENTS_SQL,
    cohorts.churned_users: cohorts.CHURNED_USERS_SQL,
    cohorts.churn_rate_by_segment: cohorts.SEGMENT_CHURN_SQL,
    cohorts.downgrade_labels: cohorts.DOWNGRADE_LABELS_SQL,
    cohorts.cohort_action_rates: cohorts.ACTION_RATES_SQL,
    cohorts.page_leak_screen: cohorts.LABEL_LEAKAGE_SQL,
    cohorts.top_songs_by_cohort: cohorts.COHORT_TOP_SONGS_SQL,
    cohorts.cohort_feature_contrast: cohorts.FEATURE_CONTRAST_SQL,
    cohorts.feature_correlations: cohorts.FEATURE_CORRELATIONS_SQL,
    behaviour.favourite_songs: behaviour.FAVOURITE_SONGS_SQL,
    behaviour.session_summaries: behaviour.SESSION_SUMMARIES_SQL,
    behaviour.level_spells: behaviour.LEVEL_SPELLS_SQL,
    behaviour.weekly_churn_rate: behaviour.WEEKLY_CHURN_SQL,
    behaviour.retention_by_start_week: behaviour.RETENTION_SQL,
    behaviour.survival_curve: behaviour.SURVIVAL_SQL,
    behaviour.activity_before_cancel: behaviour.PRE_CANCELLATION_ACTIVITY_SQL,
    behaviour.user_activity_trend: behaviour.ACTIVITY_TREND_SQL,
    behaviour.plan_change_funnel: behaviour.FUNNELS_SQL,
    behaviour.page_transitions: behaviour.PAGE_TRANSITIONS_SQL,
    scoring.fresh_log_scoring_job: scoring.FRESH_LOG_SCORES_SQL,
    scoring.saved_tree_scores: scoring.TREE_SCORES_SQL,
    scoring.at_risk_users: scoring.AT_RISK_SQL,
    rollout.retention_campaign_job: rollout.CAMPAIGN_SQL,
    evaluation.model_leaderboard: evaluation.LEADERBOARD_SQL,
    evaluation.class_metrics: evaluation.CLASS_METRICS_SQL,
    evaluation.ranking_metrics: evaluation.RANKING_METRICS_SQL,
    evaluation.threshold_sweep: evaluation.THRESHOLD_SWEEP_SQL,
    evaluation.lift_by_decile: evaluation.DECILE_LIFT_SQL,
    streams.stream_json_ingest: streams.DATED_CLEAN_EVENTS_SQL,
    streams.stream_user_features: streams.STANDARD_FEATURES_SQL,
    streams.stream_page_report: streams.LIVE_PAGE_REPORT_SQL,
    streams.stream_hourly_activity: streams.HOURLY_ACTIVITY_SQL,
    streams.stream_cancel_alerts: streams.CANCEL_ALERTS_SQL,
    streams.stream_churn_scores: streams.REMAINING_USER_SCORES_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, small_dir, query):
    assert_matches_sql(query(spark, small_dir), small_dir, SQL_BY_QUERY[query])


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_scale_code_paths(
    spark, at_scale, odd_dir, query
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_BY_QUERY[query])


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, SQL_BY_QUERY[query])
