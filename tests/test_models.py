"""Every model and mart against its DuckDB statement over the same tables."""

import os

import pytest

from bridgescope.operators import (activity, clusters, cohorts, decode, drivers, history, journeys,
                                   launches, marts, names, profile, quality, restated, retention,
                                   staging)
from bridgescope.sources import blocks, explorer, timeline
from bridgescope.streaming import incremental
from bridgescope.plans import jobs, monthly_table, pipeline, warehouse
from bridgescope.plans.models import self_contained
from compare import assert_same, duck

CASES = {
    "staged_deposits": staging.STAGED_DEPOSITS_SQL,
    "staged_transactions": staging.STAGED_TRANSACTIONS_SQL,
    "classified_transactions": staging.CLASSIFIED_TRANSACTIONS_SQL,
    "user_cohorts": cohorts.USER_COHORTS_SQL,
    "user_segments": cohorts.USER_SEGMENTS_SQL,
    "monthly_activity": activity.MONTHLY_ACTIVITY_SQL,
    "user_dimension": activity.USER_DIMENSION_SQL,
    "cohort_retention": retention.COHORT_RETENTION_SQL,
    "cohort_retention_consecutive": retention.COHORT_RETENTION_CONSECUTIVE_SQL,
    "tier_retention": retention.TIER_RETENTION_SQL,
    "relative_activity": retention.RELATIVE_ACTIVITY_SQL,
    "activation_counts": retention.ACTIVATION_COUNTS_SQL,
    "top_wallets_per_cohort": cohorts.TOP_WALLETS_PER_COHORT_SQL,
    "segment_tier_summary": cohorts.SEGMENT_TIER_SUMMARY_SQL,
    "activity_buckets": marts.ACTIVITY_BUCKETS_SQL,
    "wallet_trading_sessions": marts.WALLET_TRADING_SESSIONS_SQL,
    "session_mix_by_segment": marts.SESSION_MIX_BY_SEGMENT_SQL,
    "contract_popularity": marts.CONTRACT_POPULARITY_SQL,
    "failed_transaction_rates": marts.FAILED_TRANSACTION_RATES_SQL,
    "fees_by_bucket": marts.FEES_BY_BUCKET_SQL,
    "unclassified_signatures": marts.UNCLASSIFIED_SIGNATURES_SQL,
    "daily_bridge_flows": marts.DAILY_BRIDGE_FLOWS_SQL,
    "engagement_summary": activity.ENGAGEMENT_SUMMARY_SQL,
    "cohort_churn_rates": activity.COHORT_CHURN_RATES_SQL,
    "non_depositor_senders": activity.NON_DEPOSITOR_SENDERS_SQL,
    "monthly_active_depositors": activity.MONTHLY_ACTIVE_DEPOSITORS_SQL,
    "time_to_first_activity": activity.TIME_TO_FIRST_ACTIVITY_SQL,
    "activity_streaks": retention.ACTIVITY_STREAKS_SQL,
    "retention_month_zero_check": retention.RETENTION_MONTH_ZERO_CHECK_SQL,
    "whale_threshold_check": cohorts.WHALE_THRESHOLD_CHECK_SQL,
    "monthly_bridge_volume": profile.MONTHLY_BRIDGE_VOLUME_SQL,
    "accepted_values_check": quality.ACCEPTED_VALUES_CHECK_SQL,
    "model_key_uniqueness_check": quality.MODEL_KEY_UNIQUENESS_CHECK_SQL,
    "retention_active_within_cohort_check": retention.RETENTION_ACTIVE_WITHIN_COHORT_CHECK_SQL,
    "retention_rate_range_check": retention.RETENTION_RATE_RANGE_CHECK_SQL,
    "funding_clusters": clusters.FUNDING_CLUSTERS_SQL,
    "cohort_value": retention.COHORT_VALUE_SQL,
    "bridge_round_trips": journeys.BRIDGE_ROUND_TRIPS_SQL,
    "segment_migration": journeys.SEGMENT_MIGRATION_SQL,
    "recipient_activity_gap": journeys.RECIPIENT_ACTIVITY_GAP_SQL,
    "first_activity_outcomes": journeys.FIRST_ACTIVITY_OUTCOMES_SQL,
    "launch_month_activity": launches.LAUNCH_MONTH_ACTIVITY_SQL,
    "user_status_history": history.USER_STATUS_HISTORY_SQL,
    "recover_function_names": names.RECOVER_FUNCTION_NAMES_SQL,
    "retention_drivers": drivers.RETENTION_DRIVERS_SQL,
}

PLAIN = {
    "deposit_summary": profile.DEPOSIT_SUMMARY_SQL,
    "deposit_window_counts": profile.DEPOSIT_WINDOW_COUNTS_SQL,
    "depositor_wallets": profile.DEPOSITOR_WALLETS_SQL,
    "wallet_transactions": profile.WALLET_TRANSACTIONS_SQL,
    "wallet_coverage": profile.WALLET_COVERAGE_SQL,
    "decode_bridge_logs": decode.DECODE_BRIDGE_LOGS_SQL,
    "bad_log_quarantine": decode.BAD_LOG_QUARANTINE_SQL,
    "transaction_duplicate_report": decode.TRANSACTION_DUPLICATE_REPORT_SQL,
    "validate_bridge_logs": quality.VALIDATE_BRIDGE_LOGS_SQL,
    "scan_event_logs": explorer.SCAN_EVENT_LOGS_SQL,
    "land_bridge_logs": explorer.LAND_BRIDGE_LOGS_SQL,
    "land_wallet_pages": explorer.LAND_WALLET_PAGES_SQL,
    "pages_to_refetch": explorer.PAGES_TO_REFETCH_SQL,
    "extraction_gaps": explorer.EXTRACTION_GAPS_SQL,
    "replace_deposit_period": pipeline.REPLACE_DEPOSIT_PERIOD_SQL,
    "restated_retention": restated.RESTATED_RETENTION_SQL,
    "refresh_changed_months": monthly_table.REFRESH_CHANGED_MONTHS_SQL,
    "block_chunk_counts": explorer.BLOCK_CHUNK_COUNTS_SQL,
    "block_at_date": blocks.BLOCK_AT_DATE_SQL,
    "read_product_timeline": timeline.READ_PRODUCT_TIMELINE_SQL,
    "normalize_transactions": decode.NORMALIZE_TRANSACTIONS_SQL,
    "validate_transactions": quality.VALIDATE_TRANSACTIONS_SQL,
    "transaction_dedupe_summary": decode.TRANSACTION_DEDUPE_SUMMARY_SQL,
    "log_decode_report": decode.LOG_DECODE_REPORT_SQL,
    "load_deposits": warehouse.LOAD_DEPOSITS_SQL,
    "load_transactions": warehouse.LOAD_TRANSACTIONS_SQL,
    "merge_transactions": warehouse.MERGE_TRANSACTIONS_SQL,
    "load_with_quarantine": pipeline.LOAD_WITH_QUARANTINE_SQL,
    "retention_from_raw": pipeline.RETENTION_FROM_RAW_SQL,
    "streaming_deposit_decode": incremental.STREAMING_DEPOSIT_DECODE_SQL,
    "ingest_pages_incrementally": incremental.INGEST_PAGES_INCREMENTALLY_SQL,
    "streaming_transaction_dedupe": incremental.STREAMING_TRANSACTION_DEDUPE_SQL,
    "streaming_user_cohorts": incremental.STREAMING_USER_COHORTS_SQL,
    "streaming_monthly_activity": incremental.STREAMING_MONTHLY_ACTIVITY_SQL,
    "streaming_daily_bridge_flows": incremental.STREAMING_DAILY_BRIDGE_FLOWS_SQL,
}

ORDERED = {"cohort_retention", "cohort_retention_consecutive", "tier_retention",
           "activity_buckets", "cohort_value", "retention_from_raw"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES) + sorted(PLAIN))
def test_query_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    sql = self_contained(CASES[name]) if name in CASES else PLAIN[name]
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duck(path), sql, ordered=name in ORDERED)
