"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs from ``source_dir`` and returns the result
as a lazy DataFrame.  Jobs that also write (loads, quarantines, streams)
put their output below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgescope.operators import (activity, approx, churn, clusters, cohorts, decode, drivers,
                                   forecast, history, journeys, launches, marts, names, profile,
                                   quality, restated, retention, scripts, staging)
from bridgescope.plans import monthly_table, pipeline, warehouse
from bridgescope.plans.models import SHARED_MODELS, Models, write_models
from bridgescope.plans.stored_tables import read_stored_table
from bridgescope.session import checkpoint_root, run_folder
from bridgescope.sources import blocks, csv_files, explorer, timeline
from bridgescope.sources.tables import (DEPOSIT_SCHEMA, EXPLORER_PAGE_SCHEMA, RAW_LOG_SCHEMA,
                                         RAW_TX_SCHEMA, TRANSACTION_SCHEMA, read_table,
                                         table_stream_path)
from bridgescope.streaming import incremental


def _models(spark: SparkSession, source_dir: str, **params) -> Models:
    return Models.from_folder(spark, source_dir, **params)


# Staging and intermediate models

def staged_deposits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposits inside the analysis window under the model's column names."""
    return _models(spark, source_dir).staged_deposits


def staged_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """L2 transactions under the model's column names, addresses lower-cased."""
    return _models(spark, source_dir).staged_transactions


def classified_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each L2 transaction with its activity bucket, month and day."""
    return _models(spark, source_dir).classified_transactions


def user_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each depositor's first deposit time, date and month, count and ETH bridged."""
    return _models(spark, source_dir).user_cohorts


def user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohorts with segment, volume tier and rank by ETH inside the cohort month."""
    return _models(spark, source_dir).user_segments


def monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sender and month: counts, active days, recipients, ETH and level."""
    return _models(spark, source_dir).monthly_activity


def user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user mart: segment, lifetime activity, churn flag and engagement."""
    return _models(spark, source_dir).user_dimension


# Retention

def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retention matrix per cohort month, segment and months since bridging."""
    return _models(spark, source_dir).cohort_retention()


def cohort_retention_consecutive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retention matrix counting users active in every month 0..N."""
    return _models(spark, source_dir).cohort_retention(consecutive=True)


def tier_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retention matrix split by volume tier."""
    return _models(spark, source_dir).cohort_retention(group="user_tier")


def relative_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each depositor's active months as offsets from the cohort month."""
    return _models(spark, source_dir).relative_activity


def activation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depositors active in their cohort month, the bridge contract excluded."""
    m = _models(spark, source_dir)
    return retention.activation_counts(m.segmented_users, m.wallet_months, m.excluded_sender)


def activity_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest and latest runs of consecutive active months per depositor."""
    m = _models(spark, source_dir)
    return retention.activity_streaks(m.segmented_users, m.relative_activity)


def retention_active_within_cohort_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matrix rows with more active users than the cohort."""
    return retention.active_within_cohort_check(_models(spark, source_dir).cohort_retention())


def retention_month_zero_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort and segment pairs with nobody active in month 0."""
    m = _models(spark, source_dir)
    return retention.month_zero_check(m.segmented_users, m.cohort_retention())


def retention_rate_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matrix rows whose retention rate is outside 0-100."""
    return retention.rate_range_check(_models(spark, source_dir).cohort_retention())


# Cohort and user summaries

def top_wallets_per_cohort(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k wallets that bridged the most ETH in each cohort month."""
    return cohorts.top_wallets_per_cohort(_models(spark, source_dir).segmented_users, k)


def segment_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wallets, deposits and ETH per segment and tier."""
    return cohorts.segment_tier_summary(_models(spark, source_dir).segmented_users)


def whale_threshold_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whales with at most the threshold bridged (should be none)."""
    return cohorts.whale_threshold_check(_models(spark, source_dir).segmented_users)


def engagement_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depositors and churned depositors per cohort, segment and engagement."""
    return activity.engagement_summary(_models(spark, source_dir).user_dimension_unranked)


def cohort_churn_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per cohort month and segment."""
    return activity.cohort_churn_rates(_models(spark, source_dir).user_dimension_unranked)


def non_depositor_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity span and volume of L2 senders that never deposited."""
    m = _models(spark, source_dir)
    return activity.non_depositor_senders(m.monthly_activity, m.user_cohorts)


def monthly_active_depositors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: active senders, depositors, new and returning ones."""
    m = _models(spark, source_dir)
    return activity.monthly_active_depositors(m.wallet_months, m.segmented_users)


def time_to_first_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each depositor's first L2 transaction after the first deposit."""
    m = _models(spark, source_dir)
    return activity.time_to_first_activity(m.user_cohorts, m.staged_transactions)


# Decoding

def _written(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and return the written table."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def decode_bridge_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode raw logs into the decoded table, with a per-field report of nulled values."""
    raw = read_table(spark, source_dir, "raw_bridge_logs")
    out = run_folder(spark, "decoded_logs")
    decode.log_decode_report(raw).write.mode("overwrite").parquet(os.path.join(out, "report"))
    return _written(decode.decode_bridge_logs(raw), os.path.join(out, "rows"))


def bad_log_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw log rows that cannot be fully decoded to a quarantine table."""
    quarantined = decode.bad_log_quarantine(read_table(spark, source_dir, "raw_bridge_logs"))
    return _written(quarantined, run_folder(spark, "quarantine"))


def normalize_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the normalized table and the count of duplicate raw rows removed."""
    raw = read_table(spark, source_dir, "raw_wallet_txns")
    out = run_folder(spark, "normalized")
    decode.duplicate_rows_removed(raw).write.mode("overwrite").parquet(
        os.path.join(out, "report"))
    return _written(decode.normalize_transactions(raw), os.path.join(out, "rows"))


def transaction_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hashes seen on several raw rows, with how the copies differ."""
    return decode.transaction_duplicate_report(read_table(spark, source_dir, "raw_wallet_txns"))


# Marts

def activity_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and users per month, bucket, segment and tier, with shares."""
    m = _models(spark, source_dir)
    return marts.activity_buckets(m.classified_transactions, m.segmented_users)


def wallet_trading_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each depositor's deposits by time-of-day session."""
    return marts.wallet_trading_sessions(_models(spark, source_dir).staged_deposits)


def session_mix_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depositors and deposits per segment and dominant session."""
    m = _models(spark, source_dir)
    return marts.session_mix_by_segment(marts.wallet_trading_sessions(m.staged_deposits),
                                        m.segmented_users)


def contract_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, senders and failures per month and recipient."""
    return marts.contract_popularity(_models(spark, source_dir).staged_transactions)


def failed_transaction_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of failed transactions per month and bucket."""
    return marts.failed_transaction_rates(_models(spark, source_dir).staged_transactions)


def fees_by_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gas fees in ETH per month and bucket."""
    return marts.fees_by_bucket(_models(spark, source_dir).staged_transactions)


def unclassified_signatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signatures no bucket rule matches, with their usage."""
    return marts.unclassified_signatures(_models(spark, source_dir).classified_transactions)


def daily_bridge_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposits, depositors, first-time depositors and ETH per UTC day."""
    m = _models(spark, source_dir)
    return marts.daily_bridge_flows(m.staged_deposits, m.user_cohorts)


# Profiles of the loaded tables

def deposit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposit count, total ETH and time span of the loaded table."""
    return profile.deposit_summary(read_table(spark, source_dir, "bridge_deposits"))


def deposit_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and wallets overall and in the first and last 360 days."""
    return profile.deposit_window_counts(read_table(spark, source_dir, "bridge_deposits"))


def depositor_wallets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct depositing wallets from the start date on."""
    return profile.depositor_wallets(read_table(spark, source_dir, "bridge_deposits"))


def wallet_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (wallet, transaction) pair where a depositor sent or received it."""
    deposits = read_table(spark, source_dir, "bridge_deposits")
    txs = read_table(spark, source_dir, "l2_transactions")
    return profile.wallet_transactions(txs, profile.wallet_list(deposits))


def wallet_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wallets listed, wallets with transactions, and pairs found."""
    deposits = read_table(spark, source_dir, "bridge_deposits")
    txs = read_table(spark, source_dir, "l2_transactions")
    wallets = profile.wallet_list(deposits)
    return profile.wallet_coverage(wallets, profile.wallet_transactions(txs, wallets))


# Quality

def _write_report(spark: SparkSession, folder: str | None, values: dict) -> None:
    """One JSON line about a job, in the given folder or a fresh one of the shared folder."""
    line = spark.createDataFrame([(json.dumps(values),)], "report string")
    line.write.text(folder or run_folder(spark, "report"))


def _with_verdict(report: DataFrame, report_dir: str | None) -> DataFrame:
    """Write down whether a validation passed as a whole, and return its rows."""
    checkpoint_root(report.sparkSession)
    report = report.checkpoint()
    _write_report(report.sparkSession, report_dir, {"passed": quality.passed(report)})
    return report


def validate_bridge_logs(spark: SparkSession, source_dir: str,
                         report_dir: str | None = None) -> DataFrame:
    """Reconciliation of decoded bridge logs with the raw rows; the verdict goes to a report."""
    raw = read_table(spark, source_dir, "raw_bridge_logs")
    return _with_verdict(quality.validate_logs(raw, decode.decode_bridge_logs(raw)), report_dir)


def validate_transactions(spark: SparkSession, source_dir: str,
                          report_dir: str | None = None) -> DataFrame:
    """Reconciliation of normalized transactions with the raw rows; the verdict goes to a report."""
    raw = read_table(spark, source_dir, "raw_wallet_txns")
    report = quality.validate_transactions(raw, decode.normalize_transactions(raw))
    return _with_verdict(report, report_dir)


def accepted_values_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside their accepted lists, per model column."""
    return quality.accepted_values_check(_models(spark, source_dir).checked_models())


def model_key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys per model that must be unique."""
    return quality.model_key_uniqueness_check(_models(spark, source_dir).checked_models())


def model_test_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All column tests and invariants over the models, one row per test."""
    m = _models(spark, source_dir, store=write_models(run_folder(spark, "tested_models")))
    return quality.model_test_report(m.all_models(), m.invariants())


# Sources: landed pages, raw logs, blocks and the timeline seed

# The bridge contract and the signature of its deposit event.
BRIDGE_CONTRACT = "0xf4e60904d7a74188e88ed47ec2cfdce8cb556357"
DEPOSIT_EVENT = "0x4692eadec4ebd6d58ad6b9163438c0604a69e7be92ec8d87849f9c4ff51fde4e"


def scan_event_logs(spark: SparkSession, source_dir: str, address: str = BRIDGE_CONTRACT,
                    topic0: str = DEPOSIT_EVENT) -> DataFrame:
    """Raw logs of the bridge contract and event, over all blocks."""
    logs = read_table(spark, source_dir, "raw_bridge_logs")
    return explorer.scan_event_logs(logs, address, topic0)


def land_bridge_logs(spark: SparkSession, source_dir: str, address: str = BRIDGE_CONTRACT,
                     topic0: str = DEPOSIT_EVENT) -> DataFrame:
    """Write the raw log table of the bridge event from landed pages, and the failed pages."""
    rows, errors = explorer.land_bridge_logs(read_table(spark, source_dir, "explorer_pages"),
                                             address, topic0)
    out = run_folder(spark, "landed_logs")
    errors.write.mode("overwrite").parquet(os.path.join(out, "errors"))
    return _written(rows, os.path.join(out, "rows"))


def land_wallet_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw transaction table from landed pages, and the failed pages."""
    rows, errors = explorer.land_wallet_pages(read_table(spark, source_dir, "explorer_pages"))
    out = run_folder(spark, "landed_txs")
    errors.write.mode("overwrite").parquet(os.path.join(out, "errors"))
    return _written(rows, os.path.join(out, "rows"))


def block_chunk_counts(spark: SparkSession, source_dir: str, from_block: int = 17_000_000,
                       to_block: int = 30_000_000, chunk_size: int = 100_000) -> DataFrame:
    """Raw logs per block chunk with a running total."""
    return explorer.block_chunk_counts(read_table(spark, source_dir, "raw_bridge_logs"),
                                       from_block, to_block, chunk_size)


def block_at_date(spark: SparkSession, source_dir: str, closest: str = "before") -> DataFrame:
    """Per chain and date, the block nearest midnight UTC on the chosen side (before by default)."""
    return blocks.block_at_date(read_table(spark, source_dir, "chain_blocks"), closest)


def read_product_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product timeline seed as typed rows."""
    return timeline.read_product_timeline(read_table(spark, source_dir, "product_timeline"))


# Warehouse loads and publishing

def load_deposits(spark: SparkSession, source_dir: str, report_dir: str | None = None) -> DataFrame:
    """Decode the raw logs and load them into a fresh deposit table, all or nothing.

    The report holds the number of rows loaded and each violated constraint with its count.
    """
    target = run_folder(spark, "bridge_deposits")
    decoded = decode.decode_bridge_logs(read_table(spark, source_dir, "raw_bridge_logs"))
    result = warehouse.load_deposits(decoded, target)
    _write_report(spark, report_dir, asdict(result))
    return warehouse.loaded_rows(spark, result, target)


def load_transactions(spark: SparkSession, source_dir: str,
                      report_dir: str | None = None) -> DataFrame:
    """Normalize the raw transactions and load them into a fresh table, all or nothing.

    The report is like that of ``load_deposits``.
    """
    target = run_folder(spark, "l2_transactions")
    normalized = decode.normalize_transactions(read_table(spark, source_dir, "raw_wallet_txns"))
    result = warehouse.load_transactions(normalized, target)
    _write_report(spark, report_dir, asdict(result))
    return warehouse.loaded_rows(spark, result, target)


def load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both warehouse tables from raw rows, setting bad rows aside; counts and verdict per table."""
    return pipeline.load_with_quarantine(read_table(spark, source_dir, "raw_bridge_logs"),
                                         read_table(spark, source_dir, "raw_wallet_txns"),
                                         run_folder(spark, "warehouse"))


def warehouse_table_status(spark: SparkSession, source_dir: str,
                           names: tuple[str, ...] = ("bridge_deposits", "l2_transactions",
                                                     "missing_table")) -> DataFrame:
    return warehouse.table_status(spark, source_dir, list(names))


def merge_transactions(spark: SparkSession, source_dir: str,
                       report_dir: str | None = None) -> DataFrame:
    """Upsert the normalized raw transactions into the transaction table by hash.

    The report holds the numbers of rows inserted and replaced.
    """
    target = run_folder(spark, "l2_transactions_merged")
    current = read_table(spark, source_dir, "l2_transactions")
    updates = decode.normalize_transactions(read_table(spark, source_dir, "raw_wallet_txns"))
    _write_report(spark, report_dir,
                  asdict(warehouse.merge_transactions(current, updates, target)))
    return spark.read.parquet(target)


def publish_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging and intermediate views and write the four marts."""
    folder = run_folder(spark, "marts")
    m = _models(spark, source_dir, store=write_models(os.path.join(folder, "shared"), SHARED_MODELS))
    return warehouse.publish_models(m.views(), m.marts(), folder)


def retention_from_raw(spark: SparkSession, source_dir: str, address: str = BRIDGE_CONTRACT,
                       topic0: str = DEPOSIT_EVENT) -> DataFrame:
    """The retention matrix computed straight from the raw tables."""
    raw_logs = read_table(spark, source_dir, "raw_bridge_logs")
    raw_txs = read_table(spark, source_dir, "raw_wallet_txns")
    return pipeline.retention_from_raw(raw_logs, raw_txs, run_folder(spark, "from_raw"),
                                       address, topic0)


# Streaming jobs, each run once over what has landed (availableNow)

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = run_folder(spark, purpose)
    return os.path.join(base, "out"), os.path.join(base, "_checkpoint")


def streaming_deposit_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_decode")
    incremental.decode_logs_stream(spark, table_stream_path(source_dir, "raw_bridge_logs"),
                                   RAW_LOG_SCHEMA, out, ckpt)
    return spark.read.parquet(out)


def ingest_pages_incrementally(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_pages")
    incremental.ingest_wallet_pages_stream(
        spark, table_stream_path(source_dir, "explorer_pages"), EXPLORER_PAGE_SCHEMA, out, ckpt)
    rows, _ = incremental.ingested_pages(spark, out)
    return rows


def streaming_transaction_dedupe(spark: SparkSession, source_dir: str,
                                 report_dir: str | None = None) -> DataFrame:
    """One normalized row per hash; the report holds the number of duplicates removed."""
    out, ckpt = _stream_dirs(spark, "stream_dedupe")
    incremental.dedupe_transactions_stream(
        spark, table_stream_path(source_dir, "raw_wallet_txns"), RAW_TX_SCHEMA, out, ckpt)
    _write_report(spark, report_dir, incremental.removed_duplicates(spark, out).first().asDict())
    return incremental.deduped_transactions(spark, out)


def streaming_user_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_cohorts")
    incremental.user_cohorts_stream(
        spark, table_stream_path(source_dir, "bridge_deposits"), DEPOSIT_SCHEMA, out, ckpt)
    return incremental.current_cohorts(spark, out)


def streaming_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_monthly")
    incremental.monthly_activity_stream(
        spark, table_stream_path(source_dir, "l2_transactions"), TRANSACTION_SCHEMA, out, ckpt)
    return incremental.current_monthly_activity(spark, out)


def streaming_daily_bridge_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream_daily")
    incremental.daily_flows_stream(
        spark, table_stream_path(source_dir, "bridge_deposits"), DEPOSIT_SCHEMA, out, ckpt)
    return incremental.current_daily_flows(spark, out)


# Approximate, graph and model jobs

def approx_monthly_active_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct senders per month (HyperLogLog)."""
    return approx.approx_monthly_active_senders(_models(spark, source_dir).staged_transactions)


def approx_deposit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile deposit per month."""
    return approx.approx_deposit_quantiles(_models(spark, source_dir).staged_deposits)


def approx_top_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most used recipients per month with estimated counts."""
    return approx.approx_top_contracts(_models(spark, source_dir).staged_transactions)


def approx_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retention matrix with sketched active-user counts."""
    m = _models(spark, source_dir)
    return approx.approx_cohort_retention(m.segmented_users, m.wallet_months)


def funding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depositors linked by direct ETH transfers, grouped into clusters."""
    m = _models(spark, source_dir)
    return clusters.funding_clusters(m.staged_transactions, m.user_cohorts)


def churn_risk_model(spark: SparkSession, source_dir: str,
                     report_dir: str | None = None) -> DataFrame:
    """Churn probability per depositor from early-month activity; the report holds the held-out AUC."""
    m = _models(spark, source_dir)
    scores, auc = churn.churn_risk_scores(m.user_dimension_unranked, m.monthly_activity,
                                          m.as_of[:7])
    _write_report(spark, report_dir, {"auc": auc})
    return scores


# Further reports

def log_decode_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw log field, values that decoding set to NULL."""
    return decode.log_decode_report(read_table(spark, source_dir, "raw_bridge_logs"))


def monthly_bridge_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposits, depositors, ETH and fees per month and segment."""
    m = _models(spark, source_dir)
    return profile.monthly_bridge_volume(m.staged_deposits, m.segmented_users)


def transaction_dedupe_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows, distinct hashes and duplicates removed."""
    return decode.duplicate_rows_removed(read_table(spark, source_dir, "raw_wallet_txns"))


def cohort_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """L2 ETH moved per cohort and months since bridging, with the running total."""
    m = _models(spark, source_dir)
    return retention.cohort_value(m.segmented_users, m.monthly_activity)


def bridge_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depositors who bridged back to L1, how soon, and the ETH they took back."""
    m = _models(spark, source_dir)
    return journeys.bridge_round_trips(m.user_cohorts, m.staged_transactions)


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depositors per cohort by volume tier in their first and latest deposit month."""
    return journeys.segment_migration(_models(spark, source_dir).staged_deposits)


# Exchange by CSV files

def decode_logs_through_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode raw logs that arrive as CSV files, and hand on the decoded rows as CSV files."""
    out = run_folder(spark, "csv_logs")
    raw_dir, decoded_dir = os.path.join(out, "raw"), os.path.join(out, "decoded")
    csv_files.write_csv(read_table(spark, source_dir, "raw_bridge_logs"), raw_dir)
    decoded = decode.decode_bridge_logs(csv_files.read_raw_log_csv(spark, raw_dir))
    csv_files.write_csv(decoded, decoded_dir)
    return csv_files.read_decoded_csv(spark, decoded_dir, decoded.schema)


def transactions_csv_exchange(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the transaction table as CSV files and load them back with the table's types."""
    out = run_folder(spark, "csv_transactions")
    csv_files.write_csv(read_table(spark, source_dir, "l2_transactions"), out)
    return csv_files.read_decoded_csv(spark, out, TRANSACTION_SCHEMA)


def recipient_activity_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort and segment, depositors that are active only through the wallet they bridged to."""
    m = _models(spark, source_dir)
    return journeys.recipient_activity_gap(m.segmented_users, m.staged_deposits, m.staged_transactions)


def first_activity_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per first activity on L2 and segment, depositors, and how many came back or churned."""
    m = _models(spark, source_dir)
    return journeys.first_activity_outcomes(m.segmented_users, m.staged_transactions, m.wallet_months, m.as_of)


def launch_month_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product launch with new depositors and active senders in the months around it."""
    return launches.launch_month_activity(read_table(spark, source_dir, "product_timeline"),
                                          monthly_active_depositors(spark, source_dir))


def scripted_wallets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Senders that act like scripts rather than people, with what gives them away."""
    return scripts.scripted_wallets(_models(spark, source_dir).staged_transactions)


def retention_without_scripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retention matrix of the depositors that don't act like scripts."""
    m = _models(spark, source_dir)
    people = m.segmented_users.join(scripts.scripted_wallets(m.staged_transactions), "user_address", "left_anti")
    return retention.cohort_retention(people, m.wallet_months, excluded_sender=m.excluded_sender)


def retention_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retention rates that cohorts will reach in months to come."""
    m = _models(spark, source_dir)
    counts = retention.retention_counts(retention.activity_masks(m.segmented_users, m.wallet_months))
    return forecast.retention_forecast(_written(counts, run_folder(spark, "retention_counts")), m.as_of)


def recover_function_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names for transactions that came without one, from other calls of the same method."""
    return names.recover_function_names(_models(spark, source_dir).staged_transactions)


def retention_drivers(spark: SparkSession, source_dir: str, months: int = 3) -> DataFrame:
    """Retention after some months by bridged volume, transactions, time zone and main activity."""
    m = _models(spark, source_dir)
    return drivers.retention_drivers(m.segmented_users, m.staged_transactions, m.monthly_activity,
                                     m.wallet_trading_sessions, months)


def restated_retention(spark: SparkSession, source_dir: str,
                       published_at: dt.datetime = monthly_table.DEFAULT_SINCE) -> DataFrame:
    """Cells of the retention matrix that changed through data loaded after it was published."""
    tables = [read_table(spark, source_dir, name) for name in ("bridge_deposits", "l2_transactions")]
    published = Models(*(table.filter(restated.loaded_before(published_at)) for table in tables))
    return restated.restated_retention(published.cohort_retention(), Models(*tables).cohort_retention())


# Upkeep of stored data

def pages_to_refetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The explorer requests still to be made so that no page is missing."""
    return explorer.pages_to_refetch(read_table(spark, source_dir, "explorer_pages"))


def refresh_changed_months(spark: SparkSession, source_dir: str,
                           since: dt.datetime = monthly_table.DEFAULT_SINCE) -> DataFrame:
    """Store the monthly activity of the transactions loaded before ``since``, then add the later ones."""
    path = os.path.join(run_folder(spark, "monthly"), "monthly_activity")
    transactions = read_table(spark, source_dir, "l2_transactions")
    earlier = transactions.filter(~F.coalesce(F.col("loaded_at") >= F.lit(since), F.lit(False)))
    monthly_table.write_monthly_table(activity.monthly_activity(staging.stage_transactions(earlier)), path)
    return monthly_table.refresh_changed_months(transactions, path, since)


def extraction_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blocks of the analysis window whose bridge logs were never fully fetched."""
    found = blocks.block_at_date(read_table(spark, source_dir, "chain_blocks"), "before").filter("chain_id = 1")
    at = {r.date.isoformat(): r.block_number for r in found.filter(
        F.col("date").cast("string").isin(staging.WINDOW_START, staging.WINDOW_END)).collect()}
    return explorer.extraction_gaps(read_table(spark, source_dir, "explorer_pages"),
                                    at.get(staging.WINDOW_START), at.get(staging.WINDOW_END))


def replace_deposit_period(spark: SparkSession, source_dir: str, start: str = "2025-06-01", end: str = "2025-07-01",
                           report_dir: str | None = None) -> DataFrame:
    """The deposit table with one period extracted anew; the report holds the rows removed and added."""
    folder = run_folder(spark, "replaced_period")
    target = os.path.join(folder, "bridge_deposits")
    decoded = decode.decode_bridge_logs(read_table(spark, source_dir, "raw_bridge_logs"))
    removed, added = warehouse.replace_period(
        decoded, read_table(spark, source_dir, "bridge_deposits"), target, os.path.join(folder, "quarantine"),
        *(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc) for day in (start, end)))
    _write_report(spark, report_dir, {"removed": removed, "added": added})
    return read_stored_table(spark, target, DEPOSIT_SCHEMA)


def user_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write when each depositor's segment, tier, churn flag and engagement changed, by monthly snapshots."""
    m = _models(spark, source_dir)
    return _written(history.user_status_history(m.staged_deposits, m.wallet_months), run_folder(spark, "status_history"))


def rolling_active_senders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated senders of the last 3, 6 and 12 months, from summaries stored by month."""
    folder = run_folder(spark, "sender_summaries")
    return approx.rolling_active_senders(
        _written(approx.sender_summaries(_models(spark, source_dir).staged_transactions), folder))
