"""Staging models: warehouse tables under the models' column names.

Staging lower-cases addresses once, so every later join on a wallet is a
plain equi-join.  The deposit window filter sits directly on the stored
``datetime`` column, so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_text
from bridgescope.functions.classify import activity_bucket, activity_bucket_sql

# The analysis window: first deposits from 2025-01-27 to 2026-01-27, both at midnight UTC.
WINDOW_START = "2025-01-27"
WINDOW_END = "2026-01-27"


def _midnight(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


def stage_deposits(deposits: DataFrame, start: str = WINDOW_START,
                   end: str = WINDOW_END) -> DataFrame:
    """Deposits with ``datetime`` from ``start`` to ``end`` midnight UTC, both inclusive."""
    lo, hi = _midnight(start), _midnight(end)
    return deposits.filter(F.col("datetime").between(F.lit(lo), F.lit(hi))).select(
        F.col("tx_hash").alias("transaction_hash"),
        "block_number",
        "log_index",
        F.col("message_hash").alias("unique_message_hash"),
        F.col("datetime").alias("block_timestamp"),
        F.col("timestamp").alias("block_timestamp_unix"),
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        "value_eth", "fee_eth", "gas_price", "gas_used", "nonce", "loaded_at",
    )


def stage_transactions(txs: DataFrame) -> DataFrame:
    """L2 transactions renamed for the models; no date filter."""
    fn = F.col("function_name")
    return txs.select(
        F.col("hash").alias("transaction_hash"),
        "block_number",
        F.col("nonce_int").alias("nonce"),
        F.col("datetime").alias("block_timestamp"),
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
        "value_eth", "gas_price_gwei",
        F.col("gas_used_int").alias("gas_used"),
        F.col("is_error").alias("if_transaction_failed"),
        "tx_status", "method_id",
        F.when(fn != "", fn).alias("function_name"),
        "loaded_at",
    )


def classify_transactions(staged: DataFrame, rules=None) -> DataFrame:
    """Each staged transaction with its activity bucket, month and UTC date."""
    return staged.select(
        "transaction_hash",
        F.col("from_address").alias("user_address"),
        "block_timestamp",
        month_text("block_timestamp").alias("activity_month"),
        F.to_date("block_timestamp").alias("activity_hour"),
        "function_name",
        activity_bucket("function_name", rules).alias("activity_bucket"),
    )


STAGED_DEPOSITS_SQL = f"""
select tx_hash as transaction_hash, block_number, log_index, message_hash as unique_message_hash,
       datetime as block_timestamp, "timestamp" as block_timestamp_unix,
       lower(from_address) as from_address, lower(to_address) as to_address,
       value_eth, fee_eth, gas_price, gas_used, nonce, loaded_at
from bridge_deposits
where datetime between timestamptz '{WINDOW_START} 00:00:00+00' and timestamptz '{WINDOW_END} 00:00:00+00'
"""

STAGED_TRANSACTIONS_SQL = """
select hash as transaction_hash, block_number, nonce_int as nonce, datetime as block_timestamp,
       lower(from_address) as from_address, lower(to_address) as to_address,
       value_eth, gas_price_gwei, gas_used_int as gas_used, is_error as if_transaction_failed,
       tx_status, method_id, nullif(function_name, '') as function_name, loaded_at
from l2_transactions
"""

CLASSIFIED_TRANSACTIONS_SQL = f"""
select transaction_hash, from_address as user_address, block_timestamp,
       strftime(block_timestamp at time zone 'UTC', '%Y-%m') as activity_month,
       cast(block_timestamp at time zone 'UTC' as date) as activity_hour,
       function_name,
       {activity_bucket_sql('function_name')} as activity_bucket
from ({STAGED_TRANSACTIONS_SQL}) s
"""
