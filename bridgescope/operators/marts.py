"""Marts over the staged and classified tables: buckets, sessions, flows, contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_text
from bridgescope.functions.classify import FALLBACK_BUCKET, activity_bucket
from bridgescope.functions.numeric import percent, percent_sql, shift_point

# Time-of-day sessions by UTC hour of the deposit: (name, first hour, last hour).
SESSIONS = [("asian", 0, 7), ("european", 8, 15), ("american", 16, 21), ("off_hours", 22, 23)]
# Order in which a tie for the most deposits is broken.
SESSION_TIE_ORDER = ["american", "european", "asian", "off_hours"]
ACCEPTED_SESSIONS = ["asian", "european", "american", "peak_overlap", "off_hours"]
UNKNOWN = "Unknown"


def session_of_hour(ts: str = "block_timestamp"):
    h = F.hour(F.col(ts))
    expr = None
    for name, lo, hi in SESSIONS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def wallet_trading_sessions(staged_deposits: DataFrame) -> DataFrame:
    """Per depositor: deposits and ETH per time-of-day session, dominant session, shares."""
    tagged = staged_deposits.select("from_address", "value_eth",
                                    session_of_hour().alias("_session"))
    zero_eth = F.lit(0).cast("decimal(38,18)")
    aggs = []
    for name, _, _ in SESSIONS:
        aggs.append(F.count_if(F.col("_session") == name).alias(f"{name}_tx_count"))
    aggs.append(F.count(F.lit(1)).alias("total_tx_count"))
    for name, _, _ in SESSIONS:
        aggs.append(F.coalesce(F.sum(F.when(F.col("_session") == name, F.col("value_eth"))),
                               zero_eth).alias(f"{name}_eth_volume"))
    aggs.append(F.coalesce(F.sum("value_eth"), zero_eth).alias("total_eth_volume"))
    per_wallet = tagged.groupBy(
        F.col("from_address").alias("user_address")).agg(*aggs)
    top = F.greatest(*[F.col(f"{n}_tx_count") for n, _, _ in SESSIONS])
    dominant = None
    for name in SESSION_TIE_ORDER:
        cond = F.col(f"{name}_tx_count") == top
        dominant = F.when(cond, F.lit(name)) if dominant is None else dominant.when(cond, F.lit(name))
    return per_wallet.select(
        "user_address", *[f"{n}_tx_count" for n, _, _ in SESSIONS], "total_tx_count",
        *[f"{n}_eth_volume" for n, _, _ in SESSIONS], "total_eth_volume",
        dominant.alias("dominant_session"),
        *[percent(f"{n}_tx_count", "total_tx_count").alias(f"{n}_tx_pct") for n, _, _ in SESSIONS])


def session_mix_by_segment(sessions: DataFrame, segments: DataFrame) -> DataFrame:
    return (sessions.select("user_address", "dominant_session", "total_tx_count")
            .join(segments.select("user_address", "user_segment"), "user_address")
            .groupBy("user_segment", "dominant_session")
            .agg(F.count(F.lit(1)).alias("wallets"), F.sum("total_tx_count").alias("deposits")))


def activity_buckets(classified: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions and distinct users per month, bucket, segment and tier, with month share.

    Transactions are first reduced to one row per (month, bucket, wallet),
    so the join to the users sees at most months x buckets rows per wallet
    however active the wallet is, and distinct users become a plain count.
    """
    per_user = classified.groupBy("activity_month", "activity_bucket", "user_address").agg(
        F.count(F.lit(1)).alias("_n"))
    seg = users.select("user_address", "user_segment", "user_tier")
    joined = per_user.join(seg, "user_address", "left").select(
        "activity_month", "activity_bucket", "_n",
        F.coalesce("user_segment", F.lit(UNKNOWN)).alias("user_segment"),
        F.coalesce("user_tier", F.lit(UNKNOWN)).alias("user_tier"))
    grouped = joined.groupBy("activity_month", "activity_bucket", "user_segment", "user_tier").agg(
        F.sum("_n").alias("transaction_count"), F.count(F.lit(1)).alias("unique_users"))
    # The month total is a window over the grouped rows (months x buckets x
    # segments x tiers), not over transactions.
    month_total = F.sum("transaction_count").over(Window.partitionBy("activity_month"))
    return (grouped.withColumn("_month_total", month_total)
            .withColumn("pct_of_month_txns", percent("transaction_count", "_month_total"))
            .drop("_month_total")
            .orderBy("activity_month", "user_segment", F.col("transaction_count").desc(),
                     "activity_bucket", "user_tier"))


def contract_popularity(staged_txs: DataFrame) -> DataFrame:
    return (staged_txs.filter(F.col("to_address").isNotNull())
            .groupBy(month_text("block_timestamp").alias("activity_month"), "to_address")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.count_distinct("from_address").alias("unique_senders"),
                 F.count_if(F.col("if_transaction_failed") == F.lit(True)).alias("failed_count")))


def _bucketed(staged_txs: DataFrame) -> DataFrame:
    """Staged rows with month and bucket, computed in the same narrow projection."""
    return staged_txs.withColumns({
        "activity_month": month_text("block_timestamp"),
        "activity_bucket": activity_bucket("function_name"),
    })


def failed_transaction_rates(staged_txs: DataFrame) -> DataFrame:
    failed = F.col("if_transaction_failed")
    counts = _bucketed(staged_txs).groupBy("activity_month", "activity_bucket").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(failed == F.lit(True)).alias("failed"),
        F.count_if(failed.isNull()).alias("unknown_status"))
    return counts.withColumn("failure_rate", percent("failed", "transactions"))


def fees_by_bucket(staged_txs: DataFrame) -> DataFrame:
    """Gas fees in ETH per month and bucket: gas used x price, summed exactly.

    The price is scaled to wei first so the product is an integer and no
    decimal scale is lost to Spark's precision cap.
    """
    price_wei = (F.col("gas_price_gwei") * F.lit(10 ** 9)).cast("decimal(38,0)")
    fee_wei = F.try_multiply(F.col("gas_used").cast("decimal(38,0)"), price_wei)
    priced = F.col("gas_used").isNotNull() & F.col("gas_price_gwei").isNotNull()
    rows = _bucketed(staged_txs).withColumn(
        "_fee", F.when(priced, shift_point(fee_wei, 18, "decimal(38,18)")))
    return rows.groupBy("activity_month", "activity_bucket").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(priced).alias("priced"),
        F.sum("_fee").alias("fee_eth"))


def unclassified_signatures(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("activity_bucket") == FALLBACK_BUCKET)
            .groupBy("function_name")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.count_distinct("user_address").alias("unique_users"),
                 F.min("block_timestamp").alias("first_seen"),
                 F.max("block_timestamp").alias("last_seen")))


def wallet_days(staged_deposits: DataFrame) -> DataFrame:
    """Per UTC day and wallet: deposits and ETH."""
    return staged_deposits.groupBy(F.to_date("block_timestamp").alias("date"), "from_address").agg(
        F.count(F.lit(1)).alias("deposits"), F.sum("value_eth").cast("decimal(38,18)").alias("eth"))


def flows_of_wallet_days(days: DataFrame, first_days: DataFrame) -> DataFrame:
    """Roll (day, wallet) rows up to days, given the first day of each wallet."""
    first = first_days.select(F.col("user_address").alias("from_address"), "first_bridge_date")
    return days.join(first, "from_address", "left").groupBy("date").agg(
        F.sum("deposits").alias("deposits"),
        F.count(F.lit(1)).alias("depositors"),
        F.count_if(F.col("first_bridge_date") == F.col("date")).alias("new_depositors"),
        F.sum("eth").alias("eth_bridged"))


def daily_bridge_flows(staged_deposits: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per UTC day of the window: deposits, depositors, first-time depositors, ETH.

    Deposits are reduced to one row per (day, wallet) before the join with
    the cohorts, so distinct depositors become a count of rows.
    """
    return flows_of_wallet_days(wallet_days(staged_deposits), cohorts)


ACTIVITY_BUCKETS_SQL = f"""
with j as (
  select c.activity_month, c.activity_bucket, c.user_address,
         coalesce(u.user_segment, 'Unknown') as user_segment,
         coalesce(u.user_tier, 'Unknown') as user_tier
  from classified_transactions c left join user_dimension u on c.user_address = u.user_address),
g as (select activity_month, activity_bucket, user_segment, user_tier,
             count(*) as transaction_count, count(distinct user_address) as unique_users
      from j group by all),
t as (select *, sum(transaction_count) over (partition by activity_month) as month_total from g)
select activity_month, activity_bucket, user_segment, user_tier, transaction_count, unique_users,
       {percent_sql('transaction_count', 'month_total')} as pct_of_month_txns
from t order by activity_month, user_segment, transaction_count desc, activity_bucket, user_tier
"""

_SESSION_CASE = ("case when hour(block_timestamp at time zone 'UTC') between 0 and 7 then 'asian' "
                 "when hour(block_timestamp at time zone 'UTC') between 8 and 15 then 'european' "
                 "when hour(block_timestamp at time zone 'UTC') between 16 and 21 then 'american' "
                 "else 'off_hours' end")

WALLET_TRADING_SESSIONS_SQL = f"""
with t as (select from_address as user_address, value_eth, {_SESSION_CASE} as s from staged_deposits),
a as (
  select user_address,
    count(*) filter (where s = 'asian') as asian_tx_count,
    count(*) filter (where s = 'european') as european_tx_count,
    count(*) filter (where s = 'american') as american_tx_count,
    count(*) filter (where s = 'off_hours') as off_hours_tx_count,
    count(*) as total_tx_count,
    coalesce(sum(value_eth) filter (where s = 'asian'), 0) as asian_eth_volume,
    coalesce(sum(value_eth) filter (where s = 'european'), 0) as european_eth_volume,
    coalesce(sum(value_eth) filter (where s = 'american'), 0) as american_eth_volume,
    coalesce(sum(value_eth) filter (where s = 'off_hours'), 0) as off_hours_eth_volume,
    coalesce(sum(value_eth), 0) as total_eth_volume
  from t group by user_address)
select *,
  case greatest(asian_tx_count, european_tx_count, american_tx_count, off_hours_tx_count)
    when american_tx_count then 'american' when european_tx_count then 'european'
    when asian_tx_count then 'asian' else 'off_hours' end as dominant_session,
  {percent_sql('asian_tx_count', 'total_tx_count')} as asian_tx_pct,
  {percent_sql('european_tx_count', 'total_tx_count')} as european_tx_pct,
  {percent_sql('american_tx_count', 'total_tx_count')} as american_tx_pct,
  {percent_sql('off_hours_tx_count', 'total_tx_count')} as off_hours_tx_pct
from a
"""

CONTRACT_POPULARITY_SQL = """
select strftime(block_timestamp at time zone 'UTC', '%Y-%m') as activity_month, to_address,
       count(*) as transaction_count, count(distinct from_address) as unique_senders,
       count(*) filter (where if_transaction_failed) as failed_count
from staged_transactions where to_address is not null group by all
"""

FAILED_TRANSACTION_RATES_SQL = f"""
with j as (select c.activity_month, c.activity_bucket, s.if_transaction_failed as f
           from classified_transactions c join staged_transactions s using (transaction_hash)),
g as (select activity_month, activity_bucket, count(*) as transactions,
             count(*) filter (where f = true) as failed,
             count(*) filter (where f is null) as unknown_status from j group by all)
select *, {percent_sql('failed', 'transactions')} as failure_rate from g
"""

FEES_BY_BUCKET_SQL = """
select c.activity_month, c.activity_bucket, count(*) as transactions,
       count(*) filter (where s.gas_used is not null and s.gas_price_gwei is not null) as priced,
       (cast(sum(cast(s.gas_used as hugeint) * cast(s.gas_price_gwei * 1000000000 as hugeint))
             as decimal(38,0)) * 0.000000000000000001)::decimal(38,18) as fee_eth
from classified_transactions c join staged_transactions s using (transaction_hash)
group by all
"""

UNCLASSIFIED_SIGNATURES_SQL = """
select function_name, count(*) as transaction_count, count(distinct user_address) as unique_users,
       min(block_timestamp) as first_seen, max(block_timestamp) as last_seen
from classified_transactions where activity_bucket = 'Unclassified' group by all
"""

DAILY_BRIDGE_FLOWS_SQL = """
select cast(d.block_timestamp at time zone 'UTC' as date) as date, count(*) as deposits,
       count(distinct d.from_address) as depositors,
       count(distinct d.from_address) filter (
         where c.first_bridge_date = cast(d.block_timestamp at time zone 'UTC' as date)) as new_depositors,
       sum(d.value_eth) as eth_bridged
from staged_deposits d left join user_cohorts c on d.from_address = c.user_address
group by all
"""

SESSION_MIX_BY_SEGMENT_SQL = f"""
with w as ({WALLET_TRADING_SESSIONS_SQL})
select s.user_segment, w.dominant_session, count(*) as wallets, sum(w.total_tx_count) as deposits
from w join user_segments s using (user_address) group by all
"""
