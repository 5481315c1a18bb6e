"""How depositors move on: their way back to L1, and their volume tier over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_index, month_index_of_ts, month_text
from bridgescope.functions.classify import activity_bucket
from bridgescope.operators.activity import DEFAULT_AS_OF, churn_flag
from bridgescope.operators.cohorts import tier_column

# Signatures, in lower case, of the calls that take ETH back to L1.
RETURN_CALLS = ["withdraweth(", "sendmessage("]


def bridge_round_trips(cohorts: DataFrame, staged_txs: DataFrame) -> DataFrame:
    """Depositors who bridged back to L1 after their first deposit: when, how often, how much ETH.

    Only successful return calls reach the join, a small share of all transactions.
    """
    name = F.lower("function_name")
    called = F.lit(False)
    for call in RETURN_CALLS:
        called = called | name.startswith(call)
    returns = staged_txs.filter(called & ~F.coalesce("if_transaction_failed", F.lit(False))).select(
        F.col("from_address").alias("user_address"), "block_timestamp", "value_eth")
    found = cohorts.join(returns, "user_address").filter(
        F.col("block_timestamp") >= F.col("first_bridge_timestamp"))
    per_user = found.groupBy("user_address", "cohort_month", "total_bridged_eth",
                             "first_bridge_timestamp").agg(
        F.min("block_timestamp").alias("first_return_at"),
        F.count(F.lit(1)).alias("return_count"),
        F.coalesce(F.sum("value_eth"), F.lit(0)).cast("decimal(38,18)").alias("returned_eth"))
    waited = F.unix_micros("first_return_at") - F.unix_micros("first_bridge_timestamp")
    return per_user.select(
        "user_address", "cohort_month", "total_bridged_eth", "first_return_at",
        F.floor(waited / F.lit(86_400_000_000)).cast("int").alias("days_to_first_return"),
        "return_count", "returned_eth")


def segment_migration(staged_deposits: DataFrame) -> DataFrame:
    """Per cohort, depositors by the tier of their first and of their latest deposit month.

    A month's tier is that of the ETH deposited in that month alone.
    """
    months = staged_deposits.groupBy(
        F.col("from_address").alias("user_address"), month_text("block_timestamp").alias("month")).agg(
        F.sum("value_eth").alias("eth"))
    users = months.groupBy("user_address").agg(
        F.min("month").alias("cohort_month"), F.min_by("eth", "month").alias("first_eth"),
        F.max_by("eth", "month").alias("latest_eth"), F.count(F.lit(1)).alias("months"))
    return users.groupBy("cohort_month", tier_column("first_eth").alias("first_tier"),
                         tier_column("latest_eth").alias("latest_tier")).agg(
        F.count(F.lit(1)).alias("depositors"),
        F.count_if(F.col("months") > 1).alias("repeat_depositors"))


def recipient_activity_gap(users: DataFrame, staged_deposits: DataFrame, staged_txs: DataFrame) -> DataFrame:
    """Per cohort and segment, inactive depositors, and those whose recipient wallet is active instead.

    Whether a wallet was active at or after a time follows from its last transaction alone, and of a
    depositor's deposits to one wallet the first decides.  So both sides of the join have a row per wallet
    or pair, and no time range is joined.
    """
    last = staged_txs.groupBy(F.col("from_address").alias("wallet")).agg(F.max("block_timestamp").alias("last_tx"))
    pairs = staged_deposits.filter(F.col("to_address") != F.col("from_address")).groupBy(
        F.col("from_address").alias("user_address"), F.col("to_address").alias("wallet")).agg(
        F.min("block_timestamp").alias("first_deposit"))
    reached = pairs.join(last, "wallet").filter(F.col("last_tx") >= F.col("first_deposit")).select(
        "user_address", F.lit(True).alias("_through_other")).distinct()
    found = users.select("user_address", "cohort_month", "user_segment").join(
        last.withColumnRenamed("wallet", "user_address"), "user_address", "left").join(reached, "user_address", "left")
    inactive = F.col("last_tx").isNull()
    return found.groupBy("cohort_month", "user_segment").agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count_if(inactive).alias("inactive_depositors"),
        F.count_if(inactive & F.col("_through_other")).alias("active_through_recipient"))


def first_activity_outcomes(users: DataFrame, staged_txs: DataFrame, months: DataFrame,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What depositors do first on L2 after bridging, and how many of each start come back or churn.

    The first transaction at or after the first deposit counts, failed or not; of equal times the one with
    the lowest hash.  ``months`` has the months in which each wallet sent transactions.
    """
    sent = staged_txs.select(F.col("from_address").alias("user_address"), "block_timestamp", "transaction_hash",
                             "function_name")
    started = users.select("user_address", "user_segment", "first_bridge_timestamp").join(sent, "user_address").filter(
        F.col("block_timestamp") >= F.col("first_bridge_timestamp")).groupBy("user_address", "user_segment").agg(
        F.min(F.struct("block_timestamp", "transaction_hash", "function_name")).alias("first"))
    next_month = F.col("_month") + 1
    outcome = started.withColumn("_month", month_index_of_ts("first.block_timestamp")).join(
        months.select("user_address", "activity_month"), "user_address").groupBy(
        "user_address", "user_segment", activity_bucket(F.col("first.function_name")).alias("first_bucket")).agg(
        F.bool_or(month_index("activity_month") == next_month).alias("returned"),
        F.max("activity_month").alias("last_active_month"))
    return outcome.groupBy("first_bucket", "user_segment").agg(
        F.count(F.lit(1)).alias("depositors"), F.count_if("returned").alias("returned_next_month"),
        F.count_if(churn_flag("last_active_month", as_of)).alias("churned"))


BRIDGE_ROUND_TRIPS_SQL = """
select c.user_address, c.cohort_month, c.total_bridged_eth,
       min(t.block_timestamp) as first_return_at,
       cast(date_sub('day', c.first_bridge_timestamp, min(t.block_timestamp)) as int)
         as days_to_first_return,
       count(*) as return_count,
       cast(coalesce(sum(t.value_eth), 0) as decimal(38,18)) as returned_eth
from user_cohorts c join staged_transactions t
  on t.from_address = c.user_address and t.block_timestamp >= c.first_bridge_timestamp
where regexp_matches(t.function_name, '^(withdrawETH|sendMessage)\\(', 'i')
  and t.if_transaction_failed is distinct from true
group by c.user_address, c.cohort_month, c.total_bridged_eth, c.first_bridge_timestamp
"""


def _tier_sql(total: str) -> str:
    return f"""case when {total} > 100 then 'Mega Whale (>100 ETH)' when {total} > 10 then 'Whale (10-100 ETH)'
        when {total} > 1 then 'Mid-tier (1-10 ETH)' when {total} > 0.1 then 'Retail (0.1-1 ETH)'
        else 'Micro (<0.1 ETH)' end"""


SEGMENT_MIGRATION_SQL = f"""
with m as (select from_address, strftime(block_timestamp at time zone 'UTC', '%Y-%m') as month,
                  sum(value_eth) as eth from staged_deposits group by all),
r as (select *, row_number() over (partition by from_address order by month) as up,
             row_number() over (partition by from_address order by month desc) as down from m)
select a.month as cohort_month, {_tier_sql('a.eth')} as first_tier, {_tier_sql('b.eth')} as latest_tier,
       count(*) as depositors, count(*) filter (where a.month <> b.month) as repeat_depositors
from r a join r b on a.from_address = b.from_address and a.up = 1 and b.down = 1
group by all
"""

RECIPIENT_ACTIVITY_GAP_SQL = """
select u.cohort_month, u.user_segment, count(*) as cohort_size,
       count(*) filter (where u.active_months = 0) as inactive_depositors,
       count(*) filter (where u.active_months = 0 and exists (
         select 1 from staged_deposits d join staged_transactions t
           on t.from_address = d.to_address and t.block_timestamp >= d.block_timestamp
         where d.from_address = u.user_address and d.to_address <> d.from_address)) as active_through_recipient
from user_dimension u group by all
"""

FIRST_ACTIVITY_OUTCOMES_SQL = """
with f as (select t.*, row_number() over (partition by t.user_address order by t.block_timestamp, t.transaction_hash) as k
           from classified_transactions t join user_cohorts c
             on c.user_address = t.user_address and t.block_timestamp >= c.first_bridge_timestamp)
select f.activity_bucket as first_bucket, s.user_segment, count(*) as depositors,
       count(*) filter (where exists (
         select 1 from monthly_activity m where m.user_address = f.user_address
           and m.activity_month = strftime(cast(f.activity_month || '-01' as date) + interval 1 month, '%Y-%m')))
         as returned_next_month,
       count(*) filter (where s.is_churned) as churned
from f join user_dimension s using (user_address) where k = 1 group by all
"""
