"""Monthly L2 activity per sender and the user dimension built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.functions.calendar import (month_index, month_text, month_text_of_index,
                                            months_before)
from bridgescope.functions.numeric import percent, percent_sql

# Activity level by transactions in a month: (minimum count, label), highest first.
ACTIVITY_LEVELS = [(50, "Power User"), (10, "Active"), (3, "Casual")]
BOTTOM_LEVEL = "Minimal"
ALL_LEVELS = [label for _, label in ACTIVITY_LEVELS] + [BOTTOM_LEVEL]

# Engagement labels, first match wins.
HIGH_VALUE = "High Value Retained (3+ months, Whale)"
RETAINED = "Retained (3+ months)"
ENGAGED = "Engaged (1-2 months)"
BRIDGE_ONLY = "Bridge Only (0 months)"
ENGAGEMENT_LABELS = [HIGH_VALUE, RETAINED, ENGAGED, BRIDGE_ONLY]

DEFAULT_AS_OF = "2026-01-27"
CHURN_MONTHS = 2


def activity_level(count_col: str = "transaction_count"):
    expr = None
    for bound, label in ACTIVITY_LEVELS:
        cond = F.col(count_col) >= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(BOTTOM_LEVEL))


def recipient_months(staged_txs: DataFrame) -> DataFrame:
    """Per sender, calendar month and recipient: counts, days as bits, ETH and span."""
    failed = F.col("if_transaction_failed")
    day = F.call_function("shiftleft", F.lit(1), F.dayofmonth("block_timestamp") - 1)
    return staged_txs.groupBy(F.col("from_address").alias("user_address"),
                              month_text("block_timestamp").alias("activity_month"),
                              "to_address").agg(
        F.count(F.lit(1)).alias("transactions"), F.bit_or(day).alias("days"),
        F.sum("value_eth").cast("decimal(38,18)").alias("eth"),
        F.min("block_timestamp").alias("first_tx"), F.max("block_timestamp").alias("last_tx"),
        F.count_if(failed == F.lit(False)).alias("successful"),
        F.count_if(failed == F.lit(True)).alias("failed"))


def monthly_activity_of_recipients(months: DataFrame) -> DataFrame:
    """Roll (sender, month, recipient) rows up to senders and months."""
    return months.groupBy("user_address", "activity_month").agg(
        F.sum("transactions").alias("transaction_count"),
        F.bit_count(F.bit_or("days")).cast("bigint").alias("active_days"),
        F.count("to_address").alias("unique_contracts_interacted"),
        F.sum("eth").alias("total_eth_transacted"),
        F.min("first_tx").alias("first_tx_of_month"), F.max("last_tx").alias("last_tx_of_month"),
        F.sum("successful").alias("successful_tx_count"),
        F.sum("failed").alias("failed_tx_count")).withColumn("activity_level", activity_level())


def monthly_activity(staged_txs: DataFrame) -> DataFrame:
    """Per sender and calendar month: counts, distinct days and recipients, ETH, span.

    Failed transactions still count as activity and volume; a NULL failure flag counts as
    neither success nor failure.  Transactions are first reduced to a row per recipient, so
    distinct recipients are a count of rows and no row is multiplied.
    """
    return monthly_activity_of_recipients(recipient_months(staged_txs))


def lifetime_activity(monthly: DataFrame) -> DataFrame:
    """Per wallet over all months, including months before the first deposit.

    The monthly table has one row per wallet and month, so active months
    are a plain count (no distinct aggregation).
    """
    # First and last month are taken as integer month indexes, which keeps
    # the aggregate a hash aggregate (string min/max would need a sort).
    agg = monthly.groupBy("user_address").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.sum("transaction_count").alias("lifetime_tx_count"),
        F.sum("total_eth_transacted").alias("lifetime_eth_transacted"),
        F.min(month_index("activity_month")).alias("_first"),
        F.max(month_index("activity_month")).alias("_last"),
    )
    return agg.select("user_address", "active_months", "lifetime_tx_count",
                      "lifetime_eth_transacted",
                      month_text_of_index("_first").alias("first_active_month"),
                      month_text_of_index("_last").alias("last_active_month"))


def churn_flag(last_month: str, as_of: str = DEFAULT_AS_OF, months: int = CHURN_MONTHS):
    """True when never active or last active before the month of ``as_of`` minus ``months``."""
    limit = months_before(as_of, months)
    return F.when(F.col(last_month).isNull(), F.lit(True)).otherwise(
        F.col(last_month) < F.lit(limit))


def engagement_status(active_months: str = "active_months", segment: str = "user_segment"):
    a = F.col(active_months)
    return (F.when((a >= 3) & (F.col(segment) == "Whale"), F.lit(HIGH_VALUE))
            .when(a >= 3, F.lit(RETAINED))
            .when(a >= 1, F.lit(ENGAGED))
            .otherwise(F.lit(BRIDGE_ONLY)))


def user_dimension(segments: DataFrame, monthly: DataFrame,
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The user mart: segment model plus lifetime activity, churn and engagement.

    Activity is rolled up per wallet before the join, so the join input is
    one row per wallet on both sides.
    """
    dt.date.fromisoformat(as_of)
    life = lifetime_activity(monthly)
    joined = segments.join(life, "user_address", "left")
    return joined.select(
        "user_address", "cohort_month", "first_bridge_date", "user_segment", "user_tier",
        "volume_rank_in_cohort", "total_bridged_eth", "total_bridge_count",
        F.coalesce("active_months", F.lit(0).cast("bigint")).alias("active_months"),
        F.coalesce("lifetime_tx_count", F.lit(0).cast("bigint")).alias("lifetime_tx_count"),
        F.coalesce("lifetime_eth_transacted", F.lit(0).cast("decimal(38,18)"))
        .alias("lifetime_eth_transacted"),
        "first_active_month", "last_active_month",
        churn_flag("last_active_month", as_of).alias("is_churned"),
        engagement_status("active_months").alias("engagement_status"),
    )


def engagement_summary(users: DataFrame) -> DataFrame:
    return users.groupBy("cohort_month", "user_segment", "engagement_status").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_churned")).alias("churned_users"))


def cohort_churn_rates(users: DataFrame) -> DataFrame:
    counts = users.groupBy("cohort_month", "user_segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_churned")).alias("churned_users"))
    return counts.withColumn("churn_rate", percent("churned_users", "users"))


def non_depositor_senders(monthly: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Senders with L2 activity but no deposit in the window."""
    outsiders = monthly.join(cohorts.select("user_address"), "user_address", "left_anti")
    agg = outsiders.groupBy("user_address").agg(
        F.min(month_index("activity_month")).alias("_first"),
        F.max(month_index("activity_month")).alias("_last"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_eth_transacted").alias("total_eth_transacted"))
    return agg.select("user_address", month_text_of_index("_first").alias("first_active_month"),
                      month_text_of_index("_last").alias("last_active_month"),
                      "active_months", "transaction_count", "total_eth_transacted")


def monthly_active_depositors(monthly: DataFrame, users: DataFrame) -> DataFrame:
    """Per month: active senders, active depositors, new and returning depositors."""
    u = users.select("user_address", "cohort_month")
    active = (monthly.select("user_address", F.col("activity_month").alias("month"))
              .join(u, "user_address", "left")
              .groupBy("month").agg(
                  F.count(F.lit(1)).alias("active_senders"),
                  F.count_if(F.col("cohort_month").isNotNull()).alias("active_depositors"),
                  F.count_if(F.col("cohort_month") < F.col("month")).alias("returning_depositors")))
    new = u.groupBy(F.col("cohort_month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_depositors"))
    zero = F.lit(0).cast("bigint")
    return active.join(new, "month", "full").select(
        "month",
        F.coalesce("active_senders", zero).alias("active_senders"),
        F.coalesce("active_depositors", zero).alias("active_depositors"),
        F.coalesce("new_depositors", zero).alias("new_depositors"),
        F.coalesce("returning_depositors", zero).alias("returning_depositors"))


def time_to_first_activity(cohorts: DataFrame, staged_txs: DataFrame) -> DataFrame:
    """First L2 transaction at or after each depositor's first deposit, and days to it.

    Exact without joining a busy wallet's whole history to its deposit:

    * days after the first-deposit day: transactions are first reduced to
      the earliest time per (sender, day), so the join sees at most one row
      per sender and day;
    * the first-deposit day itself: raw transactions are joined on
      (sender, day), so only that one day of a busy wallet meets its
      deposit row, and the time condition picks those at or after it.

    A transaction on the deposit day at or after the deposit is always
    earlier than any on a later day, so it wins when present.
    """
    c = cohorts.select("user_address", "cohort_month", "first_bridge_timestamp",
                       F.to_date("first_bridge_timestamp").alias("_first_day"))
    tx = staged_txs.select(F.col("from_address").alias("user_address"), "block_timestamp",
                           F.to_date("block_timestamp").alias("_day"))
    day_first = tx.groupBy("user_address", "_day").agg(F.min("block_timestamp").alias("_m"))
    later = (day_first.join(c.select("user_address", "_first_day"), "user_address")
             .filter(F.col("_day") > F.col("_first_day"))
             .groupBy("user_address").agg(F.min("_m").alias("_later")))
    same_day = (tx.join(c.select("user_address", F.col("_first_day").alias("_day"),
                                 "first_bridge_timestamp"), ["user_address", "_day"])
                .filter(F.col("block_timestamp") >= F.col("first_bridge_timestamp"))
                .groupBy("user_address").agg(F.min("block_timestamp").alias("_same")))
    out = (c.join(same_day, "user_address", "left").join(later, "user_address", "left")
           .withColumn("first_l2_tx_at", F.coalesce("_same", "_later")))
    seconds = F.unix_micros("first_l2_tx_at") - F.unix_micros("first_bridge_timestamp")
    return out.select(
        "user_address", "cohort_month", "first_bridge_timestamp", "first_l2_tx_at",
        F.floor(seconds / F.lit(86_400_000_000)).cast("int").alias("days_to_first_activity"))


MONTHLY_ACTIVITY_SQL = """
select from_address as user_address,
       strftime(block_timestamp at time zone 'UTC', '%Y-%m') as activity_month,
       count(*) as transaction_count,
       count(distinct cast(block_timestamp at time zone 'UTC' as date)) as active_days,
       count(distinct to_address) as unique_contracts_interacted,
       sum(value_eth) as total_eth_transacted,
       min(block_timestamp) as first_tx_of_month, max(block_timestamp) as last_tx_of_month,
       count(*) filter (where if_transaction_failed = false) as successful_tx_count,
       count(*) filter (where if_transaction_failed = true) as failed_tx_count,
       case when count(*) >= 50 then 'Power User' when count(*) >= 10 then 'Active'
            when count(*) >= 3 then 'Casual' else 'Minimal' end as activity_level
from staged_transactions group by 1, 2
"""

USER_DIMENSION_SQL = """
with life as (
  select user_address, count(distinct activity_month) as active_months,
         sum(transaction_count) as lifetime_tx_count,
         sum(total_eth_transacted) as lifetime_eth_transacted,
         min(activity_month) as first_active_month, max(activity_month) as last_active_month
  from monthly_activity group by 1)
select s.user_address, s.cohort_month, s.first_bridge_date, s.user_segment, s.user_tier,
       s.volume_rank_in_cohort, s.total_bridged_eth, s.total_bridge_count,
       coalesce(a.active_months, 0) as active_months,
       coalesce(a.lifetime_tx_count, 0) as lifetime_tx_count,
       coalesce(a.lifetime_eth_transacted, 0) as lifetime_eth_transacted,
       a.first_active_month, a.last_active_month,
       case when a.last_active_month is null then true
            when a.last_active_month < '2025-11' then true else false end as is_churned,
       case when a.active_months >= 3 and s.user_segment = 'Whale'
                 then 'High Value Retained (3+ months, Whale)'
            when a.active_months >= 3 then 'Retained (3+ months)'
            when a.active_months >= 1 then 'Engaged (1-2 months)'
            else 'Bridge Only (0 months)' end as engagement_status
from user_segments s left join life a on s.user_address = a.user_address
"""

ENGAGEMENT_SUMMARY_SQL = """
select cohort_month, user_segment, engagement_status, count(*) as users,
       count(*) filter (where is_churned) as churned_users
from user_dimension group by all
"""

COHORT_CHURN_RATES_SQL = """
with g as (select cohort_month, user_segment, count(*) as users,
                  count(*) filter (where is_churned) as churned_users
           from user_dimension group by all)
select *, """ + percent_sql("churned_users", "users") + """ as churn_rate from g
"""

NON_DEPOSITOR_SENDERS_SQL = """
select m.user_address, min(activity_month) as first_active_month,
       max(activity_month) as last_active_month, count(*) as active_months,
       sum(transaction_count) as transaction_count,
       sum(total_eth_transacted) as total_eth_transacted
from monthly_activity m
where not exists (select 1 from user_cohorts c where c.user_address = m.user_address)
group by 1
"""

MONTHLY_ACTIVE_DEPOSITORS_SQL = """
with a as (select activity_month as m, count(distinct user_address) as s
           from monthly_activity group by 1),
d as (select ma.activity_month as m, count(distinct ma.user_address) as ad,
             count(distinct ma.user_address) filter (where u.cohort_month < ma.activity_month) as rd
      from monthly_activity ma join user_dimension u using (user_address) group by 1),
n as (select cohort_month as m, count(*) as nd from user_dimension group by 1),
months as (select m from a union select m from n)
select months.m as month, coalesce(a.s, 0) as active_senders,
       coalesce(d.ad, 0) as active_depositors, coalesce(n.nd, 0) as new_depositors,
       coalesce(d.rd, 0) as returning_depositors
from months left join a using (m) left join d using (m) left join n using (m)
"""

TIME_TO_FIRST_ACTIVITY_SQL = """
select c.user_address, c.cohort_month, c.first_bridge_timestamp,
       min(t.block_timestamp) as first_l2_tx_at,
       cast((epoch_us(min(t.block_timestamp)) - epoch_us(c.first_bridge_timestamp))
            // 86400000000 as int) as days_to_first_activity
from user_cohorts c left join staged_transactions t
  on t.from_address = c.user_address and t.block_timestamp >= c.first_bridge_timestamp
group by c.user_address, c.cohort_month, c.first_bridge_timestamp
"""
