"""How each depositor's status changed from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_index, month_index_of_ts, month_text_of_index
from bridgescope.operators.activity import CHURN_MONTHS, engagement_status
from bridgescope.operators.cohorts import BOTTOM_TIER, TIER_RULES, segment_column, tier_column

FIRST_SNAPSHOT, LAST_SNAPSHOT = "2025-02", "2026-01"
STATE = ["user_segment", "user_tier", "is_churned", "engagement_status"]


def _index(month: str) -> int:
    return int(month[:4]) * 12 + int(month[5:7])


def _first_day(index):
    return F.to_date(F.concat(month_text_of_index(index), F.lit("-01")))


def user_status_history(staged_deposits: DataFrame, months: DataFrame, first: str = FIRST_SNAPSHOT,
                        last: str = LAST_SNAPSHOT) -> DataFrame:
    """Per depositor the stretches of monthly snapshots with one status, with the dates they hold from and to.

    A snapshot on the first of a month knows the deposits and active months before it.  Both are first
    reduced to months, so every depositor has at most a few dozen values, and all snapshots follow from
    one pass instead of a rebuild of the user mart for each.
    """
    bridged = staged_deposits.groupBy(F.col("from_address").alias("user_address"),
                                      month_index_of_ts("block_timestamp").alias("month")).agg(
        F.sum("value_eth").alias("eth")).groupBy("user_address").agg(
        F.min("month").alias("cohort"), F.collect_list(F.struct("month", "eth")).alias("deposits"))
    active = months.groupBy("user_address").agg(F.collect_list(month_index("activity_month")).alias("active"))
    snapshots = bridged.join(active, "user_address", "left").filter(F.col("cohort") < _index(last)).select("*", F.explode(
        F.sequence(F.greatest(F.col("cohort") + 1, F.lit(_index(first))), F.lit(_index(last)))).alias("at"))
    wei = "decimal(37,18)"  # a sum of two keeps all 18 places
    known = snapshots.withColumns({
        "total_bridged_eth": F.aggregate(F.filter("deposits", lambda d: d["month"] < F.col("at")), F.lit(0).cast(wei),
                                         lambda total, d: (total + d["eth"].cast(wei)).cast(wei)),
        "_active": F.filter(F.coalesce("active", F.array().cast("array<int>")), lambda m: m < F.col("at"))})
    status = known.withColumns({"active_months": F.size("_active"), "user_segment": segment_column()}).select(
        "user_address", "cohort", "at", "user_segment", tier_column().alias("user_tier"),
        F.coalesce(F.array_max("_active") < F.col("at") - CHURN_MONTHS, F.lit(True)).alias("is_churned"),
        engagement_status().alias("engagement_status"))
    # Of snapshots with one status, those in a row have the same difference between date and place.
    place = F.row_number().over(Window.partitionBy("user_address", *STATE).orderBy("at"))
    runs = status.withColumn("_run", F.col("at") - place).groupBy("user_address", "cohort", *STATE, "_run").agg(
        F.min("at").alias("_from"), F.max("at").alias("_to"))
    return runs.select("user_address", month_text_of_index("cohort").alias("cohort_month"), *STATE,
                       _first_day("_from").alias("valid_from"),
                       F.when(F.col("_to") < _index(last), _first_day(F.col("_to") + 1)).alias("valid_to"))


def _user_status_history_sql() -> str:
    tiers = " ".join(f"when eth > {bound} then '{label}'" for bound, label in TIER_RULES)
    return f"""
with s as (select cast(d as date) as d from generate_series(date '2025-02-01', date '2026-01-01', interval 1 month) g(d)),
u as (select s.d, x.from_address as u, sum(x.value_eth) as eth, min(x.block_timestamp) as first_at
      from s join staged_deposits x on x.block_timestamp at time zone 'UTC' < s.d group by all),
a as (select s.d, t.user_address as u, count(distinct t.activity_month) as n, max(t.activity_month) as last_month
      from s join classified_transactions t on t.block_timestamp at time zone 'UTC' < s.d group by all),
x as (select u.u, u.d, strftime(first_at at time zone 'UTC', '%Y-%m') as cohort_month,
             case when eth > 10 then 'Whale' else 'Retail' end as seg, case {tiers} else '{BOTTOM_TIER}' end as tier,
             coalesce(last_month < strftime(u.d - interval 2 month, '%Y-%m'), true) as churned,
             case when n >= 3 and eth > 10 then 'High Value Retained (3+ months, Whale)'
                  when n >= 3 then 'Retained (3+ months)' when n >= 1 then 'Engaged (1-2 months)'
                  else 'Bridge Only (0 months)' end as eng
      from u left join a on a.u = u.u and a.d = u.d),
c as (select *, case when lag(row(seg, tier, churned, eng)) over w is not distinct from row(seg, tier, churned, eng)
                     then 0 else 1 end as opens from x window w as (partition by u order by d)),
r as (select *, sum(opens) over (partition by u order by d) as run from c)
select u as user_address, any_value(cohort_month) as cohort_month, seg as user_segment, tier as user_tier,
       churned as is_churned, eng as engagement_status, min(d) as valid_from,
       case when max(d) < date '2026-01-01' then cast(max(d) + interval 1 month as date) end as valid_to
from r group by u, run, seg, tier, churned, eng
"""


USER_STATUS_HISTORY_SQL = _user_status_history_sql()
