"""The cohort retention matrix and the operators around it.

Plan: each depositor's active months after the cohort month are folded into
one ``bigint`` bit mask (bit N set when the wallet was active N months after
its cohort month).  The matrix is then a single aggregation of the mask,
exploded over offsets 0..horizon, per cohort and group.  That replaces the
chain of joins between month-0 users, returning users and cumulative users
with one shuffle on the wallet (to fold the mask) and one tiny shuffle of
partial aggregates (cohorts x groups x offsets rows).

Wallet-months come straight from the staged transactions as distinct
``(sender, month)`` pairs, with map-side combining, instead of from the
monthly activity model and its two distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_index, month_text
from bridgescope.functions.numeric import percent

# The L2 bridge contract: transactions it sends are not user activations.
BRIDGE_CONTRACT = "0xd19d4b5d358258f05d7b411e21a1460d11b0876f"
HORIZON = 12


def wallet_months(staged_txs: DataFrame) -> DataFrame:
    """Distinct ``(user_address, activity_month)`` pairs of L2 senders."""
    return staged_txs.select(
        F.col("from_address").alias("user_address"),
        month_text("block_timestamp").alias("activity_month"),
    ).distinct()


def relative_activity(users: DataFrame, months: DataFrame) -> DataFrame:
    """Each depositor's active months at or after the cohort month, as offsets."""
    joined = users.select("user_address", "cohort_month", "user_segment").join(
        months.select("user_address", "activity_month"), "user_address")
    offset = month_index("activity_month") - month_index("cohort_month")
    return joined.filter(F.col("activity_month") >= F.col("cohort_month")).select(
        "user_address", "cohort_month", "user_segment", "activity_month",
        offset.cast("int").alias("months_since_bridge"))


def activity_masks(users: DataFrame, months: DataFrame, group: str = "user_segment",
                   horizon: int = HORIZON) -> DataFrame:
    """One row per user: cohort, group and the bit mask of active offsets 0..horizon.

    Users are read once: a left join to their wallet-months, then one
    aggregate per user (the join output is already clustered by wallet).
    Users with no activity in the horizon keep a mask of 0.
    """
    if not 0 <= horizon <= 62:
        raise ValueError("horizon must be between 0 and 62")
    u = users.select("user_address", "cohort_month", group)
    joined = u.join(months.select("user_address", "activity_month"), "user_address", "left")
    offset = (month_index("activity_month") - month_index("cohort_month")).alias("_offset")
    bit = F.expr(f"CASE WHEN _offset BETWEEN 0 AND {int(horizon)} THEN shiftleft(1L, _offset) "
                 "ELSE 0L END")
    return joined.select("user_address", "cohort_month", group, offset).groupBy(
        "user_address", "cohort_month", group).agg(
        F.coalesce(F.bit_or(bit), F.lit(0).cast("bigint")).alias("mask"))


def _consecutive_run(mask_name: str = "mask"):
    """Number of consecutive set bits from bit 0: ``bit_count(m & ~(m + 1))``."""
    return F.expr(f"bit_count({mask_name} & ~({mask_name} + 1))")


def retention_counts(masks: DataFrame, group: str = "user_segment",
                     horizon: int = HORIZON, consecutive: bool = False,
                     excluded_sender: str = BRIDGE_CONTRACT) -> DataFrame:
    """Per cohort, group and offset N: the matrix counts, from the masks alone."""
    mask = F.col("mask")
    base = mask.bitwiseAND(F.lit(1)) == 1
    n = F.col("months_since_bridge")
    active_at_n = mask.bitwiseAND(F.expr("shiftleft(1L, months_since_bridge)")) != 0
    depth = _consecutive_run() if consecutive else F.bit_count(mask)
    excluded = excluded_sender.lower() if excluded_sender else None
    not_excluded = (F.col("user_address") != F.lit(excluded)) if excluded else F.lit(True)
    exploded = masks.withColumn(
        "months_since_bridge", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    return exploded.groupBy("cohort_month", group, "months_since_bridge").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(base).alias("month0_active_users"),
        F.count_if(base & not_excluded).alias("_activated"),
        F.count_if(base & active_at_n).alias("active_users"),
        F.count_if(base & (depth > n)).alias("cumulative_users"),
    )


def retention_rates(counts: DataFrame, group: str = "user_segment") -> DataFrame:
    """Rates, metric type and label; rows with no active user are dropped."""
    n = F.col("months_since_bridge")
    at_zero = n == 0
    activation = percent("_activated", "cohort_size")
    kept = counts.filter(F.col("active_users") > 0)
    return kept.select(
        "cohort_month", group, F.col("months_since_bridge").cast("int").alias("months_since_bridge"),
        "cohort_size", "month0_active_users", "active_users", "cumulative_users",
        F.when(at_zero, F.lit("activation_rate")).otherwise(F.lit("retention_rate"))
        .alias("metric_type"),
        F.when(at_zero, activation).alias("activation_rate"),
        F.when(at_zero, activation).otherwise(percent("active_users", "cohort_size"))
        .alias("retention_rate"),
        F.when(at_zero, activation).otherwise(percent("cumulative_users", "cohort_size"))
        .alias("cumulative_retention_rate"),
        F.when(at_zero, F.lit("Month 0 (Bridge Month)"))
        .otherwise(F.concat(F.lit("Month "), n.cast("string"))).alias("month_label"),
    ).orderBy("cohort_month", group, "months_since_bridge")


def cohort_retention(users: DataFrame, months: DataFrame, group: str = "user_segment",
                     horizon: int = HORIZON, consecutive: bool = False,
                     excluded_sender: str = BRIDGE_CONTRACT) -> DataFrame:
    """The retention matrix per cohort month, ``group`` and months since bridging.

    ``users`` needs ``user_address``, ``cohort_month`` and ``group``;
    ``months`` holds distinct ``(user_address, activity_month)`` pairs.
    With ``consecutive`` the cumulative count means active in every month
    0..N; otherwise it means active in more than N distinct months.
    """
    masks = activity_masks(users, months, group, horizon)
    counts = retention_counts(masks, group, horizon, consecutive, excluded_sender)
    return retention_rates(counts, group)


def activation_counts(users: DataFrame, months: DataFrame,
                      excluded_sender: str = BRIDGE_CONTRACT) -> DataFrame:
    """Per cohort and segment, users who sent a transaction in their cohort month."""
    excluded = (excluded_sender or "").lower()
    active = users.select("user_address", "cohort_month", "user_segment").join(
        months.select("user_address", F.col("activity_month").alias("cohort_month")),
        ["user_address", "cohort_month"], "left_semi")
    return (active.filter(F.col("user_address") != F.lit(excluded))
            .groupBy("cohort_month", "user_segment")
            .agg(F.count(F.lit(1)).alias("non_bridge_user_count")))


def activity_streaks(users: DataFrame, relative: DataFrame) -> DataFrame:
    """Longest and latest runs of consecutive active months after the first deposit.

    Runs are found with the gaps-and-islands rule: within a run, the month
    index minus the run position is constant.  The window is per wallet, and
    a wallet has at most one row per month, so no task holds more than one
    wallet's months.
    """
    idx = month_index("activity_month")
    w = Window.partitionBy("user_address").orderBy("activity_month")
    runs = (relative.select("user_address", "activity_month", idx.alias("_idx"))
            .withColumn("_island", F.col("_idx") - F.row_number().over(w))
            .groupBy("user_address", "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.max("activity_month").alias("_end")))
    per_user = runs.groupBy("user_address").agg(
        F.max("_len").alias("longest_streak"),
        F.max_by("_len", "_end").alias("latest_streak"),
        F.max("_end").alias("last_month"))
    out = users.select("user_address", "cohort_month").join(per_user, "user_address", "left")
    return out.select(
        "user_address", "cohort_month",
        F.coalesce("longest_streak", F.lit(0)).cast("int").alias("longest_streak"),
        F.coalesce("latest_streak", F.lit(0)).cast("int").alias("latest_streak"),
        "last_month")


def month_zero_check(users: DataFrame, matrix: DataFrame, group: str = "user_segment"
                     ) -> DataFrame:
    """Cohort and group pairs with nobody active in the bridge month.

    Also reports pairs missing from the matrix, which a filter on the
    matrix alone could never find.
    """
    pairs = users.groupBy("cohort_month", group).agg(F.count(F.lit(1)).alias("cohort_size"))
    active0 = matrix.filter((F.col("months_since_bridge") == 0) & (F.col("active_users") > 0)
                            ).select("cohort_month", group)
    return pairs.join(active0, ["cohort_month", group], "left_anti")


def active_within_cohort_check(matrix: DataFrame) -> DataFrame:
    return matrix.filter(F.col("active_users") > F.col("cohort_size")).select(
        "cohort_month", "user_segment", "months_since_bridge", "active_users", "cohort_size")


def rate_range_check(matrix: DataFrame) -> DataFrame:
    return matrix.filter((F.col("retention_rate") < 0) | (F.col("retention_rate") > 100)).select(
        "cohort_month", "user_segment", "months_since_bridge", "retention_rate")


def retention_sql(group: str = "user_segment", consecutive: bool = False) -> str:
    """Set-based retention in DuckDB SQL: joins and distinct sets, no bit masks."""
    from bridgescope.functions.numeric import percent_sql
    if consecutive:
        depth = """(select min(g.n) from range(0, 14) g(n)
                    where not exists (select 1 from rel r where r.user_address = b.user_address
                                      and r.months_since_bridge = g.n))"""
    else:
        depth = """(select count(distinct r.months_since_bridge) from rel r
                    where r.user_address = b.user_address and r.months_since_bridge <= 12)"""
    pa = percent_sql("k.activated", "k.cohort_size")
    pr = percent_sql("k.active_users", "k.cohort_size")
    pc = percent_sql("k.cumulative_users", "k.cohort_size")
    return f"""
with users as (select user_address, cohort_month, {group} from user_dimension),
rel as (
  select u.user_address, u.cohort_month, u.{group},
         (cast(substr(m.activity_month, 1, 4) as int) * 12 + cast(substr(m.activity_month, 6, 2) as int))
         - (cast(substr(u.cohort_month, 1, 4) as int) * 12 + cast(substr(u.cohort_month, 6, 2) as int))
           as months_since_bridge
  from users u join monthly_activity m on u.user_address = m.user_address
  where m.activity_month >= u.cohort_month),
base as (select distinct user_address, cohort_month, {group} from rel where months_since_bridge = 0),
depths as (select b.user_address, b.cohort_month, b.{group}, {depth} as depth from base b),
sizes as (select cohort_month, {group}, count(distinct user_address) as cohort_size
          from users group by all),
m0 as (select cohort_month, {group}, count(*) as month0_active_users,
              count(*) filter (where user_address <> '{BRIDGE_CONTRACT}') as activated
       from base group by all),
act as (select r.cohort_month, r.{group}, r.months_since_bridge,
               count(distinct r.user_address) as active_users
        from rel r join base b on r.user_address = b.user_address
        where r.months_since_bridge between 0 and 12 group by all),
cum as (select a.cohort_month, a.{group}, a.months_since_bridge,
               count(d.user_address) as cumulative_users
        from act a left join depths d on d.cohort_month = a.cohort_month
             and d.{group} = a.{group} and d.depth > a.months_since_bridge
        group by all),
k as (select a.*, s.cohort_size, m0.month0_active_users, m0.activated, c.cumulative_users
      from act a join sizes s using (cohort_month, {group}) join m0 using (cohort_month, {group})
      join cum c using (cohort_month, {group}, months_since_bridge))
select k.cohort_month, k.{group}, cast(k.months_since_bridge as int) as months_since_bridge,
       k.cohort_size, k.month0_active_users, k.active_users, k.cumulative_users,
       case when k.months_since_bridge = 0 then 'activation_rate' else 'retention_rate' end
         as metric_type,
       case when k.months_since_bridge = 0 then {pa} end as activation_rate,
       case when k.months_since_bridge = 0 then {pa} else {pr} end as retention_rate,
       case when k.months_since_bridge = 0 then {pa} else {pc} end as cumulative_retention_rate,
       case when k.months_since_bridge = 0 then 'Month 0 (Bridge Month)'
            else 'Month ' || k.months_since_bridge end as month_label
from k order by 1, 2, 3
"""


COHORT_RETENTION_SQL = retention_sql("user_segment", False)
COHORT_RETENTION_CONSECUTIVE_SQL = retention_sql("user_segment", True)
TIER_RETENTION_SQL = retention_sql("user_tier", False)

RELATIVE_ACTIVITY_SQL = """
select u.user_address, u.cohort_month, u.user_segment, m.activity_month,
       cast((cast(substr(m.activity_month, 1, 4) as int) * 12 + cast(substr(m.activity_month, 6, 2) as int))
       - (cast(substr(u.cohort_month, 1, 4) as int) * 12 + cast(substr(u.cohort_month, 6, 2) as int)) as int)
         as months_since_bridge
from user_dimension u join monthly_activity m on u.user_address = m.user_address
where m.activity_month >= u.cohort_month
"""

ACTIVATION_COUNTS_SQL = f"""
select u.cohort_month, u.user_segment, count(distinct t.from_address) as non_bridge_user_count
from user_dimension u join staged_transactions t
  on u.user_address = t.from_address
 and strftime(t.block_timestamp at time zone 'UTC', '%Y-%m') = u.cohort_month
where lower(t.from_address) <> '{BRIDGE_CONTRACT}'
group by all
"""

ACTIVITY_STREAKS_SQL = """
with rel as (
  select u.user_address, m.activity_month,
         cast(substr(m.activity_month, 1, 4) as int) * 12 + cast(substr(m.activity_month, 6, 2) as int) as i
  from user_dimension u join monthly_activity m on u.user_address = m.user_address
  where m.activity_month >= u.cohort_month),
idx as (select *, i - row_number() over (partition by user_address order by activity_month) as g
        from rel),
runs as (select user_address, g, count(*) as len, max(activity_month) as end_month
         from idx group by all),
per as (select user_address, max(len) as longest, arg_max(len, end_month) as latest,
               max(end_month) as last_month from runs group by 1)
select u.user_address, u.cohort_month, cast(coalesce(p.longest, 0) as int) as longest_streak,
       cast(coalesce(p.latest, 0) as int) as latest_streak, p.last_month
from user_dimension u left join per p using (user_address)
"""

RETENTION_MONTH_ZERO_CHECK_SQL = f"""
with cr as ({COHORT_RETENTION_SQL}),
pairs as (select cohort_month, user_segment, count(*) as cohort_size from user_dimension group by all)
select p.* from pairs p
where not exists (select 1 from cr where cr.cohort_month = p.cohort_month
                  and cr.user_segment = p.user_segment and cr.months_since_bridge = 0
                  and cr.active_users > 0)
"""


def cohort_value(users: DataFrame, monthly: DataFrame, group: str = "user_segment",
                 horizon: int = HORIZON) -> DataFrame:
    """L2 ETH moved by each cohort, per months since the first deposit, and cumulated.

    Monthly activity is already one row per wallet and month, so the join
    to the users is one-to-few per wallet; the running total is a window
    over the small grouped table (cohorts x groups x offsets rows).
    """
    u = users.select("user_address", "cohort_month", group)
    sizes = u.groupBy("cohort_month", group).agg(F.count(F.lit(1)).alias("cohort_size"))
    moved = (u.join(monthly.select("user_address", "activity_month", "total_eth_transacted"),
                    "user_address")
             .withColumn("months_since_bridge",
                         (month_index("activity_month") - month_index("cohort_month")).cast("int"))
             .filter(F.col("months_since_bridge").between(0, horizon))
             .groupBy("cohort_month", group, "months_since_bridge")
             .agg(F.count(F.lit(1)).alias("active_users"),
                  F.coalesce(F.sum("total_eth_transacted"), F.lit(0).cast("decimal(38,18)"))
                  .alias("eth_transacted")))
    running = Window.partitionBy("cohort_month", group).orderBy("months_since_bridge") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (moved.join(sizes, ["cohort_month", group])
            .withColumn("cumulative_eth_transacted", F.sum("eth_transacted").over(running))
            .select("cohort_month", group, "months_since_bridge", "cohort_size", "active_users",
                    "eth_transacted", "cumulative_eth_transacted")
            .orderBy("cohort_month", group, "months_since_bridge"))


COHORT_VALUE_SQL = """
with u as (select user_address, cohort_month, user_segment from user_dimension),
s as (select cohort_month, user_segment, count(*) as cohort_size from u group by all),
m as (select u.cohort_month, u.user_segment,
             cast((cast(substr(a.activity_month, 1, 4) as int) * 12 + cast(substr(a.activity_month, 6, 2) as int))
             - (cast(substr(u.cohort_month, 1, 4) as int) * 12 + cast(substr(u.cohort_month, 6, 2) as int)) as int)
               as months_since_bridge,
             a.total_eth_transacted
      from u join monthly_activity a using (user_address)),
g as (select cohort_month, user_segment, months_since_bridge, count(*) as active_users,
             coalesce(sum(total_eth_transacted), 0) as eth_transacted
      from m where months_since_bridge between 0 and 12 group by all)
select g.cohort_month, g.user_segment, g.months_since_bridge, s.cohort_size, g.active_users,
       cast(g.eth_transacted as decimal(38,18)) as eth_transacted,
       cast(sum(g.eth_transacted) over (partition by g.cohort_month, g.user_segment
                                        order by g.months_since_bridge
                                        rows between unbounded preceding and current row)
            as decimal(38,18)) as cumulative_eth_transacted
from g join s using (cohort_month, user_segment)
order by 1, 2, 3
"""

RETENTION_ACTIVE_WITHIN_COHORT_CHECK_SQL = f"""
with cr as ({COHORT_RETENTION_SQL})
select cohort_month, user_segment, months_since_bridge, active_users, cohort_size
from cr where active_users > cohort_size
"""

RETENTION_RATE_RANGE_CHECK_SQL = f"""
with cr as ({COHORT_RETENTION_SQL})
select cohort_month, user_segment, months_since_bridge, retention_rate
from cr where retention_rate < 0 or retention_rate > 100
"""
