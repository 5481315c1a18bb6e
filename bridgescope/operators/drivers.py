"""Which depositors stay: retention side by side for several traits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_index, month_text_of_index
from bridgescope.functions.classify import activity_bucket
from bridgescope.functions.numeric import percent, percent_sql

LAST_WHOLE_MONTH = "2025-12"
NO_ACTIVITY = "None"


def retention_drivers(users: DataFrame, staged_txs: DataFrame, monthly: DataFrame, sessions: DataFrame,
                      months: int = 3, last_month: str = LAST_WHOLE_MONTH) -> DataFrame:
    """Depositors and those retained after so many months, by size, transactions, time zone and activity.

    Retained means active in the cohort month and in the month so many later.  Only cohorts whose later
    month has passed by ``last_month`` count.  Every depositor has one value of each trait, so the traits
    add up to the same totals.
    """
    goal = month_index("cohort_month") + months
    asked = users.filter(month_text_of_index(goal) <= last_month).select("user_address", "cohort_month", "user_segment")
    offset = month_index("activity_month") - month_index("cohort_month")
    lived = asked.join(monthly.select("user_address", "activity_month", "activity_level"), "user_address", "left").groupBy(
        "user_address", "cohort_month", "user_segment").agg(
        F.max(F.when(offset == 0, F.col("activity_level"))).alias("level"),
        F.coalesce(F.bool_or(offset == months), F.lit(False)).alias("_later"))
    # A row per wallet, month and signature before buckets are told apart.
    calls = staged_txs.groupBy(F.col("from_address").alias("user_address"), F.trunc("block_timestamp", "month").alias("_month"),
                               "function_name").agg(F.count("*").alias("calls"))
    buckets = calls.join(asked.select("user_address", F.to_date(F.concat("cohort_month", F.lit("-01"))).alias("_month")),
                         ["user_address", "_month"]).groupBy(
        "user_address", activity_bucket("function_name").alias("bucket")).agg(F.sum("calls").alias("calls"))
    main = buckets.groupBy("user_address").agg(F.min(F.struct(-F.col("calls"), "bucket")).alias("main"))
    traits = lived.join(main, "user_address", "left").join(
        sessions.select("user_address", "dominant_session"), "user_address", "left")
    values = {"size": F.col("user_segment"), "transactions": F.coalesce("level", F.lit(NO_ACTIVITY)),
              "timezone": F.col("dominant_session"), "activity": F.coalesce("main.bucket", F.lit(NO_ACTIVITY))}
    rows = traits.select((F.col("level").isNotNull() & F.col("_later")).alias("stayed"), F.inline(F.array(*(
        F.struct(F.lit(trait).alias("trait"), value.alias("value")) for trait, value in values.items()))))
    return rows.groupBy("trait", "value").agg(
        F.count("*").alias("depositors"), F.count_if("stayed").alias("retained")).withColumn(
        "retention_rate", percent("retained", "depositors"))


def _retention_drivers_sql() -> str:
    from bridgescope.operators.marts import WALLET_TRADING_SESSIONS_SQL
    month = "strftime(cast(u.cohort_month || '-01' as date) + interval 3 month, '%Y-%m')"
    return f"""
with w as ({WALLET_TRADING_SESSIONS_SQL}),
b as (select t.user_address, t.activity_bucket,
             row_number() over (partition by t.user_address order by count(*) desc, t.activity_bucket) as k
      from classified_transactions t join user_cohorts c
        on c.user_address = t.user_address and c.cohort_month = t.activity_month group by 1, 2),
u as (select u.user_segment, coalesce(m.activity_level, 'None') as level, w.dominant_session,
             coalesce(b.activity_bucket, 'None') as bucket,
             m.user_address is not null and exists (select 1 from monthly_activity l
               where l.user_address = u.user_address and l.activity_month = {month}) as stayed
      from user_dimension u left join w using (user_address)
        left join monthly_activity m on m.user_address = u.user_address and m.activity_month = u.cohort_month
        left join b on b.user_address = u.user_address and b.k = 1
      where {month} <= '2025-12'),
v as (select 'size' as trait, user_segment as value, stayed from u union all
      select 'transactions', level, stayed from u union all
      select 'timezone', dominant_session, stayed from u union all select 'activity', bucket, stayed from u),
g as (select trait, value, count(*) as depositors, count(*) filter (where stayed) as retained from v group by all)
select *, {percent_sql("retained", "depositors")} as retention_rate from g
"""


RETENTION_DRIVERS_SQL = _retention_drivers_sql()
