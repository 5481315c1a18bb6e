"""The stored monthly activity table, kept up to date month by month."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_text
from bridgescope.operators.activity import monthly_activity
from bridgescope.operators.staging import stage_transactions
from bridgescope.session import run_folder
from bridgescope.sources.tables import TRANSACTION_SCHEMA

DEFAULT_SINCE = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def write_monthly_table(activity: DataFrame, path: str) -> None:
    """Write monthly activity with a folder per month; existing months that it lacks stay as they are."""
    (activity.repartition("activity_month", F.xxhash64("user_address") % 8)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("activity_month").parquet(path))


def read_monthly_table(spark: SparkSession, path: str) -> DataFrame:
    """The table with the columns and types of :func:`monthly_activity`."""
    columns = monthly_activity(stage_transactions(spark.createDataFrame([], TRANSACTION_SCHEMA))).schema
    return spark.read.schema(columns).parquet(path).select(*columns.names)


def _within(months: list[str]) -> Column:
    """Whether ``datetime`` lies in one of the months, as ranges that reach the scan."""
    def within(month: str) -> Column:
        first = dt.datetime(int(month[:4]), int(month[5:]), 1, tzinfo=dt.timezone.utc)
        after = (first + dt.timedelta(days=31)).replace(day=1)
        return (F.col("datetime") >= F.lit(first)) & (F.col("datetime") < F.lit(after))
    return reduce(Column.__or__, map(within, months), F.lit(False))


def refresh_changed_months(transactions: DataFrame, path: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Rebuild the months of the table at ``path`` that transactions loaded from ``since`` on touch.

    The other months are neither computed nor written.  One row per rebuilt month: new transactions,
    senders added, senders updated, and how many of these changed their activity level.
    """
    spark = transactions.sparkSession
    new = transactions.filter(F.col("loaded_at") >= F.lit(since)).groupBy(
        F.lower("from_address").alias("user_address"), month_text("datetime").alias("activity_month")).agg(
        F.count("*").alias("new_transactions"))
    months = sorted(r[0] for r in new.select("activity_month").distinct().collect())  # bounded by the calendar
    work_dir = run_folder(spark, "changed_months")
    rebuilt_dir, report_dir = os.path.join(work_dir, "rebuilt"), os.path.join(work_dir, "report")
    monthly_activity(stage_transactions(transactions.filter(_within(months)))).write.parquet(rebuilt_dir)
    rebuilt = spark.read.parquet(rebuilt_dir)

    key = ["user_address", "activity_month"]
    before = read_monthly_table(spark, path).filter(F.col("activity_month").isin(months)).select(
        *key, F.col("activity_level").alias("_level"))
    known = F.col("_level").isNotNull()
    report = rebuilt.select(*key, "activity_level").join(new, key).join(before, key, "left").groupBy(
        "activity_month").agg(
        F.sum("new_transactions").alias("new_transactions"), F.count_if(~known).alias("added_senders"),
        F.count_if(known).alias("updated_senders"),
        F.count_if(known & (F.col("_level") != F.col("activity_level"))).alias("relabelled_senders"))
    report.write.parquet(report_dir)
    if months:
        write_monthly_table(rebuilt, path)
    return spark.read.parquet(report_dir)


REFRESH_CHANGED_MONTHS_SQL = """
with t as (select lower(from_address) as u, strftime(datetime at time zone 'UTC', '%Y-%m') as m,
                  coalesce(loaded_at >= timestamptz '2026-02-01 00:00:00+00', false) as fresh from l2_transactions),
g as (select u, m, count(*) as n, count(*) filter (where fresh) as added, count(*) filter (where not fresh) as old from t group by all),
l as (select *, (n >= 3)::int + (n >= 10)::int + (n >= 50)::int as level,
             (old >= 3)::int + (old >= 10)::int + (old >= 50)::int as old_level from g)
select m as activity_month, cast(sum(added) as bigint) as new_transactions, count(*) filter (where old = 0) as added_senders,
       count(*) filter (where old > 0) as updated_senders,
       count(*) filter (where old > 0 and level <> old_level) as relabelled_senders
from l where added > 0 group by 1
"""
