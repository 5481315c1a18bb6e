"""Approximate versions of heavy aggregations, with stated error bounds.

Each estimate is a mergeable sketch built with partial aggregation, so the
shuffle carries one small sketch per group and task instead of every
distinct value:

* distinct counts use HyperLogLog (``approx_count_distinct`` with a
  relative standard deviation, or Datasketches HLL with ``lg_k``);
* quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna style
  summary whose rank error is ``1/accuracy``), which returns observed values;
* heavy hitters use ``approx_top_k`` (a frequent-items sketch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_index, month_text

# Datasketches HLL size for active senders: about 0.4% error, so a 2% bound is four sigmas.
SENDER_LG_K = 16
# Datasketches HLL size for the retention matrix: lg_k = 14 gives about 0.8% error.
RETENTION_LG_K = 14
# percentile_approx accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Items the frequent-items sketch tracks per month; count error about 3.5 / this of the month.
TOP_K_TRACKED = 4096


def approx_monthly_active_senders(staged_txs: DataFrame, lg_k: int = SENDER_LG_K) -> DataFrame:
    return (staged_txs.groupBy(month_text("block_timestamp").alias("activity_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("from_address", F.lit(lg_k))).cast("double")
                 .alias("est_active_senders")))


def approx_deposit_quantiles(staged_deposits: DataFrame,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("value_eth", [0.5, 0.9, 0.99], accuracy)
    agg = staged_deposits.groupBy(month_text("block_timestamp").alias("deposit_month")).agg(
        F.count(F.lit(1)).alias("deposits"), q.alias("_q"))
    return agg.select("deposit_month", "deposits",
                      *[F.get("_q", i).cast("double").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_contracts(staged_txs: DataFrame, k: int = 20,
                         tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Up to ``k`` most used recipients per month with estimated counts."""
    top = (staged_txs.filter(F.col("to_address").isNotNull())
           .groupBy(month_text("block_timestamp").alias("activity_month"))
           .agg(F.expr(f"approx_top_k(to_address, {int(k)}, {int(tracked)})").alias("_top")))
    return top.select("activity_month", F.inline("_top")).select(
        "activity_month", F.col("item").alias("to_address"),
        F.col("count").cast("bigint").alias("est_count"))


def approx_cohort_retention(users: DataFrame, months: DataFrame,
                            lg_k: int = RETENTION_LG_K, horizon: int = 12) -> DataFrame:
    """The retention matrix's keys and exact sizes with sketched active-user counts.

    Month-0 users are those active in their cohort month.  Their active
    offsets feed one HLL sketch per cohort, segment and offset; a key exists
    exactly when its sketch saw a user.  Cohort sizes and month-0 counts are
    exact counts (wallet-months are distinct, so month-0 rows are users).
    Sketches are mergeable, so coarser roll-ups can union them without
    going back to wallets.
    """
    u = users.select("user_address", "cohort_month", "user_segment")
    sizes = u.groupBy("cohort_month", "user_segment").agg(
        F.count(F.lit(1)).alias("cohort_size"))
    rel = (u.join(months.select("user_address", "activity_month"), "user_address")
           .select("user_address", "cohort_month", "user_segment",
                   (month_index("activity_month") - month_index("cohort_month"))
                   .cast("int").alias("months_since_bridge"))
           .filter(F.col("months_since_bridge").between(0, horizon)))
    base = rel.filter(F.col("months_since_bridge") == 0)
    month0 = base.groupBy("cohort_month", "user_segment").agg(
        F.count(F.lit(1)).alias("month0_active_users"))
    est = (rel.join(base.select("user_address"), "user_address", "left_semi")
           .groupBy("cohort_month", "user_segment", "months_since_bridge")
           .agg(F.expr(f"hll_sketch_estimate(hll_sketch_agg(user_address, {int(lg_k)}))")
                .cast("double").alias("est_active_users")))
    out = est.join(sizes, ["cohort_month", "user_segment"]).join(
        month0, ["cohort_month", "user_segment"])
    return out.select(
        "cohort_month", "user_segment", "months_since_bridge", "cohort_size",
        "month0_active_users", "est_active_users",
        (F.lit(100.0) * F.col("est_active_users") / F.col("cohort_size"))
        .alias("est_retention_rate"))


def sender_summaries(staged_txs: DataFrame, lg_k: int = SENDER_LG_K) -> DataFrame:
    """A sketch of the senders of each month.  Summaries of parts of the transactions can be stored side by side."""
    return staged_txs.groupBy(month_text("block_timestamp").alias("activity_month")).agg(
        F.hll_sketch_agg("from_address", F.lit(lg_k)).alias("senders"))


def rolling_active_senders(summaries: DataFrame, spans: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Estimated distinct senders of the last months, from stored summaries alone.

    A month may have several summaries, one for each load that held some of its transactions.
    """
    stored = summaries.withColumn("_month", month_index("activity_month"))
    asked = stored.select("activity_month", F.col("_month").alias("_end")).distinct().select(
        "activity_month", "_end", F.explode(F.array(*map(F.lit, spans))).alias("span_months"))
    parts = asked.withColumn("_month", F.explode(F.sequence(F.col("_end") - F.col("span_months") + 1, F.col("_end"))))
    return parts.join(stored.select("_month", "senders"), "_month").groupBy("activity_month", "span_months").agg(
        F.hll_sketch_estimate(F.hll_union_agg("senders")).cast("double").alias("est_active_senders"))
