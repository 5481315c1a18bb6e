"""Retention of cohorts in months that have not come yet.

Cohorts of a segment are taken to keep or lose users alike: the step from one month after bridging to the
next is estimated from all cohorts that have lived through both, and each cohort goes on from its latest
complete month by these steps.  The tables are as small as the retention matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_index, month_text_of_index

HELD_OUT_MONTHS = 3
LEAST_STEP = 1e-6  # stands for a step to nobody, whose logarithm doesn't exist


def _project(counts: DataFrame, last: int) -> DataFrame:
    """Expected active users of each cohort after the month ``last``, from what was known by then.

    ``counts`` has (user_segment, cohort, months_since_bridge, cohort_size, active_users), the cohort as
    a month index.
    """
    known = counts.filter(F.col("cohort") + F.col("months_since_bridge") <= last)
    life = Window.partitionBy("user_segment", "cohort").orderBy("months_since_bridge")
    steps = known.withColumn("before", F.lag("active_users").over(life)).filter("before is not null").groupBy(
        "user_segment", "months_since_bridge").agg(
        (F.sum("active_users") / F.greatest(F.sum("before"), F.lit(1))).alias("step"))
    curve = Window.partitionBy("user_segment").orderBy("months_since_bridge")
    curves = steps.select("user_segment", "months_since_bridge",
                          F.sum(F.log(F.greatest("step", F.lit(LEAST_STEP)))).over(curve).alias("log_kept"))
    latest = known.groupBy("user_segment", "cohort", "cohort_size").agg(
        F.max(F.struct("months_since_bridge", "active_users")).alias("latest"))
    start = latest.join(curves.select("user_segment", F.col("months_since_bridge").alias("_from"),
                                      F.col("log_kept").alias("_log_from")),
                        (latest["user_segment"] == curves["user_segment"])
                        & (F.col("latest.months_since_bridge") == F.col("_from")), "left").select(
        latest["user_segment"], "cohort", "cohort_size", "latest", F.coalesce("_log_from", F.lit(0.0)).alias("_log_from"))
    return start.join(curves, "user_segment").filter(
        F.col("months_since_bridge") > F.col("latest.months_since_bridge")).select(
        "user_segment", "cohort", "cohort_size", "months_since_bridge",
        (F.col("months_since_bridge") - F.col("latest.months_since_bridge")).alias("months_ahead"),
        F.col("latest.active_users").alias("latest_users"),
        F.least(F.col("latest.active_users") * F.exp(F.col("log_kept") - F.col("_log_from")),
                F.col("cohort_size")).alias("expected_users"))


def retention_forecast(counts: DataFrame, as_of: str, held_out: int = HELD_OUT_MONTHS) -> DataFrame:
    """The retention rate that each cohort will reach in months to come, with the error of such forecasts.

    ``counts`` are the retention counts per cohort month, segment and months since bridging, and ``as_of``
    the day they were taken; its month is not complete and isn't used.  A cohort is followed for as many
    months as an older one has lived.  ``mean_error`` is the mean difference in points when the last
    ``held_out`` months are forecast from the earlier ones, ``unchanged_error`` that of taking the latest
    rate instead; both are per segment and months ahead, and NULL beyond ``held_out``.
    """
    last = int(as_of[:4]) * 12 + int(as_of[5:7]) - 1
    rows = counts.select("user_segment", month_index("cohort_month").alias("cohort"), "months_since_bridge",
                         "cohort_size", "active_users")
    seen = rows.filter(F.col("cohort") + F.col("months_since_bridge") <= last)
    tried = _project(rows, last - held_out).join(
        seen.drop("cohort_size"), ["user_segment", "cohort", "months_since_bridge"])

    def error(guess: str):
        return F.avg(100 * F.abs(F.col(guess) - F.col("active_users")) / F.col("cohort_size"))

    errors = tried.groupBy("user_segment", "months_ahead").agg(
        error("expected_users").alias("mean_error"), error("latest_users").alias("unchanged_error"))
    return _project(rows, last).join(errors, ["user_segment", "months_ahead"], "left").select(
        month_text_of_index("cohort").alias("cohort_month"), "user_segment", "months_since_bridge", "months_ahead",
        month_text_of_index(F.col("cohort") + F.col("months_since_bridge")).alias("forecast_month"), "cohort_size",
        (100 * F.col("latest_users") / F.col("cohort_size")).alias("latest_rate"),
        (100 * F.col("expected_users") / F.col("cohort_size")).alias("forecast_rate"), "mean_error", "unchanged_error")
