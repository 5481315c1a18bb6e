"""Depositor cohorts, volume segments and the in-cohort volume rank."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_text
from bridgescope.session import checkpoint_root

# Volume tiers by total ETH bridged, tested with strict ">" from the top.
TIER_RULES = [
    (Decimal("100"), "Mega Whale (>100 ETH)"),
    (Decimal("10"), "Whale (10-100 ETH)"),
    (Decimal("1"), "Mid-tier (1-10 ETH)"),
    (Decimal("0.1"), "Retail (0.1-1 ETH)"),
]
BOTTOM_TIER = "Micro (<0.1 ETH)"
ALL_TIERS = [t for _, t in TIER_RULES] + [BOTTOM_TIER]
WHALE_THRESHOLD = Decimal("10")
SEGMENTS = ["Whale", "Retail"]


def _dec(value) -> F.Column:
    return F.lit(str(value)).cast("decimal(38,18)")


def user_cohorts(staged_deposits: DataFrame) -> DataFrame:
    """Per depositor: first deposit time, date and month, deposit count, ETH bridged.

    A single hash aggregate on the wallet with partial aggregation, so a
    wallet that deposits all the time costs one partial row per task.
    """
    agg = staged_deposits.groupBy(F.col("from_address").alias("user_address")).agg(
        F.min("block_timestamp").alias("first_bridge_timestamp"),
        F.count(F.lit(1)).alias("total_bridge_count"),
        F.sum("value_eth").alias("total_bridged_eth"),
    )
    return agg.select(
        "user_address", "first_bridge_timestamp",
        F.to_date("first_bridge_timestamp").alias("first_bridge_date"),
        month_text("first_bridge_timestamp").alias("cohort_month"),
        "total_bridge_count", "total_bridged_eth",
    )


def segment_column(total: str = "total_bridged_eth", whale_threshold=WHALE_THRESHOLD):
    return F.when(F.col(total) > _dec(whale_threshold), F.lit("Whale")).otherwise(F.lit("Retail"))


def tier_column(total: str = "total_bridged_eth"):
    expr = None
    for bound, label in TIER_RULES:
        cond = F.col(total) > _dec(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(BOTTOM_TIER))


def segment_users(cohorts: DataFrame, whale_threshold=WHALE_THRESHOLD) -> DataFrame:
    """Cohorts with ``user_segment`` and ``user_tier``; narrow, no shuffle."""
    return cohorts.withColumns({
        "user_segment": segment_column(whale_threshold=whale_threshold),
        "user_tier": tier_column(),
    })


def volume_rank_in_cohort(segmented: DataFrame) -> DataFrame:
    """Number wallets 1, 2, ... within each cohort month by ETH bridged, descending.

    Ties go to the lower address.  A window partitioned by cohort month
    would sort each whole cohort in one task, and there are only about a
    dozen cohorts, so the rank is computed without one:

    1. a range-partitioned sort on (cohort, ETH desc, address) spreads the
       wallets evenly over tasks, and ``monotonically_increasing_id`` then
       holds the partition index (high bits) and the row's position in the
       sorted partition (low 33 bits);
    2. the tagged table is checkpointed to the shared folder, so the two
       uses below read it instead of sorting twice;
    3. a small table, one row per partition and cohort (partitions x
       cohorts rows, broadcast), gives each partition's first position and
       the wallets of that cohort in earlier partitions.
    """
    order = [F.col("cohort_month").asc(), F.col("total_bridged_eth").desc_nulls_last(),
             F.col("user_address").asc()]
    checkpoint_root(segmented.sparkSession)
    # No fixed partition count: adaptive execution may merge neighbouring
    # ranges, which keeps the global order the positions rely on.
    sorted_rows = (segmented.repartitionByRange(*order)
                   .sortWithinPartitions(*order)
                   .withColumn("_id", F.monotonically_increasing_id())
                   .persist())
    # Persisting first lets the checkpoint write the rows it just computed
    # instead of computing them a second time.
    tagged = sorted_rows.checkpoint()
    sorted_rows.unpersist()
    tagged = tagged.withColumns({
        "_part": F.shiftright(F.col("_id"), 33),
        "_pos": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    per_part = tagged.groupBy("_part", "cohort_month").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("cohort_month").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = tagged.join(F.broadcast(offsets.select("_part", "cohort_month", "_first", "_before")),
                         ["_part", "cohort_month"])
    rank = F.col("_before") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return ranked.withColumn("volume_rank_in_cohort", rank.cast("int")).drop(
        "_id", "_part", "_pos", "_first", "_before")


def user_segments(cohorts: DataFrame, whale_threshold=WHALE_THRESHOLD) -> DataFrame:
    """The segment model: cohort columns, segment, tier and in-cohort rank."""
    ranked = volume_rank_in_cohort(segment_users(cohorts, whale_threshold))
    return ranked.select("user_address", "cohort_month", "first_bridge_date",
                         "total_bridged_eth", "total_bridge_count", "user_segment",
                         "user_tier", "volume_rank_in_cohort")


def top_wallets_per_cohort(segmented: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-volume wallets of each cohort month; ties go to the lower address.

    Spark keeps ``k`` wallets of each cohort in a task before it shuffles, so no rank of all is needed.
    """
    order = Window.partitionBy("cohort_month").orderBy(
        F.col("total_bridged_eth").desc_nulls_last(), "user_address")
    ranked = segmented.withColumn("volume_rank_in_cohort", F.row_number().over(order))
    return ranked.filter(F.col("volume_rank_in_cohort") <= k).select(
        "cohort_month", "volume_rank_in_cohort", "user_address", "total_bridged_eth",
        "user_segment")


def segment_tier_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("user_segment", "user_tier").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("total_bridge_count").alias("deposits"),
        F.sum("total_bridged_eth").alias("total_bridged_eth"),
    )


def whale_threshold_check(segments: DataFrame, whale_threshold=WHALE_THRESHOLD) -> DataFrame:
    """Wallets labelled Whale with at most the threshold bridged; should be empty."""
    return segments.filter((F.col("user_segment") == "Whale")
                           & (F.col("total_bridged_eth") <= _dec(whale_threshold))).select(
        "user_address", "user_segment", "total_bridged_eth")


USER_COHORTS_SQL = """
select user_address, min(block_timestamp) as first_bridge_timestamp,
       cast(min(block_timestamp) at time zone 'UTC' as date) as first_bridge_date,
       strftime(min(block_timestamp) at time zone 'UTC', '%Y-%m') as cohort_month,
       count(*) as total_bridge_count, sum(value_eth) as total_bridged_eth
from (select from_address as user_address, * exclude (from_address) from staged_deposits) d
group by user_address
"""

USER_SEGMENTS_SQL = """
select user_address, cohort_month, first_bridge_date, total_bridged_eth, total_bridge_count,
       case when total_bridged_eth > 10 then 'Whale' else 'Retail' end as user_segment,
       case when total_bridged_eth > 100 then 'Mega Whale (>100 ETH)'
            when total_bridged_eth > 10 then 'Whale (10-100 ETH)'
            when total_bridged_eth > 1 then 'Mid-tier (1-10 ETH)'
            when total_bridged_eth > 0.1 then 'Retail (0.1-1 ETH)'
            else 'Micro (<0.1 ETH)' end as user_tier,
       cast(row_number() over (partition by cohort_month
                               order by total_bridged_eth desc nulls last, user_address) as int)
           as volume_rank_in_cohort
from user_cohorts
"""

TOP_WALLETS_PER_COHORT_SQL = """
select cohort_month, volume_rank_in_cohort, user_address, total_bridged_eth, user_segment
from user_segments where volume_rank_in_cohort <= 10
"""

SEGMENT_TIER_SUMMARY_SQL = """
select user_segment, user_tier, count(*) as users, sum(total_bridge_count) as deposits,
       sum(total_bridged_eth) as total_bridged_eth
from user_segments group by all
"""

WHALE_THRESHOLD_CHECK_SQL = """
select user_address, user_segment, total_bridged_eth from user_segments
where user_segment = 'Whale' and total_bridged_eth <= 10
"""
