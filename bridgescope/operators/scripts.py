"""Wallets that act like scripts: even gaps between transactions, or no hours of rest.

Gaps are kept as a histogram per wallet, with classes a tenth apart.  Histograms of different days add
up, and a busy wallet is never sorted as a whole: its transactions are put in order within slots of ten
minutes, and then only the first and last of each slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 600
GAP_STEP = 1.1  # each class of gaps is this much wider than the one before
LEAST_TRANSACTIONS = 30
EVEN_SHARE = 0.5  # of gaps in two neighbouring classes
LEAST_FOR_HOURS = 200
REST_HOURS = 6
REST_SHARE = 0.125  # of transactions in the quietest hours; half of what an even spread has


def gap_histogram(staged_txs: DataFrame) -> DataFrame:
    """(user_address, gap_class, gaps): how often a wallet waited about ``GAP_STEP ** gap_class`` seconds."""
    second = F.unix_seconds("block_timestamp")
    sent = staged_txs.select(F.col("from_address").alias("user_address"), second.alias("at"),
                             F.floor(second / SLOT_SECONDS).alias("slot"))
    within = Window.partitionBy("user_address", "slot").orderBy("at")
    placed = sent.withColumn("gap", F.col("at") - F.lag("at").over(within))
    slots = placed.groupBy("user_address", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = Window.partitionBy("user_address").orderBy("slot")
    gaps = placed.select("user_address", "gap").unionByName(
        slots.select("user_address", (F.col("first") - F.lag("last").over(between)).alias("gap")))
    step = F.floor(F.log(F.greatest("gap", F.lit(1)).cast("double")) / F.log(F.lit(GAP_STEP))).cast("int")
    return gaps.filter("gap is not null").groupBy("user_address", step.alias("gap_class")).agg(
        F.count(F.lit(1)).alias("gaps"))


def hour_counts(staged_txs: DataFrame) -> DataFrame:
    """Per wallet its transactions, active days, and the share sent in its quietest hours of the day."""
    hour = F.hour("block_timestamp")
    per_day = staged_txs.groupBy(F.col("from_address").alias("user_address"), F.to_date("block_timestamp").alias("day")).agg(
        *(F.count_if(hour == h).alias(f"h{h}") for h in range(24)))
    totals = per_day.groupBy("user_address").agg(F.count(F.lit(1)).alias("active_days"),
                                                 *(F.sum(f"h{h}").alias(f"h{h}") for h in range(24)))
    rests = [sum(F.col(f"h{(start + k) % 24}") for k in range(REST_HOURS)) for start in range(24)]
    all_day = sum(F.col(f"h{h}") for h in range(24))
    return totals.select("user_address", all_day.alias("transactions"), "active_days",
                         (F.least(*rests) / all_day).alias("rest_share"))


def scripted_wallets(staged_txs: DataFrame) -> DataFrame:
    """The senders that act like scripts, with what gives them away.

    ``even gaps``: at least half of the waits between transactions are about equally long.  ``no rest``:
    not even the quietest six hours of the day are quiet.  Wallets with few transactions are never named.
    """
    histogram = gap_histogram(staged_txs)
    order = Window.partitionBy("user_address").orderBy("gap_class")
    beside = F.when(F.lead("gap_class").over(order) == F.col("gap_class") + 1, F.lead("gaps").over(order)).otherwise(0)
    gaps = histogram.withColumn("both", F.col("gaps") + beside).groupBy("user_address").agg(
        F.sum("gaps").alias("all_gaps"), F.max(F.struct("both", "gap_class")).alias("usual"))
    found = hour_counts(staged_txs).join(gaps, "user_address").select(
        "user_address", "transactions", "active_days",
        F.round(F.pow(F.lit(GAP_STEP), F.col("usual.gap_class") + 1)).cast("long").alias("usual_gap_seconds"),
        (F.col("usual.both") / F.col("all_gaps")).alias("usual_gap_share"), "rest_share")
    even = (F.col("transactions") >= LEAST_TRANSACTIONS) & (F.col("usual_gap_share") >= EVEN_SHARE)
    restless = (F.col("transactions") >= LEAST_FOR_HOURS) & (F.col("rest_share") >= REST_SHARE)
    return found.withColumn("sign", F.when(even, "even gaps").when(restless, "no rest")).filter("sign is not null")
