"""Block at a calendar date: an as-of lookup over sampled chain blocks.

For each chain and date, 'before' wants the block with the greatest time at
or before that midnight UTC and 'after' the least time at or after it.
Blocks are first reduced to one candidate per chain and day (the day whose
midnight the block is nearest to on the wanted side), so the lookup table
has at most one row per chain per day whatever the block rate.  The dates
and candidates are then merged in one per-chain ordered window that carries
the last (or next) candidate forward, with no range or nested-loop join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_START = "2025-01-27"
DEFAULT_END = "2026-01-27"


def block_at_date(blocks: DataFrame, closest: str = "before", start: str = DEFAULT_START,
                  end: str = DEFAULT_END) -> DataFrame:
    if closest not in ("before", "after"):
        raise ValueError("closest must be 'before' or 'after'")
    dt.date.fromisoformat(start)
    dt.date.fromisoformat(end)
    day = F.to_date("ts")
    at_midnight = F.col("ts") == F.to_timestamp(day)
    if closest == "before":
        # First midnight at or after the block; best = latest time, then higher block.
        key = F.when(at_midnight, day).otherwise(F.date_add(day, 1))
        pick = F.max_by(F.struct("block_number", "ts"),
                        F.struct(F.col("ts"), F.col("block_number")))
    else:
        # Last midnight at or before the block; best = earliest time, then lower block.
        key = day
        pick = F.min_by(F.struct("block_number", "ts"),
                        F.struct(F.col("ts"), F.col("block_number")))
    candidates = (blocks.groupBy("chain_id", key.alias("date"))
                  .agg(pick.alias("_best")))
    wanted = (blocks.select("chain_id").distinct()
              .withColumn("date", F.explode(F.sequence(F.lit(start).cast("date"),
                                                       F.lit(end).cast("date"))))
              .withColumn("_wanted", F.lit(True)))
    merged = wanted.unionByName(candidates.withColumn("_wanted", F.lit(False)),
                                allowMissingColumns=True)
    if closest == "before":
        w = (Window.partitionBy("chain_id").orderBy("date", F.col("_wanted"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        found = F.last("_best", ignorenulls=True).over(w)
    else:
        w = (Window.partitionBy("chain_id").orderBy("date", F.col("_wanted").desc())
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
        found = F.first("_best", ignorenulls=True).over(w)
    out = merged.withColumn("_found", found).filter(F.col("_wanted") & F.col("_found").isNotNull())
    return out.select("chain_id", "date", F.col("_found.block_number").alias("block_number"),
                      F.col("_found.ts").alias("ts"))


BLOCK_AT_DATE_SQL = """
with d as (select cast(unnest(generate_series(date '2025-01-27', date '2026-01-27', interval 1 day))
                       as date) as date),
g as (select c.chain_id, d.date from (select distinct chain_id from chain_blocks) c, d)
select g.chain_id, g.date, x.block_number, x.ts
from g, lateral (select block_number, ts from chain_blocks b
                 where b.chain_id = g.chain_id and b.ts <= (g.date::timestamp at time zone 'UTC')
                 order by ts desc, block_number desc limit 1) x
"""
