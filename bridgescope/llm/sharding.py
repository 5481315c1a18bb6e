"""Deal documents over shards by jump consistent hashing of their ids.

No table of ring positions is kept: the shard follows from the id and the number of shards alone,
and when a shard is appended, the only documents that move are those that go into it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgescope.llm.tables import keep


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: its last jump that lands below the number of shards."""
    keys = keys.astype(np.int64).view(np.uint64).copy()
    shard, landed = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    open_ = np.arange(len(keys))
    while len(open_):
        shard[open_] = landed[open_]
        keys[open_] = keys[open_] * np.uint64(2862933555777941757) + np.uint64(1)
        span = float(1 << 31) / ((keys[open_] >> np.uint64(33)).astype(float) + 1)
        landed[open_] = ((shard[open_] + 1) * span).astype(np.int64)
        open_ = open_[landed[open_] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; a null key has a shard too."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32), index=keys.index)

    return jump(F.xxhash64(key))


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, whatever the size of a group.

    Rows are sorted over all partitions and numbered within each; what earlier partitions hold of
    the group is added.  That table has at most a row for each partition and each group.
    """
    place = F.monotonically_increasing_id()  # partition in the upper bits, row in the lower 33
    placed = keep(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                  .withColumn("_place", place))
    part = F.shiftright("_place", 33).alias("_part")
    runs = placed.groupBy(group, part).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col(group).alias("_group"), "_part", "_first",
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_place", 33) == F.col("_part"))
    return placed.join(F.broadcast(runs), same).select(
        *df.columns, (F.col("_place") - F.col("_first") + F.col("_before")).alias(name))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document: size in bytes plus one, checksum, shard, place in it, and shard of one more.

    Places follow the ids.  A null text is empty; a null id is a key like any other, and repeated ids
    share a shard with a place each.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col(id_col), shards).alias("shard"),
        shard_of(F.col(id_col), shards + 1).alias("grown_shard"))
    return number_rows(rows, "shard", [id_col, "text_crc32", "size"], "slot").select(
        id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
