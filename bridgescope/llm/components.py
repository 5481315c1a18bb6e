"""Connected components, within a task and over a whole table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.llm.tables import keep


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node number in the component of each of n nodes, linked by pairs a-b."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(up := label[label], label):
            label = up
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables in which no run of rows with equal keys is cut; the rows must come sorted by them."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest:
            last = [rest[-1].column(k)[-1] for k in keys]
            same = np.ones(batch.num_rows, bool)
            for k, value in zip(keys, last):
                same &= np.asarray(pc.equal(batch.column(k), value))
            cut = batch.num_rows if same.all() else int(np.argmin(same))
            if cut:
                rest.append(batch.slice(0, cut))
            if cut == batch.num_rows:
                continue
            yield pa.Table.from_batches(rest)
            batch, rest = batch.slice(cut), []
        change = run_starts(pa.Table.from_batches([batch]), keys)[-2]
        if change:
            yield pa.Table.from_batches([batch.slice(0, change)])
        rest = [batch.slice(change)]
    if rest:
        yield pa.Table.from_batches(rest)


def run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Where the runs of equal keys start, and the end of the table."""
    new = np.zeros(table.num_rows - 1, bool)
    for k in keys:
        values = table.column(k).to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id that it is linked with.

    Each round moves the larger end of every link to the smallest neighbour of the other end, then
    joins all smaller neighbours of a node through the smallest, until every component is a star.
    Rounds are written to the shared checkpoint folder.  A null id or a link to itself is ignored.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    links = keep(links.dropna(subset=["a", "b"]).select(low, high)
                 .filter("low < high").distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if tuple(found) == state or not found[0]:
            return (links.select(F.explode(F.array(
                F.struct(F.col("high").alias("id"), F.col("low").alias("component")),
                F.struct(F.col("low").alias("id"), F.col("low").alias("component")))).alias("x"))
                .select("x.*").distinct())
        state = tuple(found)
        ends = F.explode(F.array(
            F.struct(F.col("low").alias("node"), F.col("low").alias("other")),
            F.struct(F.col("high").alias("node"), F.col("low").alias("other")))).alias("x")
        least = links.select(ends).groupBy("x.node").agg(F.min("x.other").alias("least"))
        large = (links.join(least, links.low == least.node)
                 .select(F.col("least").alias("low"), "high").distinct())
        large = keep(large)
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        pairs = F.explode(F.array(F.struct(F.col("least").alias("low"), F.col("low").alias("high")),
                                  F.struct(F.col("least").alias("low"), F.col("high")))).alias("x")
        links = keep(large.join(least, large.high == least.node).select(pairs).select("x.*")
                     .filter("low < high").distinct())
