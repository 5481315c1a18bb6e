"""Near-duplicate documents by SuperMinHash signatures, banding, full comparison and components.

A document is its set of distinct word shingles.  Each shingle visits the slots of the signature in
an order of its own, and its rank in that order leads its value there, so a text stops as soon as
every slot is held by a low rank.  Texts that share a band of slots are compared, those alike enough
form families, and within a family the full sets decide which documents are linked.  Signatures of
small sets are coarse, so those are also compared by what is left of them without a shingle or two,
which finds every link between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.llm import words as W
from bridgescope.llm.components import (connected_components, local_components, run_starts,
                                        whole_runs)
from bridgescope.llm.tables import in_batches, keep

SLOTS = 128
ROWS = 4  # slots in a band
BANDS = SLOTS // ROWS
# Of 32 bands, two documents with similarity 0.8 share 13 on average and fewer than 3 about once
# in 80,000 pairs; with similarity 0.3 they share 3 or more once in 400.
SHARED = 3
# Sets of up to this many shingles are also compared without one or two of them.
SMALL = 14
# Larger groups are compared in pairs of blocks of this many documents.
BLOCK = 512

HASH_BITS = np.uint64(48)
HASH_MASK = np.uint64((1 << 48) - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct 48-bit shingle hashes in order by text, bounds of the texts) of lower-cased texts."""
    hashes, text = W.windows(W.words(W.LOWER[data], offsets), size)
    keys = np.sort((text.astype(np.uint64) << HASH_BITS) | (hashes >> np.uint64(16)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << HASH_BITS)
    if len(offsets) - 1 == W.SLICE_ROWS:
        bounds[-1] = len(keys)
    return keys & HASH_MASK, bounds


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(texts x SLOTS) SuperMinHash values; a text without shingles keeps the largest value."""
    n = len(bounds) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full(n * SLOTS, empty, np.uint64)
    text = np.repeat(np.arange(n), np.diff(bounds))
    order = W.mix(shingles + np.uint64(0x5851F42D4C957F2D))
    slot = order & np.uint64(SLOTS - 1)
    step = (order >> np.uint64(8)) | np.uint64(1)  # odd, so every slot is visited once
    for rank in range(SLOTS):
        at = text * SLOTS + slot.astype(np.int64)
        free = table[at] == empty  # lower ranks win, whatever the rest of the value
        value = (W.mix(shingles[free] * np.uint64(2 * rank + 1)) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(table, at[free], value)
        left = (table.reshape(n, SLOTS) == empty).any(axis=1)[text]
        if not left.any():
            break
        text, shingles, slot, step = text[left], shingles[left], slot[left], step[left]
        slot = (slot + step) & np.uint64(SLOTS - 1)
    return table.reshape(n, SLOTS)


def remainders(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> pa.ListArray:
    """Per text digests of its set and of what is left without one or two shingles.

    Two sets with a union of ``SMALL`` shingles or fewer, or of fewer than 300 / (100 - percent), are
    linked only if they differ in two at most, and then share a digest: that of their common part.
    Parts too small for a link are left out, and larger sets have no digests.
    """
    sizes, marks = np.diff(bounds), W.mix(shingles + np.uint64(3))
    found = []
    for n in range(1, min(SMALL, 299 // max(100 - percent, 1)) + 1):
        texts = np.flatnonzero(sizes == n)
        own = marks[bounds[texts][:, None] + np.arange(n)]
        whole = own.sum(axis=1, dtype=np.uint64)[:, None]
        digests = [whole]
        for k in (1, 2):
            if n > k and 100 * (n - k) >= percent * n:
                without = np.array(list(combinations(range(n), k)))
                digests.append(whole - own[:, without].sum(axis=2, dtype=np.uint64))
        found.append((texts, np.concatenate(digests, axis=1)))
    counts = np.zeros(len(sizes) + 1, np.int32)
    for texts, digests in found:
        counts[texts + 1] = digests.shape[1]
    first = np.cumsum(counts, dtype=np.int32)
    values = np.zeros(first[-1], np.uint64)
    for texts, digests in found:
        values[first[texts][:, None] + np.arange(digests.shape[1])] = digests
    return pa.ListArray.from_arrays(pa.array(first), pa.array(values.view(np.int64)))


def mark_documents(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per document: number of shingles, digest of the set, band codes, their short forms, remainders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in W.slices(batch.column(1)):
                shingles, bounds = shingle_sets(data, offsets, size)
                bands = signatures(shingles, bounds).reshape(end - row, BANDS, ROWS)
                codes = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (end - row, 1))
                for k in range(ROWS):
                    codes = W.mix(codes + bands[:, :, k])
                digests = []
                for salt in (1, 2):
                    sums = np.append(np.uint64(0), np.cumsum(W.mix(shingles + np.uint64(salt))))
                    digests.append(pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)))
                short = [x.tobytes() for x in codes.astype(np.uint16)]
                codes = pa.ListArray.from_arrays(
                    pa.array(np.arange(end - row + 1, dtype=np.int32) * BANDS),
                    pa.array(codes.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(bounds)), *digests,
                     codes, pa.array(short), remainders(shingles, bounds, percent)],
                    ["id", "n_shingles", "digest", "digest2", "codes", "short", "remainders"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return in_batches(docs.select(id_col, text_col)).mapInArrow(
        run, f"id {id_type}, n_shingles long, digest long, digest2 long, codes array<long>, "
             "short binary, remainders array<long>")


def _links(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """A link from every id to the smallest one that the pairs of positions a-b connect it with."""
    nodes, at = np.unique(ids, return_inverse=True)
    label = local_components(len(nodes), at[a], at[b])
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[label[moved]]), pa.array(nodes[moved])], ["a", "b"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between documents of the same bucket that share ``SHARED`` bands or more."""
    for table in whole_runs(batches, ["code", "unit"]):
        ends = run_starts(table, ["code", "unit"])
        ends = np.repeat(ends[1:], np.diff(ends))
        ids = table.column("id").to_numpy()
        short = np.frombuffer(b"".join(table.column("short").to_pylist()), np.uint16).reshape(-1, BANDS)
        at, found = np.arange(len(ids)), []
        for apart in range(1, len(ids)):
            at = at[at + apart < ends[at]]
            if not len(at):
                break
            like = at[(short[at] == short[at + apart]).sum(axis=1) >= SHARED]
            found.append(np.stack([like, like + apart]))
        if found:
            yield _links(ids, *np.concatenate(found, axis=1))


def _confirmed(percent: int):
    """Links between documents of the same family whose full sets are alike enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["family", "unit"]):
            ids, sets = table.column("id").to_numpy(), table.column("shingles").to_pylist()
            starts, pairs = run_starts(table, ["family", "unit"]), []
            for first, end in zip(starts[:-1], starts[1:]):
                if end - first < 2:
                    continue
                _, codes = np.unique(np.frombuffer(b"".join(sets[first:end]), np.uint64),
                                     return_inverse=True)
                sizes = np.array([len(x) // 8 for x in sets[first:end]])
                bounds = np.append(0, np.cumsum(sizes))
                inside = np.zeros(codes.max() + 1, np.int64)
                for k in range(end - first - 1):
                    own = codes[bounds[k]:bounds[k + 1]]
                    inside[own] = 1
                    common = np.add.reduceat(inside[codes[bounds[k + 1]:]],
                                             bounds[k + 1:-1] - bounds[k + 1])
                    inside[own] = 0
                    like = 100 * common >= percent * (sizes[k] + sizes[k + 1:] - common)
                    other = np.flatnonzero(like) + first + k + 1
                    pairs.append(np.stack([np.full(len(other), first + k), other]))
            if pairs:
                yield _links(ids, *np.concatenate(pairs, axis=1))

    return run


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Give rows of groups of ``n`` documents a ``unit``: the pairs of blocks that each is part of."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.hash("id"), blocks)
    units = F.transform(F.sequence(F.lit(0), blocks - 1),
                        lambda x: F.least(x, own) * blocks + F.greatest(x, own))
    units = F.when(blocks == 1, F.array(F.lit(0))).otherwise(units)
    rows = rows.withColumn("unit", F.explode(units)).drop("n")
    return rows.repartition(group, "unit").sortWithinPartitions(group, "unit", "id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its number of shingles and the smallest id in its group of near duplicates.

    Two documents are linked when the common shingles are at least ``percent`` per cent of all their
    shingles; ``kept`` marks the one whose id names the group.  Ids must be integers.  A text with
    fewer words than a shingle has its whole sequence as one; a null text or one without words has
    none and is linked with nothing.  Rows that repeat an id are one node; rows with a null id are
    kept and get no group.  Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    marks = keep(mark_documents(docs, id_col, text_col, shingle_words, percent))
    full = marks.filter("n_shingles > 0 and id is not null")
    # Equal sets are one class, so large groups of copies go on as a single document.
    classes = full.groupBy("digest", "digest2").agg(
        F.min_by(F.struct("id", "codes", "short", "remainders"), "id").alias("x")).select("x.*")
    codes = classes.select("id", F.explode("codes").alias("code"))
    buckets = codes.groupBy("code").agg(F.count("*").alias("n")).filter("n > 1")
    members = codes.join(buckets, "code").join(classes.select("id", "short"), "id")
    alike = _in_blocks(members, "code").mapInArrow(_alike, f"a {id_type}, b {id_type}")
    parts = classes.select("id", F.explode("remainders").alias("part"))
    holders = parts.groupBy("part").agg(F.min("id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    alike = alike.union(parts.join(holders, "part").select("a", F.col("id").alias("b")))
    families = keep(connected_components(alike).withColumnRenamed("component", "family"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in W.slices(batch.column("text")):
                shingles, bounds = shingle_sets(data, offsets, shingle_words)
                cells = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                own = [batch.column(k).slice(row, end - row) for k in ("family", "n", "id")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(cells)], ["family", "n", "id", "shingles"])

    sized = families.join(families.groupBy("family").agg(F.count("*").alias("n")), "family")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = in_batches(texts.join(sized, "id").select("family", "n", "id", "text"))
    full_sets = texts.mapInArrow(
        sets, f"family {id_type}, n long, id {id_type}, shingles binary")
    links = _in_blocks(full_sets, "family").mapInArrow(_confirmed(percent), f"a {id_type}, b {id_type}")
    groups = connected_components(links).withColumnRenamed("id", "first_id")

    firsts = full.groupBy("digest", "digest2").agg(F.min("id").alias("first_id"))
    firsts = firsts.join(groups, "first_id", "left").select(
        "digest", "digest2", F.coalesce("component", "first_id").alias("component"))
    found = marks.select("id", "n_shingles", "digest", "digest2").join(
        firsts, ["digest", "digest2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        (F.col("id").isNull() | (component == F.col("id"))).alias("kept"))


def keep_unique(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that name their group of near duplicates, with all their columns.

    Rows with a null id stay; rows that repeat an id go or stay together.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, percent)
    dropped = found.filter(~F.col("kept")).select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
