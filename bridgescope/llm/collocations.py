"""Phrases that occur more often than their parts suggest, mined from an index of each shard of a corpus.

A shard holds about ``SHARD_WORDS`` words of one language and is indexed by sorting the places of its
text by the words that follow.  Places where the same phrase starts are then an interval of rows.  As
every row knows the row of the place one word on, all intervals are extended by a word in one pass, and
each learns the intervals of its phrase without the last and without the first word.

Counts are summed over shards after every word, and only phrases that are frequent in all shards together
are extended.  No longer phrase is frequent without them, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgescope.llm import words as W
from bridgescope.llm.tables import in_batches, keep
from bridgescope.session import run_folder

SHARD_WORDS = 1 << 19
BLOCK_WORDS = 1 << 17  # held with their bytes before they are numbered
LONGEST = 4
SCALE = 2_000_000

ENDS = np.zeros(256, bool)  # bytes between which a phrase lies
ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
GAPS = ENDS.copy()
GAPS[[0x20, 0x09]] = True

SHARD = "shard long, lang string, n_words long, codes binary, words binary"
FOUND = "shard long, key long, count int"
SPELLED = "lang string, key long, phrase string, firsts array<long>, rests array<long>, inner array<long>"

_codec = pa.Codec("zstd")


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + _codec.compress(data, asbytes=True)


def _unpacked(data: pa.Scalar) -> bytes:
    data = data.as_py()
    return _codec.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def _codes(data: pa.Scalar) -> np.ndarray:
    return np.frombuffer(_unpacked(data), np.int32)


def _keys(lang: pa.Scalar, lines: bytes) -> np.ndarray:
    """A hash of each word, one a line, that is its own in each language."""
    seed = np.uint64(int.from_bytes(blake2b(lang.as_py().encode(), digest_size=8).digest()))
    return W.mix(W.runs(np.frombuffer(lines, np.uint8), np.array([0, len(lines)]), GAPS).hashes + seed)


def _chosen_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    offsets = np.append(0, np.cumsum(ends - starts))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], np.diff(offsets))
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32).tobytes()),
                                       pa.py_buffer(data[places].tobytes()))


class _Shard:
    """The words of one language met so far: numbered blocks, and the bytes of the last block."""

    def __init__(self, lang: str):
        self.lang = lang
        self.blocks, self.parts, self.size, self.open_words, self.n_words = [], [], 0, 0, 0

    def add(self, data: np.ndarray, offsets: np.ndarray) -> None:
        data = W.LOWER[data]
        found = W.runs(data, offsets, GAPS)
        if not len(found.starts):
            return
        piece = np.cumsum(ENDS[data])[found.starts]
        opens = np.append(True, (np.diff(piece) != 0) | (np.diff(found.text) != 0))
        self.parts.append((data, found.starts + self.size, found.ends + self.size, found.hashes, opens))
        self.size += len(data)
        self.open_words += len(found.starts)
        self.n_words += len(found.starts)
        if self.open_words >= BLOCK_WORDS:
            self.close_block()

    def close_block(self) -> None:
        """Number the distinct words of the block, and put a 0 before every piece."""
        if self.parts:
            data, starts, ends, hashes, opens = (np.concatenate(x) for x in zip(*self.parts))
            distinct, first, codes = np.unique(hashes, return_index=True, return_inverse=True)
            codes = np.insert(codes.astype(np.int32) + 1, np.flatnonzero(opens), 0).astype(np.int32)
            self.blocks.append((distinct, codes, _chosen_texts(data, starts[first], ends[first])))
            self.parts, self.size, self.open_words = [], 0, 0

    def row(self, number: int) -> pa.RecordBatch:
        """The shard, with its blocks under common numbers and a 0 at the end; begin a new one."""
        self.close_block()
        hashes, blocks, texts = zip(*self.blocks)
        distinct, first, common = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        common = np.split(common.astype(np.int32) + 1, np.cumsum([len(x) for x in hashes])[:-1])
        codes = [np.append(np.int32(0), numbers)[block] for numbers, block in zip(common, blocks)]
        texts = pa.concat_arrays(texts).take(pa.array(first)).to_pylist()
        row = [number, self.lang, self.n_words, _packed(np.append(np.concatenate(codes), np.int32(0)).tobytes()),
               _packed("\n".join(texts).encode())]
        self.blocks, self.n_words = [], 0
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["shard", "lang", "n_words", "codes", "words"])


def shard_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Shards of about ``SHARD_WORDS`` words, written to the shared folder.

    A text stays in one shard, so a shard with a longer text is larger.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, _Shard] = {}
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                shard = shards.setdefault(lang, _Shard(lang))
                for _, _, data, offsets in W.slices(batch.column(1).filter(pa.compute.equal(batch.column(0), lang))):
                    shard.add(data, offsets)
                    if shard.n_words >= SHARD_WORDS:
                        yield shard.row(number)
                        number += 1
        for shard in shards.values():
            if shard.n_words:
                yield shard.row(number)
                number += 1

    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return _written(in_batches(rows).mapInArrow(run, SHARD))


def _written(shards: DataFrame) -> DataFrame:
    """The table read back from the shared folder, column by column."""
    path = run_folder(shards.sparkSession, "collocations")
    shards.write.parquet(path)
    return shards.sparkSession.read.parquet(path)


class PhraseIndex:
    """The places of a shard sorted by the next ``depth`` words, and the intervals of phrases of each length.

    ``keys[n]``, ``counts[n]``, ``left[n]`` and ``right[n]`` describe the phrases of n words: a hash of the
    phrase, how often it occurs, and the phrases of n - 1 words without its last and its first word.  If
    ``allowed`` is given, only phrases in it are extended to ``depth`` words, and only these are described.
    """

    def __init__(self, codes: np.ndarray, keys: np.ndarray, depth: int, allowed: np.ndarray | None):
        self.codes, self.depth = codes, depth
        self.allowed = None if allowed is None else np.sort(allowed.view(np.uint64))
        self.keys, self.counts, self.left, self.right, self.places = ({} for _ in range(5))
        self.keys[1], self.counts[1] = keys, np.bincount(codes, minlength=len(keys) + 1)[1:]
        if depth > 1:
            self.sort(depth)
            self.interval = codes[self.order] - np.int32(1)  # of each row, or -1
        for length in range(2, depth + 1):
            self.extend(length)
            if self.allowed is not None:
                for table in (self.keys, self.counts, self.left, self.right, self.places):
                    table.pop(length - 1, None)

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.allowed, keys)
        return np.append(self.allowed, np.uint64(0))[at] == keys

    def sort(self, depth: int) -> None:
        """Sort the places by one word, then by twice as many until there are enough."""
        rank, size = self.codes.astype(np.int64), 1
        while size < depth:
            both = (rank << 32) | np.append(rank[size:], np.zeros(min(size, len(rank)), np.int64))
            self.order = np.argsort(both).astype(np.int32)
            both = both[self.order]
            rank[self.order] = np.append(0, np.cumsum(both[1:] != both[:-1]))
            size *= 2
        row = np.empty(len(rank), np.int32)
        row[self.order] = np.arange(len(rank), dtype=np.int32)
        self.next = row[np.minimum(self.order + 1, len(rank) - 1)]  # the row one word on

    def extend(self, length: int) -> None:
        """Extend all intervals by a word."""
        left, right = self.interval, self.interval[self.next]
        rows = np.flatnonzero((left >= 0) & (right >= 0))
        left, right = left[rows], right[rows]
        opens = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))[:len(rows)])
        counts = np.diff(np.append(opens, len(rows)))
        before = self.keys[length - 1]
        keys = W.mix(before[left[opens]] * np.uint64(W.BASE) + before[right[opens]])
        self.keys[length], self.counts[length] = keys, counts
        self.left[length], self.right[length] = left[opens], right[opens]
        self.places[length] = self.order[rows[opens]]
        numbers = np.arange(len(keys), dtype=np.int32)
        if self.allowed is not None and length == self.depth - 1:
            numbers[~self.frequent(keys)] = -1
        self.interval = np.full(len(self.order), -1, np.int32)
        self.interval[rows] = np.repeat(numbers, counts)

    def parts(self, length: int, chosen: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """(first word, number of words) -> numbers of that part of each chosen phrase."""
        found = {(0, length): chosen}
        for size in range(length, 1, -1):
            for first in range(length - size + 1):
                found[first, size - 1] = self.left[size][found[first, size]]
                found[first + 1, size - 1] = self.right[size][found[first, size]]
        return found


def _only_frequent(shards: DataFrame) -> DataFrame:
    """The shards with a 0 for each run of words that are not in the column ``allowed``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, lang, n_words, codes, lines, allowed = (column[row] for column in batch.columns)
                lines = _unpacked(lines)
                kept = np.isin(_keys(lang, lines), allowed.values.to_numpy().view(np.uint64))
                codes = np.append(0, np.where(kept, np.cumsum(kept), 0)).astype(np.int32)[_codes(codes)]
                codes = codes[(codes > 0) | (np.append(np.int32(0), codes[:-1]) > 0)]
                lines = b"\n".join(compress(lines.split(b"\n"), kept))
                values = [shard.as_py(), lang.as_py(), n_words.as_py(), _packed(codes.tobytes()), _packed(lines)]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in values], batch.schema.names[:5])

    return in_batches(shards.select("shard", "lang", "n_words", "codes", "words", "allowed")).mapInArrow(run, SHARD)


def _count(shards: DataFrame, length: int) -> DataFrame:
    """(shard, key, count) of the phrases of ``length`` words.

    From the third word on, only phrases in the column ``allowed`` are extended.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, lang, codes, lines, *allowed = (column[row] for column in batch.columns)
                index = PhraseIndex(_codes(codes), _keys(lang, _unpacked(lines)), length,
                                    allowed[0].values.to_numpy() if allowed else None)
                found = index.keys[length].view(np.int64)
                for a in range(0, len(found), 1 << 16):
                    part = found[a:a + (1 << 16)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), shard.as_py())), pa.array(part),
                         pa.array(index.counts[length][a:a + (1 << 16)].astype(np.int32))], ["shard", "key", "count"])

    columns = ["shard", "lang", "codes", "words"] + (["allowed"] if length > 2 else [])
    return in_batches(shards.select(*columns)).mapInArrow(run, FOUND)


def _frequent(found: DataFrame, least: int) -> DataFrame:
    """The phrases with at least so many occurrences in all shards together, a row per shard that has them.

    ``own`` marks one of the shards.  The rows of a phrase are as many as shards, not as its occurrences.
    """
    phrase = Window.partitionBy("key")
    return found.select("shard", "key", F.sum("count").over(phrase).alias("total"),
                        (F.min("shard").over(phrase) == F.col("shard")).alias("own")).filter(F.col("total") >= least)


def _spell(shards: DataFrame) -> DataFrame:
    """The text of the phrases in the column ``asked``, with the keys of their parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lang, codes, lines, asked = (column[row] for column in batch.columns)
                codes, lines = _codes(codes), _unpacked(lines)
                texts = pa.array(lines.decode().split("\n"))
                index = PhraseIndex(codes, _keys(lang, lines), LONGEST, None)
                asked = asked.values.to_numpy().view(np.uint64)
                for n in range(2, LONGEST + 1):
                    chosen = np.flatnonzero(np.isin(index.keys[n], asked))
                    parts = {span: index.keys[span[1]][part].view(np.int64)
                             for span, part in index.parts(n, chosen).items()}
                    places = index.places[n][chosen]
                    spelled = [texts.take(pa.array(codes[places + k] - 1)) for k in range(n)]
                    lists = [[parts[0, k] for k in range(1, n)], [parts[k, n - k] for k in range(1, n)],
                             [part for (_, size), part in parts.items() if 1 < size < n]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(chosen), pa.string()), pa.array(parts[0, n]),
                         pa.compute.binary_join_element_wise(*spelled, " "),
                         *(pa.array(list(np.column_stack(x)) if x else [[]] * len(chosen), pa.list_(pa.int64()))
                           for x in lists)],
                        ["lang", "key", "phrase", "firsts", "rests", "inner"])

    return in_batches(shards.select("lang", "codes", "words", "asked")).mapInArrow(run, SPELLED)


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                      contained_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language by how firmly their words hold together.

    Words are what lies between spaces and tabs, with A-Z in lower case; no phrase crosses one of
    ``. , ; : ! ?`` or a line end.  A phrase with ``a`` >= ``least`` occurrences is cut after each of its words,
    into parts with l and r occurrences; the cut with the least 2,000,000 * a / (l + r) gives its score, the
    first one of equals.  A phrase that mostly occurs within one longer frequent phrase (``contained_percent``
    or more) is left out.  Equal scores are ordered by ``a``, then by phrase.

    A null text is empty, and texts with a null language are those of ``und``.  Words are compared by
    64-bit hashes.  Other columns are ignored, and repeated rows count each time.
    """
    shards = shard_words(docs, text_col, lang_col)
    levels = [keep(_frequent(_count(shards, 1), least))]
    indexed = _written(_only_frequent(shards.join(_per_shard(levels[0], "allowed"), "shard")))
    levels.append(keep(_frequent(_count(indexed, 2), least)))
    for length in range(3, LONGEST + 1):
        parts = indexed.join(_per_shard(levels[-1], "allowed"), "shard")
        levels.append(keep(_frequent(_count(parts, length), least)))
    asked = _per_shard(_union(levels[1:]).filter("own"), "asked")
    spelled = keep(_spell(indexed.join(asked, "shard")).dropDuplicates(["key"]))

    totals = _union(levels).filter("own").select("key", "total").dropDuplicates(["key"])
    phrases = spelled.join(totals.withColumnRenamed("total", "a"), "key")
    cuts = phrases.select("key", "a", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts"))
    for name, part in (("l", "firsts"), ("r", "rests")):
        cuts = cuts.join(totals.select(F.col("key").alias(part), F.col("total").alias(name)),
                         F.col(f"parts.{part}") == F.col(part))
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (l + r)")
    best = cuts.groupBy("key").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    within = phrases.select("a", F.explode("inner").alias("key")).groupBy("key").agg(F.max("a").alias("_longer"))
    hidden = F.expr(f"cast(_longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {contained_percent}")
    kept = phrases.join(within, "key", "left").filter(~F.coalesce(hidden, F.lit(False))).join(best, "key")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    sizes = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    ranked = kept.withColumn("rank", rank).filter(F.col("rank") <= top).join(sizes, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n",
                         "best.score")


def _union(levels: list[DataFrame]) -> DataFrame:
    rows = levels[0]
    for level in levels[1:]:
        rows = rows.unionByName(level)
    return rows


def _per_shard(phrases: DataFrame, name: str) -> DataFrame:
    """The keys of the phrases of each shard as one list."""
    return phrases.groupBy("shard").agg(F.collect_list("key").alias(name))
