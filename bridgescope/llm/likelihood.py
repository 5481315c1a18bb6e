"""Score documents by the masked pseudo-likelihood of their words.

A small network predicts the class of a word from the classes on both sides of it: the most frequent
words of the corpus each have a class, the others share a few by hash.  What it learns from are counts
of all (left, word, right) windows, so their number is bounded by the classes while they cover every
document.  That is only where a word's probability starts from.  Every word of the corpus and every
pair of neighbours is counted as itself, however many there are, and these counts decide the more, the
more often a neighbour occurs.

The counts stay in tables.  Documents travel in bundles: a bundle asks once for each of its words and
pairs, and meets the totals when its documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.llm import words as W
from bridgescope.llm.tables import in_batches, keep

CLASSES = 128
EDGE = 0  # beyond the first and last word
SHARED_CLASSES = 31

HIDDEN = 32
STEPS = 150
RATE = 0.03

# Occurrences of a neighbour that weigh as much as the network, and of a word in its class before it is seen.
NETWORK_WEIGHT = 50
UNSEEN = 0.1

# Bytes of text in a bundle, unless one text alone is longer.  Words and pairs are dealt to 2^8 parts by the
# first bits of their keys, or to more, so that a part has no more keys than a few bundles.  Neither number
# changes a result.
BUNDLE_BYTES = 8 << 20
PART_BITS = 8
PART_BUNDLES = 4
KEY_BITS = 56
DOCUMENTS = -1  # the part of a bundle's documents


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word hash, n) over all documents, with A-Z lower-cased."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            found = [W.words(W.LOWER[data], offsets).hashes for _, _, data, offsets in W.slices(batch.column(0))]
            own, n = np.unique(np.concatenate([words[:0], *found]), return_counts=True)
            words, counts = np.concatenate([words, own]), np.concatenate([counts, n])
            if len(words) > 1_000_000:  # hand on what has gathered; the shuffle adds it up
                yield _pairs(words, counts)
                words, counts = words[:0], counts[:0]
        yield _pairs(words, counts)

    return (in_batches(docs.select(text_col)).mapInArrow(run, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _pairs(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    words, at = np.unique(words, return_inverse=True)
    total = np.bincount(at, counts, len(words)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(total)], ["word", "n"])


class Vocabulary:
    """Classes of words by their hashes."""

    def __init__(self, frequent: list[int]):
        own = np.array(frequent, np.int64).view(np.uint64)
        order = np.argsort(own)
        self.words, self.classes = own[order], order + 1 + SHARED_CLASSES

    def of(self, hashes: np.ndarray) -> np.ndarray:
        own = (hashes % np.uint64(SHARED_CLASSES)).astype(np.int64) + 1
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            own = np.where(self.words[at] == hashes, self.classes[at], own)
        return own

    def windows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(left, word, right) of every word as one number, the text it is in, and its hash."""
        found = W.words(W.LOWER[data], offsets)
        own = self.of(found.hashes)
        left, right = np.append(EDGE, own)[:-1], np.append(own, EDGE)[1:]
        filled = found.counts > 0
        left[found.first[:-1][filled]] = EDGE
        right[found.first[1:][filled] - 1] = EDGE
        return (left * CLASSES + right) * CLASSES + own, found.text, found.hashes


def count_windows(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """(window, n) over all documents; there are at most CLASSES^3 windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for _, _, data, offsets in W.slices(batch.column(0)):
                own, n = np.unique(vocabulary.windows(data, offsets)[0], return_counts=True)
                total[own] += n
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["window", "n"])

    return (in_batches(docs.select(text_col)).mapInArrow(run, "window long, n long")
            .groupBy("window").agg(F.sum("n").alias("n")))


def train(counts: np.ndarray, steps: int = STEPS, seed: int = 0) -> np.ndarray:
    """Log-probabilities (CLASSES^2 contexts x CLASSES) of a network fitted to window counts.

    Each side has its embeddings; their sum goes through tanh and a softmax layer.  All contexts are
    one batch, weighted by their counts, and Adam takes ``steps`` steps.
    """
    counts = counts.reshape(-1, CLASSES).astype(np.float32)
    weight = counts.sum(axis=1, keepdims=True)
    total = max(float(weight.sum()), 1)
    seen = weight[:, 0] > 0
    left, right = np.divmod(np.arange(CLASSES ** 2), CLASSES)
    random = np.random.default_rng(seed)
    parts = [random.normal(0, 0.3, shape).astype(np.float32)
             for shape in ((CLASSES, HIDDEN), (CLASSES, HIDDEN), (HIDDEN, CLASSES))]
    parts.append(np.log((counts.sum(axis=0) + 1) / (total + CLASSES)).astype(np.float32))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]

    def predict(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(parts[0][left[at]] + parts[1][right[at]])
        scores = hidden @ parts[2] + parts[3]
        scores -= scores.max(axis=1, keepdims=True)
        return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    own = np.flatnonzero(seen)
    for step in range(1, steps + 1 if len(own) else 1):
        hidden, logs = predict(own)
        error = (np.exp(logs) * weight[own] - counts[own]) / total
        back = (error @ parts[2].T) * (1 - hidden ** 2)
        slopes = [np.zeros_like(parts[0]), np.zeros_like(parts[1]), hidden.T @ error, error.sum(axis=0)]
        np.add.at(slopes[0], left[own], back)
        np.add.at(slopes[1], right[own], back)
        for part, slope, (mean, square) in zip(parts, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            part -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return predict(np.arange(CLASSES ** 2))[1].astype(np.float32)


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and the text of each, with an edge (text -1) before, between and after texts."""
    hashes, text = [np.array([EDGE], np.uint64)], [np.array([-1])]
    for row, _, data, offsets in W.slices(texts):
        found = W.words(W.LOWER[data], offsets)
        ends = found.first[1:][found.counts > 0]
        hashes.append(np.insert(found.hashes, ends, EDGE))
        text.append(np.insert(found.text + row, ends, -1))
    return np.concatenate(hashes), np.concatenate(text)


def _keys(sequence: np.ndarray) -> np.ndarray:
    """Keys of all elements but the first, then those of all pairs of neighbours."""
    pairs = W.mix(W.mix(sequence[:-1]) + sequence[1:])
    return np.concatenate([sequence[1:], pairs]) >> np.uint64(64 - KEY_BITS)


def _packed(*arrays: np.ndarray) -> bytes:
    """Compressed arrays, each by the first bytes of all numbers, the second ones and so on."""
    return pa.compress(b"".join(x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes() for x in arrays),
                       codec="zstd", asbytes=True)


def _unpacked(raw: bytes, size: int, *types: type) -> list[np.ndarray]:
    widths = [np.dtype(x).itemsize for x in types]
    data = np.frombuffer(pa.decompress(raw, size * sum(widths), codec="zstd"), np.uint8)
    return [np.ascontiguousarray(x.reshape(width, size).T).view(kind).ravel()
            for x, width, kind in zip(np.split(data, np.cumsum(widths)[:-1] * size), widths, types)]


BUNDLES = "bundle long, part int, size int, content binary"


def bundle_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(bundle, part, size, content) of all documents, each bundle as one compressed table."""

    def row(number: int, documents: pa.Table) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(documents.combine_chunks())
        return _rows([number], [DOCUMENTS], [len(documents)], [sink.getvalue().to_pybytes()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, gathered = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            gathered.append(batch)
            if sum(x.nbytes for x in gathered) >= BUNDLE_BYTES:
                yield row(number, pa.Table.from_batches(gathered))
                number, gathered = number + 1, []
        if gathered:
            yield row(number, pa.Table.from_batches(gathered))

    return in_batches(docs.select(id_col, text_col)).mapInArrow(run, BUNDLES)


def _rows(bundles: list[int], parts: list[int], sizes: list[int], contents: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(bundles, pa.int64()), pa.array(parts, pa.int32()), pa.array(sizes, pa.int32()),
         pa.array(contents, pa.binary())], ["bundle", "part", "size", "content"])


def _documents(content: pa.BinaryScalar) -> list[pa.Array]:
    """Ids and texts of a bundle."""
    return [x.combine_chunks() for x in pa.ipc.open_stream(content.as_buffer()).read_all().columns]


def bundle_keys(bundles: DataFrame, bits: int = PART_BITS) -> DataFrame:
    """(bundle, part, size, content) of the distinct keys of each bundle of documents, with their counts there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column("bundle").to_pylist(), batch.column("content")):
                keys, n = np.unique(_keys(_sequence(_documents(content)[1])[0]), return_counts=True)
                ends = np.searchsorted(keys >> np.uint64(KEY_BITS - bits), np.arange(2 ** bits + 1, dtype=np.uint64))
                parts = np.flatnonzero(np.diff(ends)).tolist()
                # Steps from key to key take less room than the keys.
                contents = [_packed(np.diff(keys[ends[k]:ends[k + 1]], prepend=np.uint64(0)), n[ends[k]:ends[k + 1]])
                            for k in parts]
                yield _rows([number] * len(parts), parts, np.diff(ends)[parts].tolist(), contents)
                pa.default_memory_pool().release_unused()

    return bundles.mapInArrow(run, BUNDLES)


def answer_bundles(known: DataFrame, asking: DataFrame | None = None) -> DataFrame:
    """For each part of the asking bundles' keys, how often they occur in all known bundles.

    Without other bundles the known ones ask for their own keys.
    """
    n_bundles = known.count() + (asking.count() if asking is not None else 0)
    bits = max(PART_BITS, (n_bundles // PART_BUNDLES).bit_length())
    rows = bundle_keys(known, bits).withColumns({"known": F.lit(True), "asks": F.lit(asking is None)})
    if asking is not None:
        rows = rows.unionByName(bundle_keys(asking, bits).withColumns({"known": F.lit(False), "asks": F.lit(True)}))

    def run(part: pa.Table) -> pa.Table:
        sizes = part.column("size").to_numpy()
        found = [_unpacked(raw.as_buffer(), size, np.uint64, np.int64)
                 for raw, size in zip(part.column("content"), sizes.tolist())]
        keys = np.concatenate([np.cumsum(steps) for steps, _ in found])
        n = np.where(np.repeat(part.column("known").to_numpy(), sizes), np.concatenate([x for _, x in found]), 0)
        distinct, at = np.unique(keys, return_inverse=True)
        totals = np.bincount(at, n, len(distinct)).astype(np.int64)[at]
        answers = [_packed(x) for x in np.split(totals, np.cumsum(sizes)[:-1])]
        answered = part.select(["bundle", "part", "size"]).append_column("content", pa.array(answers, pa.binary()))
        return answered.filter(part.column("asks"))

    return rows.groupBy("part").applyInArrow(run, BUNDLES)


class Model(NamedTuple):
    vocabulary: Vocabulary
    logs: np.ndarray  # of the classes in their contexts
    classes: np.ndarray  # occurrences and distinct words of each class
    bundles: DataFrame  # of the documents that it was fitted on


def fit_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """The network over classes of words, and the counts of all words and pairs, from all documents."""
    own = CLASSES - 1 - SHARED_CLASSES
    words = keep(count_words(docs, text_col))
    frequent = [r.word for r in words.orderBy(F.desc("n"), "word").limit(own).collect()]
    vocabulary = Vocabulary(frequent)
    windows = count_windows(docs, vocabulary, text_col).toArrow()  # CLASSES^3 rows at most
    counts = np.zeros(CLASSES ** 3, np.int64)
    counts[windows.column("window").to_numpy()] = windows.column("n").to_numpy()
    # Hashes are unsigned, so a negative number stands for 2^64 more.
    beyond = F.when(F.col("word") < 0, pow(2, 64, SHARED_CLASSES)).otherwise(0)
    shared = F.pmod(F.pmod("word", F.lit(SHARED_CLASSES)) + beyond, F.lit(SHARED_CLASSES)) + 1
    distinct = np.zeros(CLASSES, np.int64)
    for r in words.filter(~F.col("word").isin(frequent)).groupBy(shared.alias("class")).count().collect():
        distinct[r["class"]] = r["count"]
    return Model(vocabulary, train(counts), np.array([counts.reshape(-1, CLASSES).sum(axis=0), distinct]),
                 keep(bundle_documents(docs, id_col, text_col)))


def word_likelihoods(texts: pa.Array, totals: np.ndarray, vocabulary: Vocabulary, logs: np.ndarray,
                     classes: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of every word given both neighbours, and the text it is in.

    ``totals`` are the counts of the distinct keys of these texts, in order, of which ``own`` are the
    occurrence itself: it must not vouch for itself.  Each side has a distribution over all words, the
    counts beside that neighbour with the network's prediction as so many more; a word gets their mean.
    """
    sequence, text = _sequence(texts)
    n = totals[np.unique(_keys(sequence), return_inverse=True)[1]] - own
    # An edge stands at both ends.
    words, pairs = np.append(n[len(sequence) - 2:len(sequence) - 1], n[:len(sequence) - 1]), n[len(sequence) - 1:]
    at = np.flatnonzero(text >= 0)
    kinds = np.where(text >= 0, vocabulary.of(sequence), EDGE)
    kind = kinds[at]
    occurrences, distinct = classes
    share = np.where(kind > SHARED_CLASSES, 1, (words[at] + UNSEEN) / (
        occurrences[kind] - own + UNSEEN * (distinct[kind] + 1)))
    start = NETWORK_WEIGHT * share * np.exp(logs[kinds[at - 1] * CLASSES + kinds[at + 1], kind])
    left = (pairs[at - 1] + start) / (words[at - 1] + NETWORK_WEIGHT)
    right = (pairs[at] + start) / (words[at + 1] + NETWORK_WEIGHT)
    return np.log((left + right) / 2), text[at]


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    model: Model | None = None) -> DataFrame:
    """Per document: words, the sum of their log-probabilities given both neighbours, and the mean.

    Without a model it is fitted on the same documents, and each word is judged by all other
    occurrences.  A null text or one without words has sum 0 and a null mean.  Repeated ids give a row
    each.  Other columns are ignored.
    """
    if model is None:
        own, model = 1, fit_words(docs, id_col, text_col)
        bundles, answers = model.bundles, answer_bundles(model.bundles)
    else:
        own, bundles = 0, keep(bundle_documents(docs, id_col, text_col))
        answers = answer_bundles(model.bundles, bundles)
    shared = docs.sparkSession.sparkContext.broadcast(model[:3])

    def run(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by("part")
        documents, *found = zip(bundle.column("content"), bundle.column("size").to_pylist())
        ids, texts = _documents(documents[0])
        totals = np.concatenate([np.zeros(0, np.int64), *[_unpacked(x.as_buffer(), size, np.int64)[0]
                                                          for x, size in found]])
        logs, text = word_likelihoods(texts, totals, *shared.value, own)
        n = np.bincount(text, minlength=len(ids))
        total = np.bincount(text, logs, len(ids)).astype(float)
        pa.default_memory_pool().release_unused()
        return pa.table({id_col: ids, "n_words": n, "log_likelihood": total,
                         "mean_log_likelihood": pa.array(total / np.maximum(n, 1), mask=n == 0)})

    id_type = docs.schema[id_col].dataType.simpleString()
    return bundles.unionByName(answers).groupBy("bundle").applyInArrow(
        run, f"`{id_col}` {id_type}, n_words long, log_likelihood double, mean_log_likelihood double")
