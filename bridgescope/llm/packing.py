"""Pack documents into training sequences by lexical retrieval.

Documents are dealt over shards by their content: each goes with the most similar of some documents
drawn as leaders, and leaders like each other share a shard.  Each shard has an inverted index of its
own and BM25 weights from the whole corpus.  A seed document asks the index for the unused documents most like it, and these fill
its window; the last one is cut where the window ends, and its rest is the next seed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.llm import tokens as T
from bridgescope.llm.components import run_starts, whole_runs
from bridgescope.llm.tables import in_batches, keep

WINDOW = 2048
END_OF_TEXT = 1
END = np.array([END_OF_TEXT], "<u2").tobytes()
SHARD_DOCUMENTS = 1024
VOCABULARY = 1 << 16  # ids are kept in two bytes

SKETCH = 256  # numbers that stand for a document while it is dealt to a shard
UNIT = 127  # length of a sketch; products of whole numbers this small are exact in any order
LEVELS = 64  # of likeness to a leader

K1, B = 1.2, 0.75
COMMON = 8  # ids that one in so many documents of a shard holds have their weights in a matrix


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document all its ids, two bytes each, with ``END_OF_TEXT`` after them."""
    ranks = T.share_ranks(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = T.encoder(ranks).whole
        for batch in batches:
            ids = [encode(text.as_py() or "").astype("<u2").tobytes() + END for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return in_batches(docs.select(id_col, text_col)).mapInArrow(run, f"id {id_type}, ids binary")


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each id; at VOCABULARY and after it their number and length."""
    found = np.zeros(VOCABULARY + 2, np.int64)
    for batch in batches:
        documents = [np.frombuffer(x, "<u2") for x in batch.column(0).to_pylist()]
        found += np.bincount(_terms(documents)[1], minlength=len(found))
        found[VOCABULARY:] += (len(documents), sum(map(len, documents)))
    terms = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "n"])


def _terms(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, id, how often) for every distinct id of each document, in this order."""
    kind = np.uint32 if len(documents) <= VOCABULARY else np.uint64  # short keys sort faster
    keys = np.repeat(np.arange(len(documents), dtype=kind) * kind(VOCABULARY), [len(x) for x in documents])
    keys += np.concatenate([*documents, np.zeros(0, np.uint16)]).astype(kind)
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    often = np.diff(np.append(first, len(keys)))
    return *np.divmod(keys[first].astype(np.int64), VOCABULARY), often


class Index:
    """BM25 postings of one shard's documents."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(x) for x in documents])
        doc, term, often = _terms(documents)
        weight = idf[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * lengths[doc] / mean_length))
        doc, term, weight = doc[weight > 0], term[weight > 0], weight[weight > 0]
        self.terms = np.split(term, np.searchsorted(doc, np.arange(1, len(documents))))
        self.n = len(documents)
        common = COMMON * np.bincount(term, minlength=VOCABULARY) >= self.n
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.matrix = np.zeros((common.sum(), self.n), np.float32)
        dense = common[term]
        self.matrix[self.row[term[dense]], doc[dense]] = weight[dense]
        doc, term, weight = doc[~dense], term[~dense], weight[~dense]
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(VOCABULARY + 1))

    def scores(self, doc: int) -> np.ndarray:
        """The score of every document for the terms of one."""
        terms = self.terms[doc]
        rows = self.row[terms]
        asked = np.zeros(len(self.matrix), np.float32)
        asked[rows[rows >= 0]] = 1
        first, end = self.first[terms], self.first[terms + 1]
        sizes = end - first
        at = np.arange(sizes.sum()) + np.repeat(first - np.append(0, np.cumsum(sizes)[:-1]), sizes)
        return asked @ self.matrix + np.bincount(self.doc[at], self.weight[at], self.n)


def _sketches(documents: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Vectors of whole numbers whose products follow the likeness of the documents."""
    doc, term, often = _terms(documents)
    random = np.random.default_rng(0)
    place, sign = random.integers(0, SKETCH, VOCABULARY), random.choice([-1, 1], VOCABULARY)
    weight = sign[term] * idf[term] * often / (often + K1)
    found = np.bincount(doc * SKETCH + place[term], weight, len(documents) * SKETCH).reshape(-1, SKETCH)
    return np.rint(UNIT * found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _line_up(vectors: np.ndarray) -> np.ndarray:
    """The vectors in an order that keeps similar ones close, by halving them again and again."""
    if len(vectors) < 3:
        return vectors
    far = vectors[(vectors @ vectors[0]).argmin()]
    vectors = vectors[np.argsort(vectors @ (far - vectors[0]), kind="stable")]
    half = len(vectors) // 2
    return np.concatenate([_line_up(vectors[:half]), _line_up(vectors[half:])])


def deal_documents(encoded: DataFrame, idf: np.ndarray, total: int) -> DataFrame:
    """Add the ``shard`` of each document: about SHARD_DOCUMENTS that are like each other.

    Documents are lined up by leader and by likeness to it, and the line is cut into shards.  Only a
    place in the line with more documents than a shard holds, such as copies, is divided by hash.
    """
    if total <= SHARD_DOCUMENTS:
        return encoded.withColumn("shard", F.lit(0).cast("long"))
    context = encoded.sparkSession.sparkContext
    weights = context.broadcast(idf)
    read = lambda column: [np.frombuffer(x, "<u2") for x in column.to_pylist()]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _sketches(read(batch.column(0)), weights.value)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary())], ["sketch"])

    drawn = F.pmod(F.xxhash64("ids"), F.lit(total)) < 16 + 2 * total // SHARD_DOCUMENTS
    leaders = encoded.filter(drawn).select("ids").mapInArrow(sketch, "sketch binary").distinct().collect()
    leaders = sorted(bytes(r.sketch) for r in leaders) or [bytes(4 * SKETCH)]
    leaders = context.broadcast(_line_up(np.stack([np.frombuffer(x, np.float32) for x in leaders])))

    def places(column: pa.Array) -> np.ndarray:
        likeness = _sketches(read(column), weights.value) @ leaders.value.T
        level = np.clip(likeness.max(axis=1) * LEVELS // UNIT ** 2, 0, LEVELS - 1).astype(np.int64)
        return likeness.argmax(axis=1) * LEVELS + LEVELS - 1 - level

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, n = np.unique(places(batch.column(0)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n)], ["place", "n"])

    sizes = encoded.select("ids").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    sizes = sizes.toPandas().sort_values("place")
    place, n = sizes["place"].to_numpy(), sizes["n"].to_numpy()
    line = context.broadcast((place, n, np.cumsum(n) - n))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, n, first = line.value
        for batch in batches:
            at = np.searchsorted(place, places(batch.column(1)))
            within = np.where(n[at] > SHARD_DOCUMENTS, batch.column(2).to_numpy() % n[at], 0)
            shard = (first[at] + within) // SHARD_DOCUMENTS
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shard)], ["id", "ids", "shard"])

    id_type = encoded.schema["id"].dataType.simpleString()
    marked = encoded.select("id", "ids", F.xxhash64("id", "ids").alias("mark"))
    return marked.mapInArrow(deal, f"id {id_type}, ids binary, shard long")


def fill_windows(tails: list[np.ndarray], index: Index, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(window, offset, document, start in its tail, length) until every tail is used."""
    taken = np.zeros(len(tails), np.int64)
    lengths = np.array([len(x) for x in tails])
    unused = lengths > 0
    number, cut = 0, -1
    while unused.any():
        seed = cut if cut >= 0 else int(unused.argmax())
        cut, offset = -1, 0
        ranked = np.where(unused, index.scores(seed), -1)
        ranked[seed] = np.inf
        for doc in np.argsort(-ranked, kind="stable"):
            if ranked[doc] < 0 or offset == window:
                break
            length = int(min(lengths[doc] - taken[doc], window - offset))
            yield number, offset, int(doc), int(taken[doc]), length
            taken[doc] += length
            offset += length
            if taken[doc] == lengths[doc]:
                unused[doc] = False
            else:
                cut = int(doc)
        number += 1


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    Every document ends with ``END_OF_TEXT``; a null text is that id alone.  All sequences are full
    but the last of each shard.  Repeated ids are packed as separate documents, null ids too.  Other
    columns are ignored.
    """
    encoded = keep(encode_documents(docs, ranks_path, id_col, text_col))
    counts = encoded.select("ids").mapInArrow(_frequencies, "term long, n long")
    counts = {r.term: r.n for r in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total = max(counts.pop(VOCABULARY, 0), 1)
    mean_length = max(counts.pop(VOCABULARY + 1, 0) / total, 1)
    often = np.zeros(VOCABULARY)
    often[list(counts)] = list(counts.values())
    # An id in half of the documents or more says nothing about likeness.
    idf = np.maximum(np.log((total - often + 0.5) / (often + 0.5)), 0)
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["shard"]):
            starts = run_starts(table, ["shard"])
            for first, end in zip(starts[:-1], starts[1:]):
                own = table.slice(first, end - first)
                documents = [np.frombuffer(x, "<u2") for x in own.column("ids").to_pylist()]
                sizes = np.array([len(x) for x in documents])
                cuts = sizes // window * window
                tails = [x[cut:] for x, cut in zip(documents, cuts)]
                rows = [(doc, k, window, _crc(documents[doc][k:k + window]), 0)
                        for doc, cut in enumerate(cuts) for k in range(0, cut, window)]
                n_full, sequences = len(rows), list(range(len(rows)))
                index = Index(documents, shared.value, mean_length)
                for number, offset, doc, start, length in fill_windows(tails, index, window):
                    crc = _crc(tails[doc][start:start + length])
                    rows.append((doc, cuts[doc] + start, length, crc, offset))
                    sequences.append(n_full + number)
                doc, start, length, crc, offset = np.array(rows, np.int64).T
                sequence = np.array(sequences, np.int64) + (own.column("shard")[0].as_py() << 32)
                ids = own.column("id").combine_chunks().take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, (start, length, crc, sizes[doc], sequence, offset))],
                    [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    dealt = deal_documents(encoded, idf, total).repartition("shard").sortWithinPartitions("shard", "id")
    id_type = docs.schema[id_col].dataType.simpleString()
    return dealt.mapInArrow(run, f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, "
                                 "doc_tokens long, sequence_id long, offset long")
