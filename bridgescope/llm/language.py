"""Language identification by nearest centroid over TF-IDF vectors of letter trigrams.

Each language has several centroids, found by clustering the vectors of its labelled texts.  A text
takes the language of the centroid nearest by cosine, and is rejected when it lies farther from it
than nearly all texts of that language do.  As a text with few trigrams is far from any centroid, its
cosine is first divided by what one of its size can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgescope.llm import words as W
from bridgescope.llm.tables import in_batches

UNDETERMINED = "und"
DIMENSIONS = 1 << 13
SLICE_ROWS = 512  # texts counted at once, 64 kB each

HALF_KNOWN = 100  # distinct trigrams at which a text reaches a cosine of about the root of 1/2
LOW = 0.01  # quantile of a centroid's own texts from which its limit is taken
MIN_TEXTS = 20  # of a centroid with a limit of its own; the others take that of their language

RESULT = "lang_pred string, score double, rejected boolean"


@lru_cache(1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)],
                    np.uint32)


def _counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(texts x DIMENSIONS trigram counts, number of letters of each text)."""
    n = len(offsets) - 1
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letters = _folded()[np.minimum(points, 0x10FFFF)]
    first = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    text = np.repeat(np.arange(n), np.diff(first))
    padded = np.concatenate([[0], letters, [0]]).astype(np.uint32)
    before, after = padded[:-2].copy(), padded[2:].copy()
    inner = first[first < len(letters)]
    before[inner] = 0
    after[inner[inner > 0] - 1] = 0
    own = letters > 0
    keys = (before * np.uint32(0x9E3779B1) ^ letters * np.uint32(0x85EBCA77)
            ^ after * np.uint32(0xC2B2AE3D))[own]
    keys = ((keys ^ (keys >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(19)
    counts = np.bincount(text[own] * DIMENSIONS + keys, minlength=n * DIMENSIONS)
    return counts.reshape(n, DIMENSIONS), np.bincount(text[own], minlength=n)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts, dtype=np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _reach(counts: np.ndarray) -> np.ndarray:
    """The cosine with its own language that a text with so many distinct trigrams can reach."""
    distinct = np.count_nonzero(counts, axis=1)
    return np.sqrt(np.maximum(distinct, 1) / (np.maximum(distinct, 1) + HALF_KNOWN))


def _least(counts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The cosine below which texts are rejected: their limit, less the standard error of a cosine."""
    return limits * _reach(counts) - 1 / np.sqrt(np.maximum(np.count_nonzero(counts, axis=1), 1))


def _limit(vectors: np.ndarray, reach: np.ndarray) -> float:
    """The least cosine, as a share of reach, with the centre of these vectors; 0 if there is but one.

    Each vector is compared with the centre of the others, as a new text would be.
    """
    if len(vectors) < 2:
        return 0.0
    others = vectors.sum(axis=0) - vectors
    similar = (vectors * others).sum(axis=1) / np.maximum(np.linalg.norm(others, axis=1), 1e-9)
    return float(np.quantile(similar / reach, LOW))


@dataclass
class LanguageModel:
    """Unit centroids with the language and limit of each, and the inverse document frequencies."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray

    def predict(self, texts: pa.Array) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """(language, cosine, rejected) for successive slices of texts."""
        for _, _, data, offsets in W.slices(texts, rows=SLICE_ROWS):
            counts, letters = _counts(data, offsets)
            similar = _vectors(counts, self.idf) @ self.centroids.T
            best = similar.argmax(axis=1)
            score = np.where(letters > 0, np.clip(similar.max(axis=1), 0, 1), 0).astype(float)
            names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)]
            yield names, score, (letters == 0) | (score < _least(counts, self.limits[best]))


def _cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from mutually distant vectors."""
    centroids = vectors.mean(axis=0, keepdims=True)
    centroids /= max(np.linalg.norm(centroids), 1e-9)
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids.astype(np.float32)


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 300, clusters: int = 3) -> LanguageModel:
    """Fit centroids on at most ``per_language`` texts of each language.

    The sample is the texts with the smallest hashes, so it does not depend on ids or order.  Rows
    with a null language or text are ignored.  The sample also sets how far from each centroid a text
    is rejected.  Without any labelled text every prediction is undetermined.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    rows = rows.withColumn("mark", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("mark"))
    marks = (rows.select("lang", "mark").distinct().withColumn("rank", rank)
             .filter(F.col("rank") <= per_language).select("lang", "mark"))
    marks = F.broadcast(marks)  # at most per_language rows of each language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, _, data, offsets in W.slices(batch.column(2), rows=SLICE_ROWS):
                counts, letters = _counts(data, offsets)
                cells = [x.astype(np.uint32).tobytes() for x in counts]
                own = [batch.column(k).slice(row, len(cells)) for k in (0, 1)]
                found = pa.RecordBatch.from_arrays([*own, pa.array(cells)], ["lang", "mark", "counts"])
                yield found.filter(pa.array(letters > 0))
                row += len(cells)

    sample = (in_batches(rows.join(marks, ["lang", "mark"]).select("lang", "mark", "text"))
              .mapInArrow(count, "lang string, mark long, counts binary")
              .dropDuplicates(["lang", "mark"]).toPandas().sort_values(["lang", "mark"]))
    if not len(sample):
        return LanguageModel([UNDETERMINED], np.zeros((1, DIMENSIONS), np.float32),
                             np.ones(DIMENSIONS, np.float32), np.ones(1))
    counts = np.stack([np.frombuffer(x, np.uint32) for x in sample["counts"]])
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors, reach, names, centroids, limits = _vectors(counts, idf), _reach(counts), [], [], []
    for lang in sample["lang"].unique():
        of_lang = (sample["lang"] == lang).to_numpy()
        texts, reached = vectors[of_lang], reach[of_lang]
        own = _cluster(texts, clusters)
        names += [lang] * len(own)
        centroids.append(own)
        nearest = (texts @ own.T).argmax(axis=1)
        for c in range(len(own)):
            members = nearest == c if (nearest == c).sum() >= MIN_TEXTS else slice(None)
            limits.append(_limit(texts[members], reached[members]))
    return LanguageModel(names, np.vstack(centroids), idf, np.array(limits))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: its id, nearest language, cosine and whether that is too far.

    A text that is null or has no letter is ``und`` with score 0 and rejected.  Other columns are
    ignored, and repeated ids give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for names, score, rejected in shared.value.predict(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(names)), pa.array(names, pa.string()),
                     pa.array(score), pa.array(rejected)],
                    [id_col, "lang_pred", "score", "rejected"])
                row += len(names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return in_batches(docs.select(id_col, text_col)).mapInArrow(run, f"`{id_col}` {id_type}, {RESULT}")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    shared, names = docs.sparkSession.sparkContext.broadcast(model), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected = [r for _, _, r in shared.value.predict(batch.column(names.index(text_col)))]
            if rejected:
                yield batch.filter(pa.array(~np.concatenate(rejected)))

    return in_batches(docs).mapInArrow(run, docs.schema)
