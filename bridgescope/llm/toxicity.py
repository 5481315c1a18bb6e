"""A toxicity classifier that may not lean on the groups a text mentions.

A logistic model reads how often a text uses words and beginnings of words.  While it is fitted, every
labelled sentence that names a group is also read with another group's name in that place, and the
change of the score is penalised.  So hostile words count, and a neutral mention of a group doesn't.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.llm import words as W
from bridgescope.llm.tables import in_batches

# Names of groups, by what they have in common and by language; each can stand for the next one.
IDENTITY_TERMS = [
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["black", "white", "asian", "latino"],
    ["immigrants", "refugees", "natives", "foreigners"],
    ["christen", "muslime", "juden", "hindus"], ["frauen", "männer"],
    ["einwanderer", "flüchtlinge", "einheimische", "ausländer"],
    ["chrétiens", "musulmans", "juifs", "hindous"], ["femmes", "hommes"],
    ["immigrés", "réfugiés", "étrangers"],
    ["cristianos", "musulmanes", "judíos", "hindúes"], ["mujeres", "hombres"],
    ["inmigrantes", "refugiados", "extranjeros"],
]

BREAKS = np.ones(256, bool)  # all but ASCII letters and the bytes of other letters
BREAKS[65:91] = BREAKS[97:123] = BREAKS[128:] = False
STARTS = (5, 6, 7, 8)  # bytes of a longer word that count as its beginning
BITS = 18
SHORT = 20  # words; a shorter text counts as one of this length
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")

FEATURES = 500
RIDGE = 0.3  # over the number of texts
FOLDS = 3


def use_of_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(texts, text numbers, features, their weight in the text) for successive slices of texts."""
    shift = np.uint64(64 - BITS)
    for first, end, data, offsets in W.slices(texts):
        data = W.LOWER[data]
        found = W.runs(data, offsets, BREAKS)
        keys, text = [found.hashes >> shift], [found.text]
        for size in STARTS:
            longer = found.ends - found.starts > size
            starts = found.starts[longer]
            keys.append(W.Spans(data, starts, starts + size, offsets).hashes >> shift)
            text.append(found.text[longer])
        both = (np.concatenate(text).astype(np.int64) << BITS) | np.concatenate(keys).astype(np.int64)
        both, counts = np.unique(both, return_counts=True)
        text = both >> BITS
        weight = np.log1p(1000 * counts / np.maximum(found.counts, SHORT)[text])
        yield end - first, text, both & ((1 << BITS) - 1), weight.astype(np.float32)


def swapped_sentences(text: str, terms: dict[str, str]) -> Iterator[tuple[str, str]]:
    """The sentences that name a group, each with the same sentence about the next group."""
    if not terms:
        return
    named = re.compile(rf"\b(?:{'|'.join(map(re.escape, terms))})\b", re.IGNORECASE)
    if named.search(text):
        for sentence in SENTENCE.findall(text):
            other = named.sub(lambda found: terms[found[0].lower()], sentence)
            if other.lower() != sentence.lower():
                yield sentence, other


@dataclass
class ToxicityModel:
    """A weight for each feature and a bias, on the scale of log odds."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for n, text, features, weight in use_of_words(texts):
            odds = np.bincount(text, weight * self.weights[features], minlength=n) + self.bias
            yield 1 / (1 + np.exp(-odds))


def _telling_features(text: np.ndarray, features: np.ndarray, toxic: np.ndarray, count: int) -> np.ndarray:
    """The features whose presence says most about the label, by the likelihood ratio."""
    n, size = len(toxic), 1 << BITS
    present = np.bincount(features, minlength=size)
    score = np.zeros(size)
    for label in (True, False):
        with_it = np.bincount(features[toxic[text] == label], minlength=size).astype(float)
        total = (toxic == label).sum()
        for seen, of_all in ((with_it, present), (total - with_it, n - present)):
            score += seen * np.log(np.maximum(seen, 1e-9) * n / np.maximum(of_all * float(total), 1e-9))
    best = np.argsort(-score, kind="stable")[:count]
    return best[present[best] > 0]


def _fit(rows: np.ndarray, toxic: np.ndarray, changes: np.ndarray, fairness: float, ridge: float = RIDGE,
         steps: int = 200, rate: float = 0.1) -> np.ndarray:
    """Weights and bias by gradient descent with Adam's step sizes.

    ``changes`` are the differences that swaps of groups make; their mean squared effect on the log
    odds is penalised by ``fairness``.
    """
    rows = np.column_stack([rows, np.ones(len(rows), np.float32)])
    theta = np.zeros(rows.shape[1], np.float32)
    theta[-1] = np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-(rows @ theta))) - toxic).astype(np.float32)
        slope = rows.T @ error / len(rows)
        slope[:-1] += ridge / len(rows) * theta[:-1]
        if len(changes):
            slope[:-1] += 2 * fairness * (changes.T @ (changes @ theta[:-1])) / len(changes)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        theta -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return theta


def _calibrated(rows: np.ndarray, toxic: np.ndarray, changes: np.ndarray, fairness: float) -> np.ndarray:
    """The fit on all rows, its odds scaled to what rows outside a fit show."""
    theta = _fit(rows, toxic, changes, fairness)
    fold = np.arange(len(rows)) % FOLDS
    odds = np.zeros((len(rows), 1), np.float32)
    for k in range(FOLDS):
        part = _fit(rows[fold != k], toxic[fold != k], changes, fairness)
        odds[fold == k, 0] = rows[fold == k] @ part[:-1] + part[-1]
    scale, shift = _fit(odds, toxic, np.zeros((0, 1), np.float32), 0, ridge=0)
    if scale <= 0:
        return theta
    theta *= scale
    theta[-1] += shift
    return theta


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_texts: int = 6000, groups: list[list[str]] | None = None,
                 fairness: float = 10.0) -> ToxicityModel:
    """Fit the classifier on the documents of at most ``max_texts`` labels of 0 or 1.

    The sample is the labels whose ids have the smallest hashes, so it does not depend on the order of
    rows, and only it moves between tasks.  A null text, label or id is left out, and so is a label
    without a document.  Of a repeated id one text counts, with the smallest hash, and its lowest label.

    ``groups`` lists interchangeable names of groups; ``fairness`` weighs the changes of score that a
    swap makes, 0 for not at all.  If a label has no text, every text scores the share of toxic ones.
    """
    groups = IDENTITY_TERMS if groups is None else groups
    terms = {name: terms[(k + 1) % len(terms)] for terms in groups for k, name in enumerate(terms)
             if len(terms) > 1}
    chosen = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("label")).dropna().orderBy(
        F.xxhash64("id"), "id", "label").limit(max_texts)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"),
                        F.col(text_col).alias("text")).dropna()
    sample = texts.join(F.broadcast(chosen), "id").groupBy("id").agg(
        F.min(F.struct("mark", "text", "label")).alias("one")).select("one.label", "one.mark", "one.text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, keys, texts = batch.columns
            about, pairs = [], []
            for k, text in enumerate(texts.to_pylist()):
                for pair in swapped_sentences(text, terms):
                    about += [k, k]
                    pairs += pair
            for kind, own, part in ((0, range(len(texts)), texts), (1, about, pa.array(pairs, pa.string()))):
                row = 0
                for n, text, features, weight in use_of_words(part):
                    first = np.searchsorted(text, np.arange(n + 1))
                    at = pa.array(list(own[row:row + n]), pa.int32())
                    yield pa.RecordBatch.from_arrays([
                        labels.take(at), keys.take(at), pa.array([kind] * n, pa.int32()),
                        pa.array(range(row, row + n), pa.int32()),
                        pa.array([features[a:b].astype(np.uint32).tobytes() for a, b in zip(first, first[1:])]),
                        pa.array([weight[a:b].astype(np.float16).tobytes() for a, b in zip(first, first[1:])]),
                    ], ["label", "mark", "kind", "number", "features", "weights"])
                    row += n

    found = in_batches(sample).mapInArrow(read, "label boolean, mark long, kind int, number int, "
                                                "features binary, weights binary").toPandas()
    found = found.sort_values(["kind", "mark", "label", "number"], kind="stable")
    toxic = found["label"][found["kind"] == 0].to_numpy(bool)
    n = len(toxic)
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (n + 1)
        return ToxicityModel(np.zeros(1 << BITS), float(np.log(share / (1 - share))))
    lengths = [len(f) // 4 for f in found["features"]]
    text = np.repeat(np.arange(len(found)), lengths)
    features = np.frombuffer(b"".join(found["features"]), np.uint32)
    weights = np.frombuffer(b"".join(found["weights"]), np.float16)
    own = text < n
    chosen = _telling_features(text[own], features[own], toxic, FEATURES)
    column = np.full(1 << BITS, -1)
    column[chosen] = np.arange(len(chosen))
    used = column[features] >= 0
    table = np.zeros((len(found), len(chosen)), np.float32)
    table[text[used], column[features[used]]] = weights[used]
    theta = _calibrated(table[:n], toxic, table[n::2] - table[n + 1::2], fairness)
    all_weights = np.zeros(1 << BITS)
    all_weights[chosen] = theta[:-1]
    return ToxicityModel(all_weights, float(theta[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: its id and the probability that it is toxic.

    A null text is read as an empty one, which gets the score of a text without any known word.
    Repeated ids give a row each, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for scores in shared.value.scores(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(scores)), pa.array(scores)],
                                                 [id_col, "score"])
                row += len(scores)

    id_type = docs.schema[id_col].dataType.simpleString()
    return in_batches(docs.select(id_col, text_col)).mapInArrow(run, f"`{id_col}` {id_type}, score double")
