"""Languages, quality, fingerprints and likelihood against plain Python or held-out texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from bridgescope.llm import fingerprints, language, likelihood, quality


def test_languages_of_held_out_documents(documents):
    model = language.fit_languages(documents.filter("doc_id % 4 <> 2"))
    found = language.identify_languages(documents.filter("doc_id % 4 = 2"), model)
    pairs = found.join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in pairs) > 0.97 * len(pairs)
    assert not any(r.rejected for r in pairs)


@pytest.mark.parametrize("unknown", ["es", "fr"])
def test_a_language_that_was_not_learned_is_rejected(documents, unknown):
    model = language.fit_languages(documents.filter(f"lang <> '{unknown}' and doc_id % 4 <> 2"))
    foreign = language.identify_languages(documents.filter(f"lang = '{unknown}'"), model).collect()
    assert sum(r.rejected for r in foreign) > 0.95 * len(foreign)
    known = language.identify_languages(documents.filter(f"lang <> '{unknown}' and doc_id % 4 = 2"), model).collect()
    assert sum(r.rejected for r in known) < 0.02 * len(known)


def test_odd_languages(documents, odd_documents):
    model = language.fit_languages(documents)
    found = {r.doc_id: r for r in language.identify_languages(odd_documents, model).collect()}
    assert all(found[k].lang_pred == "und" and found[k].score == 0 and found[k].rejected for k in (1, 2, 3))
    assert language.keep_identified(odd_documents, model).columns == odd_documents.columns
    nothing = language.fit_languages(documents.select("doc_id", "text", "lang").limit(0))
    assert language.identify_languages(odd_documents, nothing).count() == odd_documents.count()


def test_quality_counts(documents, odd_documents):
    rows = documents.select("doc_id", "text").union(odd_documents.select("doc_id", "text"))
    found = quality.clean_lines(rows)
    got = sorted(tuple(r)[:7] for r in found.select(rows.columns[0], *found.columns[1:7]).na.fill(-1).collect())
    expected = []
    for r in rows.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        covered = {k + i for k, run in enumerate(runs) if often[run] > 1 for i in range(3)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected.append((-1 if r.doc_id is None else r.doc_id, len(words), sum(map(len, words)),
                         len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)),
                         len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words)))
    assert got == sorted(expected)


def test_condemned_lines_go(spark):
    # Made-up lines: prose, a navigation bar and a notice.
    prose = "The river runs past the old mill while seven small boats wait for rain. " \
            + " ".join(f"word{k}" for k in range(50)) + "."
    docs = spark.createDataFrame([(1, f"Home | News | About\n{prose}\nAll rights reserved.")], "doc_id long, text string")
    assert [r.text for r in quality.keep_clean(docs).collect()] == [prose]


def test_menus_go_and_headings_stay(spark):
    # Made-up pages: a menu of one entry a line, a trail and foreign notices around prose, prose with
    # headings, and lines of a script without spaces.
    prose = " ".join(f"word{k}" for k in range(60)) + "."
    menu = "\n\n".join(f"Entry {k} of shop{k}" for k in range(68))
    headed = f"A first heading\n\nBy someone\n{prose}\nSecond heading\n{prose.replace('word', 'other')}"
    framed = f"Home > Shop > Running shoes\n{prose}\nAlle Rechte vorbehalten\nTous droits réservés"
    wide = "\n".join("\u6771\u4eac\u306f\u96e8\u3067\u3059\u3002" + str(k) + "\u3002" for k in range(60))
    texts = [menu, headed, framed, wide, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in quality.keep_clean(docs).collect()} == {1: headed, 2: prose, 3: wide}
    assert quality.clean_lines(docs.limit(0)).count() == 0


def _expected_versions(rows):
    texts = {r.doc_id: r.text or "" for r in rows}
    ids = sorted(texts, reverse=True)
    passages = lambda text: {x for x in text.split("\n") if x}
    like = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    for own, following in zip(ids, [*ids[1:], ids[0]]):
        text, other = texts[own], texts[following]
        third = len(text) // 3
        edited = text[:len(text) - third] + other[:third]
        yield own, (len(text), hashlib.sha256(edited.encode()).hexdigest(),
                    pytest.approx(like(passages(text), passages(edited))),
                    pytest.approx(like(passages(text), passages(other))))


def test_fingerprints_recover_differences(documents, odd_documents):
    for docs in (documents, odd_documents.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])):
        found = {r.doc_id: r for r in fingerprints.compare_versions(docs).collect()}
        for own, expected in _expected_versions(docs.collect()):
            r = found[own]
            assert (r.n_chars, r.edited_sha256, r.near_edited, r.near_next) == expected
    assert found[4].fingerprint == found[5].fingerprint != found[6].fingerprint
    assert fingerprints.compare_versions(docs.limit(0)).count() == 0


def test_likelihood_prefers_real_order(spark, documents, odd_documents):
    model = likelihood.fit_words(documents.filter("doc_id % 5 <> 0"))
    held = documents.filter("doc_id % 5 = 0 and n_chars > 1000")
    shuffle = random.Random(0)
    mixed = []
    for r in held.collect():
        words = r.text.split()
        shuffle.shuffle(words)
        mixed.append((r.doc_id, " ".join(words)))
    score = lambda docs: {r.doc_id: r.log_likelihood for r in likelihood.score_documents(docs, model=model).collect()}
    real, other = score(held), score(spark.createDataFrame(mixed, "doc_id long, text string"))
    assert sum(real[k] > other[k] for k in real) > 0.75 * len(real)
    odd = {r.doc_id: r for r in likelihood.score_documents(odd_documents).collect()}
    assert odd[1].log_likelihood == 0 and odd[1].mean_log_likelihood is None


def test_rare_words_are_less_likely_than_common_ones(spark):
    # Made-up words: the most frequent ones, others that are common too, and garbled ones never seen.
    often, common, garbled = ([f"{x}{k}" for k in range(n)] for x, n in (("a", 96), ("b", 120), ("#q", 60)))
    texts = [" ".join(often * 2 + common)] * 30 + common + garbled
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = likelihood.fit_words(docs.filter("doc_id < 30"))
    found = {r.doc_id: r.log_likelihood for r in likelihood.score_documents(docs, model=model).collect()}
    kind = lambda word: model[0].windows(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))[0][0]
    pairs = [(found[30 + i], found[150 + k]) for i, a in enumerate(common) for k, b in enumerate(garbled)
             if kind(a) == kind(b)]
    assert pairs and all(seen > unseen + 1 for seen, unseen in pairs)


def test_rare_words_are_judged_by_their_own_neighbours(spark):
    # Made-up words: 96 frequent ones, and 300 pairs of rarer ones that always stand side by side.
    often = " ".join(f"a{k}" for k in range(96))
    pairs = [(f"left{k}", f"right{k}") for k in range(300)]
    texts = [often] * 20 + [" ".join(pair) for pair in pairs] * 6
    learned = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = likelihood.fit_words(learned)
    swapped = [(a, b) for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1])]
    docs = spark.createDataFrame([(k, " ".join(pair)) for k, pair in enumerate(pairs + swapped)],
                                 "doc_id long, text string")
    found = {r.doc_id: r.log_likelihood for r in likelihood.score_documents(docs, model=model).collect()}
    assert all(found[k] > found[300 + k] + 0.1 for k in range(300))


def _expected_likelihoods(texts, learned, model, own):
    """Sums of log-probabilities, a word at a time from counts of all words and pairs."""
    def cut(text):
        return [word.lower() for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")]

    def kind(word):
        data = np.frombuffer(word.encode(), np.uint8)
        return int(model.vocabulary.windows(data, np.array([0, len(data)]))[0][0]) if word else 0

    words, pairs = Counter(), Counter()
    for found in filter(None, map(cut, learned)):
        words.update([*found, ""])
        pairs.update(zip(["", *found], [*found, ""]))
    members, sizes = Counter(kind(word) for word in words if word), Counter()
    for word in words:
        sizes[kind(word)] += words[word] if word else 0
    for text in texts:
        total, found = 0.0, cut(text)
        for left, word, right in zip(["", *found], found, [*found[1:], ""]):
            own_kind = kind(word)
            share = 1 if own_kind > likelihood.SHARED_CLASSES else (
                (words[word] - own + likelihood.UNSEEN)
                / (sizes[own_kind] - own + likelihood.UNSEEN * (members[own_kind] + 1)))
            weight = likelihood.NETWORK_WEIGHT
            start = weight * share * np.exp(model.logs[kind(left) * likelihood.CLASSES + kind(right), own_kind])
            total += np.log(((pairs[left, word] - own + start) / (words[left] - own + weight)
                             + (pairs[word, right] - own + start) / (words[right] - own + weight)) / 2)
        yield len(found), pytest.approx(total, rel=1e-5)


def test_likelihoods_equal_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "PART_BITS", 11)  # as in a large corpus
    # Made-up texts over 400 words, some of them null, empty, equal or of one word.
    chance = random.Random(1)
    texts = [" ".join(f"w{int(chance.paretovariate(0.5)) % 400}" for _ in range(chance.randrange(1, 60)))
             for _ in range(150)] + [None, "", " \n", "w1 w1 w1", "w1 w1 w1", "alone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    model = likelihood.fit_words(docs)
    assert len(set(" ".join(filter(None, texts)).split())) > likelihood.CLASSES
    others = ["w1 w2 never seen", "w3", None, texts[0]]
    asked = spark.createDataFrame(list(enumerate(others)), "doc_id long, text string")
    for found, rows, own in ((likelihood.score_documents(docs), texts, 1),
                             (likelihood.score_documents(asked, model=model), others, 0)):
        got = {r.doc_id: (r.n_words, r.log_likelihood) for r in found.collect()}
        assert [got[k] for k in range(len(rows))] == list(_expected_likelihoods(rows, texts, model, own))
    assert likelihood.score_documents(docs.limit(0)).count() == 0
