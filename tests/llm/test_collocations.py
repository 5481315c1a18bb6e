"""Collocations against plain counting."""

import re
from collections import Counter

from bridgescope.llm import collocations


def plain(rows, least, top=2000):
    """The definition, with dictionaries: (lang, rank, phrase, a, l, r, n, score)."""
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            for n in range(1, 5):
                found.update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * found[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in hidden:
                score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                     for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def test_equals_plain_counting(documents):
    rows = [(r.text, r.lang) for r in documents.select("text", "lang").collect()]
    found = collocations.mine_collocations(documents.repartition(5))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 30)


def test_odd_rows(spark):
    # Made-up texts: ends of pieces, control characters, long runs of a word, ties and no language.
    texts = ["New York, new\tYORK; new york", "a a a a a a", "x y\x0bz x y\x85z", "", None, " \t\n", "é è é è é è.é è",
             "one two three four five", "one two three four five!", "word " * 30_000, "new york new york"]
    rows = [(t, lang) for t in texts * 2 for lang in ("en", None, "und")]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "text string, lang string, shard int, key string")
    assert sorted(map(tuple, collocations.mine_collocations(docs, least=4).collect())) == plain(rows, 4)
    assert len(plain(rows, 4)) >= 20


def test_nothing_frequent(documents):
    for docs in (documents.limit(0), documents.limit(2)):
        assert collocations.mine_collocations(docs, least=10**6).count() == 0
