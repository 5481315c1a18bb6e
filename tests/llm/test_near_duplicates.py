from collections import Counter, defaultdict

import pandas as pd

from bridgescope.llm.near_duplicates import keep_unique, near_duplicates

LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text: str, size: int) -> frozenset:
    words = (text or "").translate(LOWER).encode().split()
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k:k + size]) for k in range(len(words) - size + 1))


def brute_force(rows, size):
    """(number of shingles, smallest linked id) by counting common shingles of all pairs."""
    sets = {r.doc_id: shingles(r.text, size) for r in rows if r.doc_id is not None}
    parent, holders = {k: k for k in sets}, defaultdict(list)

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for own in sorted(sets):
        common = Counter(other for s in sets[own] for other in holders[s])
        for s in sets[own]:
            holders[s].append(own)
        for other, n in common.items():
            if 100 * n >= 80 * (len(sets[own]) + len(sets[other]) - n):
                a, b = sorted((top(own), top(other)))
                parent[b] = a
    return {k: (len(sets[k]), top(k)) for k in sets}


def test_matches_comparing_all_pairs(documents):
    found = near_duplicates(documents, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(
        documents.collect(), 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_documents(odd_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    expected = brute_force(odd_documents.collect(), 5)
    assert all((r.n_shingles, r.component_id) == expected[r.doc_id] for r in found if r.doc_id)
    assert [r.kept for r in found if r.doc_id is None] == [True]
    kept = keep_unique(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {5, 6}.isdisjoint(r.doc_id for r in kept.collect())


def test_empty_table(odd_documents):
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_no_link_between_short_texts_is_lost(spark):
    # Made-up words; each pair of texts has 4 of 5, 8 of 10 or 12 of 14 shingles in common.
    kinds = [((0, 7), (0, 8)), ((0, 11), (0, 13)), ((0, 12), (1, 13)), ((0, 15), (0, 17))]
    rows = []
    for k in range(100_000):
        words = [f"w{k}x{i}" for i in range(17)]
        for part, (first, end) in enumerate(kinds[k % len(kinds)]):
            rows.append((2 * k + part, " ".join(words[first:end])))
    docs = spark.createDataFrame(pd.DataFrame(rows, columns=["doc_id", "text"]))
    found = near_duplicates(docs, shingle_words=4)
    assert found.filter("component_id <> doc_id - doc_id % 2").count() == 0
