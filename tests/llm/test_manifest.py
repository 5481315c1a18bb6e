"""The Merkle manifest against a plain loop over sorted rows."""

import hashlib
import zlib
from itertools import groupby

from pyspark.sql import functions as F

from bridgescope.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    parts = []
    for value in row:
        text = None if value is None else str(value)
        parts.append("-" if text is None else f"{len(text.encode())}:{text}")
    return sha(*parts)


def tree(nodes):
    """(root, siblings of each leaf as (left, right) by level) of a list of digests."""
    paths, at, width = [[] for _ in nodes], list(range(len(nodes))), manifest.WIDTH
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            first = k - k % width
            paths[leaf].append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + width])))
            at[leaf] = k // width
        nodes = [sha(*nodes[k:k + width]) for k in range(0, len(nodes), width)]
    return nodes[0], paths


def expected(rows):
    def altered(row):
        doc_id, *others, text = row
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 3 or text is None:
            return row
        return doc_id, *others, "".join(c.lower() if "A" <= c <= "Z" else c for c in text)

    rows = sorted(rows, key=lambda r: ((r[2] is not None, (r[2] or "").encode()), r[0] is not None,
                                       r[0] or 0, leaf_of(r)))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[2])]
    trees = [tree([leaf_of(r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            folded = leaf_of(altered(row))
            for left, right in path + top:
                folded = sha(left, folded, right)
            proof = sha(*[left + right for left, right in path + top])
            out.append((row[0], leaf_of(row), subroot, root, proof, folded, folded == root))
    return out


def prove(docs):
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest.prove_documents(docs, F.when(altered, F.translate("text", upper, upper.lower()))
                                    .otherwise(F.col("text")))


def same(docs):
    rows = [tuple(r) for r in docs.select(*COLUMNS).collect()]
    assert sorted(map(repr, map(tuple, prove(docs).collect()))) == sorted(map(repr, expected(rows)))


def test_equals_a_plain_loop(documents):
    same(documents)


def test_odd_rows_and_many_groups(spark):
    # Made-up rows: null ids, texts and languages, equal rows, long texts, and more groups than one run holds.
    rows = [(k, "s", f"l{k % 11}", k, f"Text {k}") for k in range(80)]
    rows += [(None, None, None, None, None), (5, "s", "l5", 5, "Text 5"), (5, "s", "l5", 5, "Text 5"),
             (900, "É:-", "", 0, ""), (901, "s", None, 3, "Grüße " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    same(docs.withColumns({"index": F.lit(1), "digest": F.lit("x"), "group": F.lit("y")}))
    same(docs.filter("doc_id = 900"))


def test_empty_table_has_no_proofs(documents):
    assert prove(documents.limit(0)).count() == 0
