"""Toxicity: accuracy on held-out texts, and neutral mentions of groups stay neutral."""

import os

from bridgescope.llm import queries, toxicity


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = {r.doc_id: r for r in queries.document_toxicity(spark, folder).collect() if r.held_out}
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).dropna(subset=["toxic"]).collect()
    rows = [(r.toxic, found[r.doc_id].predicted) for r in labels if r.doc_id in found]
    toxic = [p for t, p in rows if t]
    clean = [p for t, p in rows if not t]
    assert sum(toxic) >= 0.9 * len(toxic)
    assert sum(clean) <= 0.01 * len(clean)


def test_swapping_groups_reduces_false_alarms(spark):
    # Made-up labelled texts: insults name one group far more often than neutral texts do.
    insults = ["vile rotten pests", "filthy lying crooks", "dumb nasty brutes", "vile dumb crooks"]
    plain = ["met at the market", "sang in the choir", "read the morning paper", "planted new trees"]
    rows = [(f"Those muslims are {insults[k % 4]} and number {k} says so.", 1) for k in range(60)]
    rows += [(f"The {'muslims' if k % 12 == 0 else 'christians' if k % 3 else 'neighbours'} {plain[k % 4]} on day {k}.", 0)
             for k in range(120)]
    rows += [(None, 1), ("no label", None), ("", 0)]
    labelled = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, toxic int")
    docs, labels = labelled.drop("toxic"), labelled.drop("text")
    docs = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as long) as doc_id", "text"))
    neutral = spark.createDataFrame([(1, "Muslims opened a shop."), (2, "Christians opened a shop."), (3, None), (4, ""),
                                     (5, "Those vile rotten crooks."), (5, "word " * 50_000)],
                                    "doc_id long, text string")

    def scores(fairness):
        model = toxicity.fit_toxicity(docs, labels, fairness=fairness)
        return toxicity.score_toxicity(neutral, model).collect()

    free, bound = scores(0.0), scores(10.0)
    assert [r.doc_id for r in bound] == [1, 2, 3, 4, 5, 5]
    assert all(0 <= r.score <= 1 for r in bound)
    gap = lambda rows: abs(rows[0].score - rows[1].score)
    assert gap(bound) < 0.1 < gap(free)
    assert bound[0].score < 0.3 < bound[4].score
    assert bound[2].score == bound[3].score


def test_without_both_labels_all_texts_score_alike(spark, odd_documents):
    labelled = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for rows in (labelled, labelled.limit(0)):
        model = toxicity.fit_toxicity(odd_documents, rows)
        found = toxicity.score_toxicity(odd_documents, model).collect()
        assert len(found) == odd_documents.count() and len({r.score for r in found}) == 1
    assert toxicity.score_toxicity(odd_documents.limit(0), model).count() == 0


def test_sentences_are_swapped_whole():
    terms = {"women": "men", "men": "women"}
    assert list(toxicity.swapped_sentences("Women and men. None here! Menace, men", terms)) == [
        ("Women and men.", "men and women."), (" Menace, men", " Menace, women")]
    assert not list(toxicity.swapped_sentences("Nobody.", terms))
