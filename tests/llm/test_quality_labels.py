"""Learning document quality from labels that are repeated, odd or missing, on invented texts."""

import math

import numpy as np

from shoplens.llm.quality import BINS, CUT, features, learn_quality, score_quality, smallest


def test_quality_is_learned_from_labelled_documents_only(spark):
    good = [(k, f"A calm sentence number {k} about rivers, fields and old towns. It ends well.") for k in range(40)]
    poor = [(100 + k, f"$$$ BUY {k} BUY BUY !!! ### " * 5) for k in range(40)]
    docs = spark.createDataFrame([*good, *poor, (None, "no id"), (300, None), (301, "")], "doc_id long, text string")
    labels = [(k, 1) for k, _ in good[:30]] + [(k, 0) for k, _ in poor[:30]] + [(0, 1), (999, 1), (None, 0), (300, 7), (301, None)]
    model = learn_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert all((scores[k] >= CUT) == (k < 100) for k, _ in good[30:] + poor[30:])
    assert len(scores) == 83 and all(0 <= s <= 1 for s in scores.values())

    none = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(CUT <= r["score"] <= 1 and not math.isnan(r["score"]) for r in score_quality(docs, none).collect())


def test_every_labelled_document_counts(spark):
    texts = [(k, f"A calm sentence number {k} about rivers. It ends well." if k % 10 else f"$$$ BUY {k} BUY !!! " * (k % 7 + 1)) for k in range(20_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = learn_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 10 > 0) quality"))
    assert np.allclose(model.mean, np.mean([features(t) for _, t in texts], axis=0), rtol=1e-9)
    assert score_quality(docs, model).where("(doc_id % 10 > 0) = (predicted = 1)").count() == 20_000


def test_a_rank_is_found_exactly_among_many_values(spark):
    values = spark.range(3 * BINS).selectExpr("if(id < 10, 1e9, pow(id % 5000, 2)) value")
    expected = sorted(r[0] for r in values.collect())
    assert all(smallest(values, "value", k) == expected[k - 1] for k in (1, 7000, 3 * BINS))
