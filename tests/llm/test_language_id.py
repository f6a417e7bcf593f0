"""Language identification: accuracy on held-out documents, gradients, odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from gale.llm import language_id


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    layer = language_id.Direction(rng, 3)
    layer.weights = {k: w.astype(np.float64) for k, w in layer.weights.items()}
    letters, slopes, keep = rng.integers(0, 4, (4, 5)), rng.normal(size=(4, 5, 3)), []
    layer.run(letters, keep)
    grads = layer.gradients(letters, keep, slopes)
    loss = lambda: float((layer.run(letters) * slopes).sum())
    for name, at in (("bytes", (1, 2)), ("bytes", (2, 7)), ("state", (0, 1)), ("state", (2, 8))):
        layer.weights[name][at] += 1e-2
        up = loss()
        layer.weights[name][at] -= 2e-2
        slope = (up - loss()) / 2e-2
        layer.weights[name][at] += 1e-2
        assert abs(slope - grads[name][at]) < 1e-2 * max(1, abs(slope))


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = language_id.held_out(F.col("doc_id"))
    found = language_id.identify_languages(docs.where(held), docs.where(~held)).where("text is not null and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("score < 0 or score > 1").isEmpty()


def test_odd_texts(spark):
    rows = [(1, "der die und das", "de"), (2, "the and of with", "en"), (3, None, "en"), (4, "", None), (5, "12 — ! 3", "en"),
            (None, "the the", None), (7, "THE " * 50_000, None), (8, "x" * 200_000, None), (9, "語", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, docs).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {3, 4, 5}
    assert found[7].lang_pred == "en" and found[1].lang_pred == "de"
    assert language_id.identify_languages(docs, docs.limit(0)).where("lang_pred <> 'und'").isEmpty()
    assert language_id.identify_languages(docs.limit(0), docs).count() == 0
