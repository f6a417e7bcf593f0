"""Models and linear algebra against NumPy and against their own saved copies."""

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_root
from gale.plans import linalg, models
from gale.functions.text import split_words

SF = "sf0.001"


def test_svd_matches_numpy(spark, scratch_dir):
    d = os.path.join(data_root(), SF)
    out = os.path.join(scratch_dir, "svd")
    rows = linalg.truncated_svd(spark, d, out_dir=out).orderBy("component").collect()
    emb = spark.read.parquet(f"{d}/embeddings.parquet").where(F.col("embedding").isNotNull()).toPandas()
    a = np.array([np.array(e, dtype=float) for e in emb["embedding"] if not any(x is None for x in e)])
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    assert np.allclose([r["singular_value"] for r in rows], s[:3], rtol=1e-6)
    for i, r in enumerate(rows):
        v = np.array(r["v"])
        assert np.isclose(abs(v @ vt[i]), 1.0, atol=1e-6)
        assert v[np.argmax(np.abs(v))] > 0
    left = spark.read.parquet(f"{out}/left").toPandas()
    u = np.array(left["u"].tolist())
    assert np.allclose(np.linalg.norm(u, axis=0), 1.0, atol=1e-6)


def test_logistic_laws(spark):
    d = os.path.join(data_root(), SF)
    rows = models.logistic_regression(spark, d).collect()
    assert len(rows) == spark.read.parquet(f"{d}/embeddings.parquet").count()
    for r in rows:
        if r["probability"] is not None:
            assert 0.0 <= r["probability"] <= 1.0
            assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_overrides_use_merged_threshold(spark, scratch_dir):
    d = os.path.join(data_root(), SF)
    out = os.path.join(scratch_dir, "lr")
    rows = models.logistic_regression_overrides(spark, d, out_dir=out).collect()
    for r in rows:
        if r["my_probability"] is not None:
            assert r["prediction"] == (1.0 if r["my_probability"] > 0.55 else 0.0)
    settings = spark.read.text(f"{out}/params").first()[0]
    assert '"maxIter": 30' in settings and '"regParam": 0.1' in settings and '"threshold": 0.55' in settings


def test_saved_classifier_scores_like_the_fitted_one(spark, scratch_dir):
    d = os.path.join(data_root(), SF)
    fresh = {(r["sample_id"], r["text"]): r["probability"] for r in models.text_classifier(spark, d).collect()}
    saved = models.text_classifier_saved(spark, d, out_dir=os.path.join(scratch_dir, "clf"))
    for r in saved.collect():
        assert np.isclose(r["probability"], fresh[(r["sample_id"], r["text"])], atol=1e-9)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
    assert os.path.isdir(os.path.join(scratch_dir, "clf", "pipeline"))


def test_document_vectors_are_means_of_kept_word_vectors(spark, scratch_dir):
    d = os.path.join(data_root(), SF)
    out = os.path.join(scratch_dir, "docs")
    docs = models.document_vectors(spark, d, out_dir=out)
    vectors = {r["word"]: np.array(r["vector"]) for r in spark.read.parquet(f"{out}/word_vectors").collect()}
    samples = spark.read.parquet(f"{d}/text_samples.parquet").select("sample_id", "text",
                                                                      split_words("text").alias("w"))
    words = {}
    for r in samples.collect():
        words.setdefault(r["sample_id"], []).append(r["w"])
    for r in docs.collect():
        if r["vector"] is None:
            continue
        candidates = []
        for w in words[r["sample_id"]]:
            if w is None:
                continue
            total = sum((vectors.get(t, np.zeros(3)) for t in w), np.zeros(3))
            candidates.append(total / len(w) if w else np.zeros(3))
        assert any(np.allclose(r["vector"], c, atol=1e-6) for c in candidates)


def test_word_vectors_rerun_is_stable(spark):
    d = os.path.join(data_root(), SF)
    a = {r["word"]: r["vector"] for r in models.word_vectors(spark, d).collect()}
    b = {r["word"]: r["vector"] for r in models.word_vectors(spark, d).collect()}
    assert a == b and all(len(v) == 3 for v in a.values())


def test_tuning_keeps_texts_out_of_their_own_model(spark, scratch_dir):
    d = os.path.join(data_root(), "odd")
    rows = models.text_classifier_tuning(spark, d, scratch_dir).collect()
    labelled = spark.read.parquet(os.path.join(d, "text_samples.parquet")).where("label is not null").count()
    assert {r["penalty"]: r["scored"] for r in rows} == dict.fromkeys((0.001, 0.01, 0.1), labelled)
    best = max(rows, key=lambda r: (r["accuracy"], -r["penalty"]))
    assert [r["penalty"] for r in rows if r["chosen"]] == [best["penalty"]]
    kept = spark.read.parquet(os.path.join(scratch_dir, "predictions"))
    assert kept.groupBy("text").agg(F.countDistinct("fold").alias("n")).where("n > 1").isEmpty()
    assert {r["penalty"]: r["correct"] for r in rows} == {
        r["penalty"]: r["n"] for r in kept.where("prediction = label").groupBy("penalty").agg(F.count("*").alias("n")).collect()}
    saved = PipelineModel.load(os.path.join(scratch_dir, "model"))
    assert saved.stages[-1].getRegParam() == best["penalty"]
    again = models.text_classifier_tuning(spark, d, os.path.join(scratch_dir, "again")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
