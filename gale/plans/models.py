"""Models over text samples and embeddings: word vectors, classifiers, SVD.

Fitting uses MLlib estimators, which aggregate statistics across all
partitions and keep only model-sized state on the driver.  Scoring is a
``transform`` that runs per row inside tasks.  Fitted models and their side
tables are written to an output folder so that a later job can reuse them.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.text import WHITESPACE
from gale.operators.word_vectors import fit_word_vectors, mean_vectors, sentences_of
from gale.session import output_dir
from gale.sources.tables import read_table


def word_vectors(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """One row per distinct token: (word, vector of ``size`` doubles).

    Tokens are split at single spaces and keep their case.
    """
    return fit_word_vectors(sentences_of(read_table(spark, data_dir, "text_samples")), size)


def document_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     size: int = 3) -> DataFrame:
    """Each text as the mean of its tokens' vectors (unknown tokens count in the divisor).

    The fitted word vectors are written beside the result, to
    ``<out_dir>/word_vectors``.  Null text gives a null vector.
    """
    samples = read_table(spark, data_dir, "text_samples").select("sample_id", "text")
    sentences = sentences_of(samples)
    out = out_dir or output_dir(spark, "document_vectors")
    fit_word_vectors(sentences, size).write.mode("overwrite").parquet(f"{out}/word_vectors")
    vectors = mean_vectors(sentences, spark.read.parquet(f"{out}/word_vectors"), size)
    return samples.join(vectors, "text", "left").select("sample_id", "vector")


# Tokenisation stage of the text classifier, kept inside the saved pipeline.
_TOKENS_STATEMENT = (
    "SELECT *, CASE WHEN length(regexp_replace(lower(coalesce(text, '')), '(?:{ws})+\\\\z', '')) = 0 "
    "AND length(coalesce(text, '')) > 0 THEN array() "
    "ELSE split(regexp_replace(lower(coalesce(text, '')), '(?:{ws})+\\\\z', ''), '{ws}', -1) END AS tokens "
    "FROM __THIS__").replace("{ws}", WHITESPACE.replace("\\", "\\\\"))


def text_classifier_pipeline(num_features: int = 1000, max_iter: int = 10, reg: float = 0.001) -> Pipeline:
    """Tokens, raw hashed counts and binary logistic regression as one pipeline."""
    return Pipeline(stages=[
        SQLTransformer(statement=_TOKENS_STATEMENT),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(maxIter=max_iter, regParam=reg, fitIntercept=True, featuresCol="features",
                           labelCol="label"),
    ])


def _score_text(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("sample_id", "text", vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction"))


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on labelled samples and score every unlabelled one."""
    samples = read_table(spark, data_dir, "text_samples")
    model = text_classifier_pipeline().fit(samples.where(F.col("label").isNotNull()))
    return _score_text(model, samples.where(F.col("label").isNull()))


def text_classifier_saved(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save the fitted model and the unfitted pipeline, reload the model and score.

    Both are written with overwrite to ``<out_dir>/model`` and
    ``<out_dir>/pipeline``; scoring uses only the reloaded model.
    """
    samples = read_table(spark, data_dir, "text_samples")
    pipeline = text_classifier_pipeline()
    model = pipeline.fit(samples.where(F.col("label").isNotNull()))
    out = out_dir or output_dir(spark, "text_classifier_saved")
    pipeline.write().overwrite().save(f"{out}/pipeline")
    model.write().overwrite().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    return _score_text(reloaded, samples.where(F.col("label").isNull()))


def held_out_predictions(labelled: DataFrame, penalties, folds: int = 3) -> DataFrame:
    """(penalty, fold, text, label, prediction): each labelled row predicted by models that never saw its text."""
    whole = text_classifier_pipeline().getStages()
    features = Pipeline(stages=whole[:-1]).fit(labelled).transform(labelled)
    # The fold follows from the text, so equal texts share one and reruns agree.
    fold = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(folds)).cast("int")
    rows = features.select("text", "label", "features", fold.alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)

    def predicted(penalty: float, fold: int) -> DataFrame:
        model = whole[-1].copy({whole[-1].regParam: penalty}).fit(rows.where(F.col("fold") != fold))
        return model.transform(rows.where(F.col("fold") == fold)).select(F.lit(penalty).alias("penalty"), "fold", "text", "label", "prediction")

    found = [r["fold"] for r in rows.select("fold").distinct().collect()]
    return reduce(DataFrame.unionAll, [predicted(penalty, fold) for penalty in penalties for fold in sorted(found)])


def text_classifier_tuning(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           penalties=(0.001, 0.01, 0.1)) -> DataFrame:
    """Choose the text classifier's penalty by three-fold cross-validation, then save the model fitted with it.

    Held-out predictions go to ``<out_dir>/predictions``, the final model to
    ``<out_dir>/model``; both are replaced.  The greatest accuracy wins, on ties
    the smallest penalty.
    """
    labelled = read_table(spark, data_dir, "text_samples").where(F.col("label").isNotNull())
    out = out_dir or output_dir(spark, "text_classifier_tuning")
    held_out_predictions(labelled, penalties).write.mode("overwrite").parquet(f"{out}/predictions")
    right = F.sum((F.col("prediction") == F.col("label")).cast("long"))
    report = (spark.read.parquet(f"{out}/predictions").groupBy("penalty")
              .agg(F.count("*").alias("scored"), right.alias("correct")).withColumn("accuracy", F.col("correct") / F.col("scored")))
    best = report.orderBy(F.desc("accuracy"), "penalty").first()["penalty"]
    text_classifier_pipeline(reg=best).fit(labelled).write().overwrite().save(f"{out}/model")
    return report.withColumn("chosen", F.col("penalty") == best)


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as features with a binary label (label mod 2) and a usable flag."""
    emb = read_table(spark, data_dir, "embeddings")
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & ~F.exists("embedding", lambda x: x.isNull()))
    return emb.select("vec_id", usable.alias("_usable"),
                      F.when(usable, array_to_vector(F.col("embedding").cast("array<double>"))).alias("features"),
                      F.pmod(F.col("label"), F.lit(2)).cast("double").alias("label"))


def _score_vectors(model, rows: DataFrame, probability_col: str) -> DataFrame:
    usable = rows.where("_usable")
    scored = model.transform(usable).select(
        "vec_id", vector_to_array(probability_col)[1].alias(probability_col), "prediction")
    unusable = rows.where(~F.col("_usable")).select(
        "vec_id", F.lit(None).cast("double").alias(probability_col), F.lit(None).cast("double").alias("prediction"))
    return scored.unionByName(unusable)


def logistic_regression(spark: SparkSession, data_dir: str, max_iter: int = 10, reg: float = 0.01) -> DataFrame:
    """Binary logistic regression on embeddings; probability of class 1 and prediction per row."""
    rows = labelled_vectors(spark, data_dir)
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, fitIntercept=True)
    model = lr.fit(rows.where("_usable"))
    return _score_vectors(model, rows, "probability")


def merged_params(estimator, *maps) -> dict:
    """Parameter maps merged in order, later entries winning, keyed by estimator params."""
    merged = {}
    for m in maps:
        for name, value in m.items():
            merged[estimator.getParam(name)] = value
    return merged


def logistic_regression_overrides(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit with merged overrides (30 iterations, threshold 0.55, penalty 0.1, renamed probability).

    The effective settings are written as JSON to ``<out_dir>/params``.
    """
    rows = labelled_vectors(spark, data_dir)
    lr = LogisticRegression(maxIter=10, regParam=0.01, fitIntercept=True)
    params = merged_params(lr, {"maxIter": 30, "threshold": 0.55, "regParam": 0.1},
                           {"probabilityCol": "my_probability"})
    model = lr.fit(rows.where("_usable"), params)
    out = out_dir or output_dir(spark, "logistic_regression_overrides")
    effective = {p.name: model.getOrDefault(p) for p in model.params
                 if p.name in ("maxIter", "regParam", "threshold", "probabilityCol", "fitIntercept")}
    spark.createDataFrame([(json.dumps(effective, sort_keys=True),)], "settings string") \
        .write.mode("overwrite").text(f"{out}/params")
    return _score_vectors(model, rows, "my_probability")
