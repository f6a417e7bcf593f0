"""Text features over labelled samples: tokens, stop words, hashed counts, TF-IDF.

Tokenisation is built-in SQL (regular-expression split and higher-order
array functions).  Hashed term counts explode tokens and count them per
(document, bucket) with a partial aggregation; document frequencies are a
second aggregation over at most ``num_features`` buckets, a table whose
size is fixed by the parameter and therefore safe to broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.text import NON_WORD, hash_bucket, regex_tokenize, remove_words, tokenize
from gale.sources.tables import read_table


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_samples")


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased text split at every whitespace character."""
    return read_samples(spark, data_dir).select("sample_id", tokenize("text").alias("tokens"))


def text_regex_tokens(spark: SparkSession, data_dir: str, pattern: str = NON_WORD) -> DataFrame:
    """Lower-cased text split on ``pattern`` (default ASCII non-word), no empty tokens."""
    return read_samples(spark, data_dir).select("sample_id", regex_tokenize("text", pattern).alias("tokens"))


def english_stop_words() -> list[str]:
    """Spark's standard English stop-word list."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def text_stop_words(spark: SparkSession, data_dir: str, words=None) -> DataFrame:
    """Regex tokens with stop words removed, ignoring case; order and repeats stay."""
    words = english_stop_words() if words is None else list(words)
    t = text_regex_tokens(spark, data_dir)
    return t.select("sample_id", "tokens", remove_words("tokens", words).alias("kept"))


def hashed_counts(docs: DataFrame, id_col: str, tokens: F.Column, num_features: int) -> DataFrame:
    """(id, bucket, tf): token counts per hash bucket; rows sharing an id pool tokens."""
    exploded = docs.select(F.col(id_col), F.explode(tokens).alias("_t"))
    return (exploded.groupBy(id_col, hash_bucket("_t", num_features).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("tf")))


def hashed_term_counts(spark: SparkSession, data_dir: str, num_features: int = 1000) -> DataFrame:
    """Raw token counts per (sample, hash bucket), 1,000 buckets by default."""
    return hashed_counts(read_samples(spark, data_dir), "sample_id", tokenize("text"), num_features)


def tf_idf(docs: DataFrame, id_col: str, tokens: F.Column, num_features: int) -> DataFrame:
    """Unnormalised ``tf * ln((N + 1) / (df + 1))`` per (document, bucket).

    N counts distinct documents, those without tokens included.
    """
    tf = hashed_counts(docs, id_col, tokens, num_features)
    n_docs = docs.select(id_col).distinct().count()
    df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    # At most num_features rows: the bucket count bounds this table.
    joined = tf.join(F.broadcast(df), on="bucket")
    weight = F.col("tf") * F.log((F.lit(n_docs) + 1.0) / (F.col("_df") + 1.0))
    return joined.select(id_col, "bucket", "tf", weight.alias("weight"))


def tfidf_vectors(spark: SparkSession, data_dir: str, num_features: int = 30) -> DataFrame:
    """TF-IDF weights over 30 hash buckets, unnormalised."""
    return tf_idf(read_samples(spark, data_dir), "sample_id", tokenize("text"), num_features)


