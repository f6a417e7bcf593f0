"""From raw documents to training shards, in five stages.

Each stage reads what the one before it kept, applies one operator of
``gale.llm`` and makes its decisions take effect.  Results are stored between
stages, so a stage restarts from files and not from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.llm import common, decontamination, language_id, mixing, sharding, simhash


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the network could tell; texts without letters go."""
    labelled = docs.where(~language_id.held_out(F.col("doc_id")))
    found = language_id.identify_languages(docs, labelled)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.near_duplicate_groups(docs).where(F.col("first")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = common.read_columns(spark, data_dir, "benchmark", "item_id", "text")
    return decontamination.find_benchmark_passages(docs, benchmark).where(F.col("n_hit") == 0).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated(mixing.mix_sources(docs)).select(docs.columns)


def training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard and their place in it."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", training_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = common.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir))
    return docs
