"""Word vectors: equal whatever the cores and parts of a run, and near for words of the same topic."""

import json
import os
import subprocess
import sys

import numpy as np


from gale.operators.word_vectors import fit_word_vectors, mean_vectors, pairs_of, sentences_of

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

RUN = """
import json, sys
from pyspark.sql import SparkSession
from gale.operators.word_vectors import fit_word_vectors, sentences_of
cores, partitions, scratch, table = sys.argv[1:]
spark = (SparkSession.builder.master(f"local[{cores}]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", partitions).config("spark.checkpoint.dir", scratch).getOrCreate())
texts = spark.read.parquet(table).repartition(int(partitions))
rows = fit_word_vectors(sentences_of(texts, part_words=500), passes=2).collect()
print(json.dumps(sorted((r.word, list(r.vector)) for r in rows)))
"""


def test_cores_and_partitions_change_nothing(scratch_dir):
    table = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "text_samples.parquet")
    found = []
    for cores, partitions in ((1, 3), (8, 16)):
        done = subprocess.run([sys.executable, "-c", RUN, str(cores), str(partitions), scratch_dir, table], cwd=ROOT,
                              env=os.environ | {"PYTHONPATH": ROOT}, capture_output=True, text=True, check=True)
        found.append(json.loads(done.stdout))
    assert found[0] == found[1] and len(found[0]) > 50
    assert all(np.isfinite(v).all() and len(v) == 3 for _, v in found[0])


def test_words_of_one_topic_are_near(spark):
    rng = np.random.default_rng(4)
    # Made-up sentences about weather and about food.
    topics = ["rain wind cloud storm sun".split(), "bread soup salt rice egg".split()]
    texts = [(" ".join(rng.choice(topics[i % 2], 6)),) for i in range(600)]
    table = spark.createDataFrame(texts + [("rain wind",)] * 50 + [(None,), ("",), ("   ",)], "text string")
    sentences = sentences_of(table, part_words=1000)
    assert sentences.select("part").distinct().count() > 2
    vectors = {r.word: np.array(r.vector) / np.linalg.norm(r.vector) for r in fit_word_vectors(sentences, size=4).collect()}
    assert set(vectors) == {"", *topics[0], *topics[1]}
    near = [vectors[a] @ vectors[b] for t in topics for a in t for b in t if a < b]
    far = [vectors[a] @ vectors[b] for a in topics[0] for b in topics[1]]
    assert min(near) > max(far)


def test_mean_vectors(spark):
    table = spark.createDataFrame([("a b a",), ("a b a",), ("c",), ("",), ("  ",), (None,)], "text string")
    vectors = spark.createDataFrame([("a", [3.0, 0.0]), ("b", [0.0, 6.0]), ("", [1.0, 1.0])], "word string, vector array<double>")
    rows = {r.text: list(r.vector) for r in mean_vectors(sentences_of(table), vectors, 2).collect()}
    assert rows == {"a b a": [2.0, 2.0], "c": [0.0, 0.0], "": [1.0, 1.0], "  ": [0.0, 0.0]}
    empty = sentences_of(table.limit(0))
    assert fit_word_vectors(empty).count() == 0 and mean_vectors(empty, vectors, 2).count() == 0


def test_pairs_stay_within_sentences():
    left, right = pairs_of(np.arange(5), np.array([0, 0, 0, 1, 1]), window=2)
    assert sorted(zip(left.tolist(), right.tolist())) == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (3, 4), (4, 3)]
