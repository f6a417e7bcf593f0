"""Exact top-k search against all scores."""

import math
import random

import numpy as np
import pytest

from gale.llm import top_k_search


def _best(vectors, query_id, query):
    scored = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != query_id]
    return [(i, -s) for s, i in sorted(scored)[:5]]


@pytest.mark.parametrize("rows", [8192, 40])
def test_matches_all_scores(spark, monkeypatch, rows):
    monkeypatch.setattr(top_k_search, "SHARD_ROWS", rows)
    rng = random.Random(rows)
    vectors = [(i, [rng.choice([0, 0, 0, 1]) * round(rng.gauss(0, 90)) for _ in range(12)]) for i in range(300)]
    vectors += [(i, vectors[i % 7][1]) for i in range(300, 330)] + [(330, []), (331, [5]), (332, [-4] * 12)]
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    found = {}
    for r in top_k_search.top_k(table, table.where("id % 11 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {i: _best(vectors, i, v) for i, v in vectors if i % 11 == 0}


def test_terms_are_skipped_without_loss():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (500, 30)) * (rng.random((500, 30)) < 0.1)
    vectors[:20, 0] = 1000
    shard = top_k_search.Shard(np.arange(500), vectors)
    query = np.append(50, np.ones(29, int))
    ids, scores = shard.search(-1, query, 5)
    assert list(zip(ids, scores)) == _best(list(enumerate(vectors.tolist())), -1, query.tolist())


def test_unusable_vectors_and_few_rows(spark):
    rows = [(0, [0.5, -0.001]), (50, [1.0, 0.25]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 0.0]), (None, [1.0, 1.0])]
    vectors = top_k_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.id: r.vector for r in vectors.collect()} == {0: [128, -1], 50: [256, 64]}
    assert sorted(map(tuple, top_k_search.top_k(vectors, vectors).collect())) == [(0, 1, 50, 32704), (50, 1, 0, 32704)]
    assert top_k_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
