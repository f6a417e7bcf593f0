"""Sharding against a brute-force search over the ordered text groups."""

import random
import zlib
from collections import defaultdict

from gale.llm import sharding

ODD_ROWS = [(1, None, "a"), (2, "", None), (None, "x" * 5000, "a"), (4, "é ü", "b"), (4, "é ü", "b"), (4, "é ü", "b")]


def _least_capacity(sizes, shards):
    """Smallest largest shard over all contiguous cuts, by dynamic programming."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [0] + [min(max(best[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(1, len(sizes) + 1)]
    return best[-1]


def test_largest_shard_is_minimal(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 3)
    monkeypatch.setattr(sharding, "MORE_BITS", 2)
    rng = random.Random(5)
    texts = ["w" * rng.choice([1, 5, 30, 200]) + str(i % 45) for i in range(70)] + ["copy" * 30] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = {r.text: r.k for r in docs.selectExpr("text", "xxhash64(text) k").collect()}
    groups = defaultdict(int)
    for t in texts:
        groups[keys[t]] += len(t) + 16
    for shards in (1, 4, 7):
        rows = sharding.shard_documents(docs, shards).collect()
        loads, homes, slots = defaultdict(int), defaultdict(set), defaultdict(list)
        for r in rows:
            loads[r.shard] += r["size"]
            homes[r.text].add(r.shard)
            slots[r.shard].append(r.slot)
        assert len(rows) == len(texts) and set(loads) <= set(range(shards))
        assert max(loads.values()) == _least_capacity([groups[k] for k in sorted(groups)], shards)
        assert all(len(h) == 1 for h in homes.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_even_shards(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('ab', cast(id % 50 as int)) || id text")
    loads = [r[1] for r in sharding.shard_documents(docs).groupBy("shard").sum("size").collect()]
    assert len(loads) == 40 and max(loads) < 1.05 * min(loads)


def test_odd_rows_and_clashing_names(spark):
    docs = spark.createDataFrame(ODD_ROWS, "doc_id long, text string, shard string")
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == 6 and {r.text_crc32 for r in rows if not r.text} == {0}
    assert {r.text_crc32 for r in rows if r.text} == {zlib.crc32(t.encode()) for t in ("x" * 5000, "é ü")}
    assert len({r.shard for r in rows if not r.text}) == 1
    assert sharding.shard_documents(docs.limit(0), 3).count() == 0
