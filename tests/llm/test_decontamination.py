"""Benchmark passages against a comparison of every window with every position."""

import random
import re

from gale.llm import decontamination


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text, benchmark):
    words, hit, items = _words(text), set(), set()
    for item, passage in benchmark:
        found = _words(passage)
        length = min(10, len(found))
        for start in range(len(found) - length + 1 if found else 0):
            for at in range(len(words) - length + 1):
                if words[at:at + length] == found[start:start + length]:
                    hit.update(range(at, at + length))
                    items.add(str(item))
    return len(words), len(hit), sorted(items)


def test_matches_brute_force(spark):
    rng = random.Random(11)
    text = lambda n, words=("a", "B", "ça", "d1", "é-e"): rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(n))
    benchmark = [(i, text(rng.choice([0, 1, 4, 9, 10, 11, 30]), "abcdefg")) for i in range(25)]
    benchmark += [(3, text(12)), (7, None), (8, "Ünï cödé"), (101, benchmark[4][1])]
    texts = [None, "", "- !", "ünï CÖDÉ", "x" * 100_000]
    texts += [text(20) + " " + (rng.choice(benchmark)[1] or "") + " " + text(15, "abcdefg") for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, items int")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    # All patterns in memory; joined patterns; and so few places for jumps that most blocks share one.
    for table_bytes, slots in ((1 << 20, 1), (60, 1 << 20), (60, 7)):
        rows = decontamination.find_benchmark_passages(docs, items, table_bytes=table_bytes, slots=slots).collect()
        assert len(rows) == len(texts)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == {i: _expected(t, benchmark) for i, t in enumerate(texts)}
    assert decontamination.find_benchmark_passages(docs, items.limit(0)).agg({"n_hit": "sum"}).first()[0] == 0
    for table_bytes in (1 << 20, 60):
        assert decontamination.find_benchmark_passages(docs.limit(0), items, table_bytes=table_bytes).count() == 0
