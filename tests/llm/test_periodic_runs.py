"""Periodic runs against a comparison of all words with all others."""

import hashlib
import random
import re

import numpy as np
from gale.llm import periodic_runs


def _expected(words):
    """Start, length and period of all runs, found by trying every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive(rng):
    words = [rng.randrange(rng.choice([1, 2, 2, 3, 5])) for _ in range(rng.choice([0, 1, 11, 12, 13, 30, 60, 120]))]
    for _ in range(rng.randrange(3) if len(words) > 5 else 0):
        start, end = sorted(rng.sample(range(len(words) + 1), 2))
        period = 1 + rng.randrange(max(1, (len(words) - start) // 2))
        for i in range(start, end):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = _repetitive(rng)
        found = periodic_runs.find_runs(np.array(words, np.int64))
        assert list(zip(*(x.tolist() for x in found), strict=True)) == _expected(words)


def test_successor_equals_a_search():
    rng = np.random.default_rng(2)
    numbers = rng.permutation(40)
    tree = periodic_runs.RangeSuccessor(numbers, 40)
    low, x = rng.integers(0, 41, 500), rng.integers(0, 41, 500)
    high = rng.integers(low, 41)
    expected = [min([n for n in numbers[a:b] if n >= y], default=periodic_runs.NOWHERE) for a, b, y in zip(low, high, x)]
    assert tree.find(low, high, x).tolist() == expected


def test_documents(spark, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", " \n ", "x" * 100_000, "la " * 50_000, "one", "É a " * 12, "a\x1cb\x00 \v" * 13]
    texts += [rng.choice([" ", "\t ", "\n"]).join("abcde"[w] for w in _repetitive(rng)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "b " * 12, 1), (None, "b " * 12, 1)],
                                 "doc_id long, text string, runs int")
    for together in (1 << 20, 50):
        monkeypatch.setattr(periodic_runs, "TOGETHER", together)
        rows = periodic_runs.run_report(docs).collect()
        found = {r.doc_id: r for r in rows}
        assert len(rows) == len(texts) + 2 and found[None].n_runs == 1
        for i, text in enumerate(texts):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            runs = [(0, 50_000, 1)] if i == 4 else _expected(words)
            best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
            repeated = {w for start, length, period in runs for w in range(start + period, start + length)}
            listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
            kept = " ".join(w for at, w in enumerate(words) if at not in repeated)
            exponent = 1000 * best[1] // best[2] if runs else None
            assert tuple(found[i]) == (i, len(runs), *best, exponent, hashlib.sha256(listed.encode()).hexdigest(),
                                       hashlib.sha256(kept.encode()).hexdigest())
    assert periodic_runs.find_periodic_runs(docs.limit(0)).columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0
