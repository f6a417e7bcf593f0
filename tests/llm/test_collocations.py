"""Collocations against a count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from gale.llm import collocations


def _expected(docs, top, least, longest):
    counts, totals = defaultdict(Counter), Counter()
    for text, language in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[language or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for language, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inside = {q[i:j] for q, a in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and found[q[i:j]] <= a}
        n, scored = totals[language], []
        for phrase, a in frequent.items():
            if phrase not in inside:
                cuts = [(1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        rows += [(language, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


def _text(rng, words):
    text = []
    for _ in range(rng.choice([0, 1, 5, 200])):
        text += rng.choices(words, [1 / (i + 1) for i in range(len(words))]) + rng.choice([["."], ["\t"], ["New  York"], ["ad hoc ad"], []])
    return " ".join(text)


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    docs = [(None, "en"), ("", None), (None, None), ("Ünï\x00 cödé\x0b" * 30, None), ("a " * 500, "xx")]
    docs += [(_text(rng, ["a", "b", "C", "d.", "é", "f\n", "gh", "i"] + [f"w{i}" for i in range(60)]), rng.choice(["en", "en", "fr", None])) for _ in range(60)]
    table = spark.createDataFrame([(i, *d, 1) for i, d in enumerate(docs)], "doc_id long, text string, lang string, phrase int")
    opened = []
    grow = collocations._grow
    monkeypatch.setattr(collocations, "_grow", lambda *a: opened.append(a[2].count()) or grow(*a))
    for top, least, longest, band in ((5, 4, 5, 3), (30, 10, 4, 2), (2000, 3, 5, 8), (3, 2, 3, 1000)):
        rows = collocations.mine_collocations(table, top, least, longest, band).collect()
        assert sorted(map(tuple, rows)) == _expected(docs, top, least, longest)
    assert len(opened) < 8
    assert collocations.mine_collocations(table.limit(0)).count() == 0


def test_words_are_counted_in_parts(spark):
    docs = spark.createDataFrame([("a b a b. a", "en")] * 30 + [("b a", "fr")], "text string, lang string")
    rows = collocations._counted(docs, 1, collocations._words_at, held=10).collect()
    assert {(r.lang, r.phrase): r.n for r in rows} == {("en", "a"): 90, ("en", "b"): 60, ("fr", "a"): 1, ("fr", "b"): 1}


def test_scores_are_exact_beyond_64_bits(spark):
    # Made-up counts, too high to arise from a test's texts.
    a, left, right, total = 3 * 10**11 + 7, 5 * 10**12 + 1, 10**12 + 3, 9 * 10**13 + 11
    words = spark.createDataFrame([("en", "x", left, 0), ("en", "y", right, 0)], "lang string, phrase string, n long, bit long")
    pairs = spark.createDataFrame([("en", "x y", a, 0, 2)], "lang string, phrase string, n long, bit long, words int")
    totals = spark.createDataFrame([("en", total)], "lang string, total long")
    row = collocations._best(words, words, totals, [pairs], 5).first()
    assert row.score == 1000 * a * total // (left * right)
