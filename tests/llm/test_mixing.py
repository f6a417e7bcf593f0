"""Source mixing: targets against repeated resharing, samples against their budget."""

import re
from collections import defaultdict

import pytest

from gale.llm import mixing


def _targets(sizes, weights, most):
    """Targets by resharing the excess until no source is above its limit."""
    names = sorted((n for n in sizes if n is not None)) + [n for n in sizes if n is None]
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, budget, free = {}, float(sum(sizes.values())), set(names)
    while free:
        share = {n: budget * weight[n] / sum(weight[m] for m in free) for n in free}
        over = {n for n in free if share[n] > most * sizes[n]}
        if not over:
            target |= share
            break
        for n in over:
            target[n] = float(most * sizes[n])
            budget -= target[n]
        free -= over
    return target


def _documents(spark):
    rows, n = [], 0
    for source, count in (("a", 900), ("b", 30), ("ä", 5), (None, 200), ("B", 0)):
        for i in range(count):
            rows.append((n, " ".join(f"w{(i * j) % 17}" for j in range(1 + i % 12)), source, 1))
            n += 1
    rows += [(n, None, "B", 1), (n + 1, " \t\n", "B", 1), (None, "x y z", "a", 1), (3, "again", "a", 1), (3, "again", "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")


def test_mix_meets_targets(spark):
    docs = _documents(spark)
    rows = mixing.mix_sources(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
    assert len(rows) == docs.count()
    assert all(r.source_size == sizes[r.source] for r in rows)
    expected = _targets(sizes, mixing.WEIGHTS, mixing.MOST_EPOCHS)
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 12
    again = mixing.mix_sources(docs.repartition(7)).collect()
    key = lambda r: (str(r.doc_id), r.text or "", r.copies)
    assert sorted(map(key, again)) == sorted(map(key, rows))
    assert mixing.repeated(mixing.mix_sources(docs)).count() == sum(r.copies for r in rows)


def test_budgets_are_filled_past_documents_that_do_not_fit(spark):
    # Made-up sources with some very long documents; a source's long ones often come first by key.
    rows = [(100 * s + i, " ".join(["w"] * (900 if i % 9 == 0 else 1 + i)), f"s{s}") for s in range(12) for i in range(30)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in {r.source for r in found}:
        mine = [r for r in found if r.source == source]
        gap = mine[0].target - sum(r["size"] * r.copies for r in mine)
        left_out = [r["size"] for r in mine if r.copies == min(x.copies for x in mine)]
        # Nothing is left out that would bring the sum closer to the target.
        assert -900 / 2 <= gap <= min(left_out) / 2


def test_better_documents_are_drawn_more_often(spark):
    good = spark.range(2000).selectExpr("id doc_id", "concat_ws(' ', 'a', 'b', 'c', id) text", "'s' source")
    poor = spark.range(2000, 4000).selectExpr("id doc_id", "concat_ws(' ', 'a', 'a', 'a', 'a') text", "'s' source")
    other = spark.range(4000, 8000).selectExpr("id doc_id", "concat_ws(' ', 'a', 'b', 'c', id) text", "'t' source")
    drawn = {r.good: r.n for r in mixing.mix_sources(good.union(poor).union(other)).where("source = 's'")
             .groupBy((mixing.F.col("doc_id") < 2000).alias("good")).agg(mixing.F.sum("copies").alias("n")).collect()}
    assert drawn[True] > 1.5 * drawn[False]


def test_empty_table(spark):
    assert mixing.mix_sources(_documents(spark).limit(0)).count() == 0
