"""Near-duplicate groups against all pairs of brute-force fingerprints."""

import random

import pytest
from xxhash import xxh64_intdigest

from gale.llm import simhash


def _fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()
    words = [w for w in words.replace(b"\t", b" ").replace(b"\n", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Smallest id reachable by links of at most two bits, over all pairs."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= 2:
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i, _ in prints}


@pytest.mark.parametrize("compared", [64, 1])
def test_groups_match_all_pairs(spark, monkeypatch, compared):
    monkeypatch.setattr(simhash, "COMPARED", compared)
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(400)}" for _ in range(300)) for _ in range(6)]
    texts = [None, "", " \n", "One", "one", "Two words", "É b C d", "é b c d"]
    for i in range(120):
        words = base[i % 6].split()
        for _ in range(i // 30):
            words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = [(i, _fingerprint(t)) for i, t in enumerate(texts)]
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == dict(prints)
    expected = _groups(prints)
    assert len(set(expected.values())) < len({p for _, p in prints})
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert sorted(r.doc_id for r in rows if r["first"]) == sorted(set(expected.values()))


def test_chains_and_crowds_of_fingerprints(spark):
    chain = [(1 << i) - 1 for i in range(0, 64, 2)]
    crowd = [0x0F0F << 40 | 1 << i | 1 << j for i in range(16) for j in range(i)]
    prints = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in chain + crowd], "fingerprint long")
    roots = {r.node: r.root for r in simhash.connected(simhash.close_links(prints)).collect()}
    expected = _groups([(p, p) for p in chain + crowd])
    assert roots == {p: r for p, r in expected.items() if r in chain or r in crowd}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d", 1), (7, "a b c d", 2), (7, "a b c d", 3), (None, None, 4)],
                                 "doc_id long, text string, component_id int")
    rows = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.component_id or 0, r["first"]) for r in rows) == [(0, True), (7, False), (7, False), (7, True)]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_clashing_columns_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", "y"), (2, "a b c", "x", "y")], "doc_id long, text string, fingerprint string, First string")
    found = simhash.near_duplicate_groups(docs)
    assert found.columns == ["doc_id", "text", "fingerprint", "component_id", "first"]
    assert {r.fingerprint for r in found.collect()} == {_fingerprint("a b c") - (_fingerprint("a b c") >> 63 << 64)}
