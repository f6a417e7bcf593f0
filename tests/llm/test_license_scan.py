"""License scans against a comparison of every block with every template, and of every place with every phrase."""

import os
import random
import re

from gale.llm import license_scan


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text, templates, containment):
    words = _words(text)
    places = [(at, label) for at in range(len(words)) for phrase, label in license_scan.PHRASES.items()
              if words[at:at + len(phrase.split())] == phrase.split()]
    notices = []
    for start in range(0, len(words), 32):
        for label, template in templates:
            wanted = set(_words(template))
            share = len(wanted & set(words[start:start + 64])) / len(wanted)
            if share >= containment:
                notices.append((start, label, share))
    return len(words), places, sorted(notices)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice("abcdefghijkl") for _ in range(n))
    for containment in (0.5, 0.85, 1.0):
        templates = [(f"t{i}", some(rng.randrange(1, 33))) for i in range(12)] + [("same", "a b c"), ("same", "C, b, a")]
        texts = [None, "", "-", "x" * 100_000, "MIT License, mit\nlicense cc by-sa", "GNU General\n Public  License MIT", "é " * 3000]
        texts += [some(rng.choice([1, 5, 31, 32, 33, 64, 65, 200])) for _ in range(60)]
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x")], "doc_id long, text string, places string")
        rows = license_scan.scan_licenses(docs, templates=templates, containment=containment).collect()
        assert len(rows) == len(texts) + 1
        for r in rows:
            notices = sorted((n.word, n.label, n.share) for n in r.notices)
            assert (r.n_words, [(p.word, p.label) for p in r.places], notices) == _expected(r.text, templates, containment)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_notices_in_other_words(spark):
    # Made-up wordings of license notices, and texts without one.
    texts = {
        "Permission is granted hereby, free of charge, to any person who obtains a copy of this software and\n"
        "associated documentation files, to deal in the Software without any restriction": ["mit"],
        "you can share it under the terms of the\nGNU Lesser\n * General Public License": ["lgpl"],
        "Redistribution and use, in binary and source forms, with or without modification, is permitted provided that "
        "the following conditions are met": ["bsd"],
        "You need a license to drive in the public domain of the general.": [],
        "The software is free of charge and everyone is permitted to copy the following files.": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in license_scan.scan_licenses(docs).collect():
        assert sorted({n.label for n in r.notices}) == texts[r.text] and not r.places


def test_licenses_of_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = license_scan.document_licenses(spark, path).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()}
    assert sorted(r.doc_id for r in rows) == sorted(texts) and any(r.n_base for r in rows)
    for r in rows:
        n, places, notices = _expected(texts[r.doc_id], license_scan.TEMPLATES, license_scan.CONTAINMENT)
        starts, named = [at for at, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n, len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(named)) and r.labels == ",".join(sorted(named | {label for _, label, _ in notices}))
        assert r.score == (1 if places else max((share for *_, share in notices), default=0))
