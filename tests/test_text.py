"""Tokenisers and hashing against plain-Python statements of the same rules."""

import math
import re

from pyspark.sql import functions as F

from gale.functions.text import regex_tokenize, remove_words, split_words, tokenize
from gale.plans.text import english_stop_words, hashed_counts, tf_idf

# Made-up texts with the awkward cases: padding, doubled separators, tabs, only separators, accents.
TEXTS = [" a  b ", "", "   ", "\t\t", "Hello World", "x\ty\nz\u000bw\fv\rq", "a,b, c", "café Ünïcode",
         "trailing\t ", "  lead", None, "ÀB Cd", "one"]


def jvm_split(text, sep_regex):
    """The JVM's String.split: trailing empty tokens dropped, all-empty gives []."""
    parts = re.split(sep_regex, text)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def _rows(spark, col):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    return {r["id"]: r["out"] for r in df.select("id", col.alias("out")).collect()}


def test_tokenize_matches_jvm_split(spark):
    got = _rows(spark, tokenize("text"))
    for i, t in enumerate(TEXTS):
        expected = None if t is None else jvm_split(t.lower(), r"[ \t\n\x0b\f\r]")
        assert got[i] == expected, t


def test_split_words_on_single_spaces(spark):
    got = _rows(spark, split_words("text"))
    for i, t in enumerate(TEXTS):
        expected = None if t is None else jvm_split(t, " ")
        assert got[i] == expected, t
    assert got[1] == [""] and got[2] == []


def test_regex_tokens_ascii_word_class(spark):
    got = _rows(spark, regex_tokenize("text"))
    for i, t in enumerate(TEXTS):
        expected = None if t is None else [w for w in re.split(r"[^A-Za-z0-9_]", t.lower()) if w]
        assert got[i] == expected, t
    assert got[7] == ["caf", "n", "code"]


def test_stop_words_ignore_case_and_keep_order(spark):
    words = english_stop_words()
    assert len(words) == 181
    df = spark.createDataFrame([(["The", "cat", "and", "THE", "hat", "cat"],), (None,)], "t array<string>")
    out = [r[0] for r in df.select(remove_words("t", words)).collect()]
    assert out == [["cat", "hat", "cat"], None]


def test_hash_buckets_match_known_values(spark):
    docs = spark.createDataFrame([(1, "hi i heard about spark")], "id long, text string")
    got = sorted(r["bucket"] for r in hashed_counts(docs, "id", tokenize("text"), 30).collect())
    assert got == [0, 7, 9, 17, 25]


def test_tfidf_recorded_example(spark):
    docs = spark.createDataFrame([(0, "Hi I heard about Spark"), (1, "I wish Java could use case classes"),
                                  (2, "Logistic regression models are neat"), (3, None)], "id long, text string")
    rows = {(r["id"], r["bucket"]): r["weight"] for r in tf_idf(docs, "id", tokenize("text"), 30).collect()}
    n = 4
    first = {b: w for (d, b), w in rows.items() if d == 0}
    assert set(first) == {0, 7, 9, 17, 25}
    # Buckets 0 and 7 occur only in document 0; 9, 17 and 25 are shared with one other document.
    assert math.isclose(first[0], math.log((n + 1) / 2))
    assert math.isclose(first[9], math.log((n + 1) / 3))


def test_hashed_counts_pool_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a a"), (1, "a"), (2, None)], "id long, text string")
    rows = hashed_counts(docs, "id", tokenize("text"), 1000).collect()
    assert [(r["id"], r["tf"]) for r in rows] == [(1, 3)]
    assert docs.select(F.lit(1)).count() == 3
