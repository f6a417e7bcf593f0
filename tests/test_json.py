"""Strict JSON decoding and canonical encoding."""

import json

from pyspark.sql import functions as F

from gale.functions.json import encode_json
from gale.plans.profiles import decode_profiles

# Made-up person records, including malformed and wrongly typed ones.
DOCS = [
    ('{"name": "Ana", "Age": 30, "no": 5}', ("Ana", 30, 5)),
    ('  {"no": 7, "name": "Bo"}  ', ("Bo", None, 7)),
    ('{"Name": "x", "age": 3, "No": 1}', (None, None, None)),
    ('{"name": 5, "Age": "20", "no": 1.5}', (None, None, None)),
    ('{"name": null, "Age": 20.5, "no": 9}', (None, None, 9)),
    ('{"name": "Big", "Age": 3000000000, "no": 99999999999999999999}', ("Big", None, None)),
    ("[]", (None, None, None)),
    ('{"name": "a", "Age": 3} junk', (None, None, None)),
    ('{"name": "a"}, {"name": "b"}', (None, None, None)),
    ('{"name": "a"}]', (None, None, None)),
    ("", (None, None, None)),
    ("not json", (None, None, None)),
    ('{"name": "trunc', (None, None, None)),
    (None, (None, None, None)),
    ('{"name": "Zoë", "Age": -1, "no": -2, "extra": [1, {"a": 2}]}', ("Zoë", -1, -2)),
]


def test_decode_is_strict(spark):
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(DOCS)], "record_id long, doc string")
    got = {r["record_id"]: (r["name"], r["Age"], r["no"]) for r in decode_profiles(df).collect()}
    for i, (_, expected) in enumerate(DOCS):
        assert got[i] == expected, DOCS[i][0]


def test_encode_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([("a", None, 3)], "name string, Age int, no long")
    text = df.select(encode_json("name", "Age", "no").alias("j")).first()["j"]
    assert list(json.loads(text).items()) == [("name", "a"), ("Age", None), ("no", 3)]


def test_round_trip(spark):
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(DOCS)], "record_id long, doc string")
    decoded = decode_profiles(df)
    again = decode_profiles(decoded.select("record_id", encode_json("name", "Age", "no").alias("doc")))
    assert sorted(decoded.collect()) == sorted(again.collect())
    assert again.where(F.col("record_id") == 0).first()["name"] == "Ana"
