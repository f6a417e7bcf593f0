"""Relational building blocks, delimited text and SQL over named tables."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from gale.functions.json import decode_json
from gale.operators.features import assemble_features
from gale.operators.relational import (count_where, distinct_keys, filter_equal, filter_range,
                                       frequent_values, join_tags, limit_rows, project, sort_rows)
from gale.sources.text import read_delimited, run_sql


def test_filters_and_projection(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 10.0), (3, None), (4, 7.5)], "id int, v double")
    assert sorted(r.id for r in filter_range(df, "v", 5, 10).collect()) == [4]
    assert [r.id for r in filter_equal(df, "id", 2).collect()] == [2]
    assert project(df, ["v", "id"], ["a", "b"]).columns == ["a", "b"]
    assert count_where(df, F.col("v").isNull()).first()[0] == 1


def test_counts_sorts_and_keys(spark):
    df = spark.createDataFrame([("a",)] * 12 + [("b",)] * 11 + [(None,)] * 15 + [("c",)] * 3, "t string")
    rows = frequent_values(df, "t", more_than=10).collect()
    assert [(r.t, r["count"]) for r in rows] == [("b", 11), ("a", 12), (None, 15)]
    assert [r.t for r in distinct_keys(df.where("t IS NOT NULL"), "t").collect()] == ["a", "b", "c"]
    ages = spark.createDataFrame([(i, 50 - i) for i in range(40)], "id int, age int")
    assert [r.age for r in sort_rows(ages, "age", 3).collect()] == [11, 12, 13]
    assert limit_rows(ages, 5).count() == 5


def test_join_multiplies_repeats(spark):
    items = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "id int, v string")
    tags = spark.createDataFrame([(" 001", "php"), ("2", "sql"), ("q2", "bad"), ("2", "sql")], "tid string, tag string")
    joined = join_tags(items, tags, "id", F.trim("tid").try_cast("int"))
    assert sorted((r.id, r.tag) for r in joined.collect()) == [(1, "php"), (1, "php"), (2, "sql"), (2, "sql")]


def test_read_delimited_sets_bad_lines_aside(spark, scratch_dir):
    path = os.path.join(scratch_dir, "users.txt")
    # Made-up user lines, some malformed on purpose.
    with open(path, "w") as f:
        f.write("1|24|M|tech|85711\n2|3x|F|other|01234\n3|53|F\n4|33|M|writer|9|extra\n|1|M|a|b\n")
    schema = StructType([StructField("user_id", IntegerType()), StructField("age", IntegerType()),
                         StructField("gender", StringType()), StructField("occupation", StringType()),
                         StructField("zip", StringType())])
    rows, bad = read_delimited(spark, path, schema)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 24, "M", "tech", "85711"), (4, 33, "M", "writer", "9")]
    assert sorted(r.line for r in bad.collect()) == ["2|3x|F|other|01234", "3|53|F", "|1|M|a|b"]


def test_run_sql_on_named_tables(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    assert run_sql(spark, "SELECT sum(x) AS s FROM nums", nums=a).first().s == 3


def test_decode_json_and_assemble(spark):
    df = spark.createDataFrame([('{"name": "a", "Age": 3}',), ("oops",)], "doc string")
    parsed = df.select(decode_json("doc", "name string, Age int").alias("p")).select("p.*").collect()
    assert tuple(parsed[0]) == ("a", 3) and tuple(parsed[1]) == (None, None)
    vec = assemble_features(spark.createDataFrame([(1.0, 2.0)], "a double, b double"), ["a", "b"])
    assert list(vec.first().features) == [1.0, 2.0]
