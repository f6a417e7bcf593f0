"""CSV sources and sinks: positional reads, per-key folders, single-file export."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from conftest import data_root
from gale.plans.submission import LABEL_SCHEMA, anomaly_submission_parts, merge_label_shards, read_submission
from gale.sources.csv import (export_csv_parts, export_single_csv, read_csv_positional, read_csv_shards, read_exact_csv,
                              write_csv, write_csv_by_key)
from gale.sources.telemetry import read_raw_readings


def test_positional_read_ignores_header_names(spark, scratch_dir):
    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w") as f:
        f.write("c1,c2,c3\n1, padded ,x\n2,,\"q,uoted\"\n")
    rows = read_csv_positional(spark, path, ["a", "b", "c"]).collect()
    assert [tuple(r) for r in rows] == [("1", " padded ", "x"), ("2", None, "q,uoted")]


def test_quotes_and_backslashes_survive(spark, scratch_dir):
    path = os.path.join(scratch_dir, "quotes.csv")
    with open(path, "w") as f:
        f.write('c1,c2\n"say ""hi"", ok",a\\b\n"x,""y""","\\"\n')
    rows = [tuple(r) for r in read_csv_positional(spark, path, ["a", "b"]).collect()]
    assert rows == [('say "hi", ok', "a\\b"), ('x,"y"', "\\")]
    write_csv(spark.createDataFrame(rows, "a string, b string"), os.path.join(scratch_dir, "again"))
    again = read_csv_positional(spark, os.path.join(scratch_dir, "again"), ["a", "b"], header=False)
    assert sorted(map(tuple, again.collect())) == sorted(rows)


def test_export_in_parts(spark, scratch_dir):
    df = spark.range(50).repartition(4)
    path = export_csv_parts(df, scratch_dir, now=dt.datetime(2026, 3, 4, 5, 6))
    assert os.path.basename(path) == "sub_2026-03-04-05-06"
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    assert spark.read.option("header", "true").csv(path).count() == 50


def test_per_key_folders_replace_only_present_keys(spark, scratch_dir):
    root = os.path.join(scratch_dir, "shards")
    schema = StructType([StructField("turbine_id", LongType()), StructField("reading_time", StringType()),
                         StructField("label", IntegerType())])
    write_csv_by_key(spark.createDataFrame([(1, "t1", 0), (2, "t2", 1), (2, "t2", 1)], schema), root, "turbine_id")
    write_csv_by_key(spark.createDataFrame([(2, "t3", 0)], schema), root, "turbine_id")
    # A marker file that is not CSV must be ignored by the merge.
    with open(os.path.join(root, "turbine_id_part=1", "notes.txt"), "w") as f:
        f.write("9,not,a row\n")
    rows = sorted(tuple(r) for r in read_csv_shards(spark, root, schema, "turbine_id").collect())
    assert rows == [(1, "t1", 0), (2, "t3", 0)]
    only = read_csv_shards(spark, root, schema, "turbine_id", keys=[1]).collect()
    assert [tuple(r) for r in only] == [(1, "t1", 0)]


def test_single_csv_export(spark, scratch_dir):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(50)], "id long, t string").repartition(4)
    path = export_single_csv(df, scratch_dir, now=dt.datetime(2026, 3, 4, 5, 6))
    assert os.path.basename(path) == "sub_2026-03-04-05-06.csv"
    lines = open(path).read().splitlines()
    assert lines[0] == "id,t" and len(lines) == 51


# Made-up texts with everything that CSV writes in a special way.
ODD_TEXTS = ["a\nb", "c\rd", "e\r\nf", "", None, 'say "hi", ok', "\\", " padded ", "\n", '"', "\\N", "turbine_id"]


def test_every_text_survives_all_writers(spark, scratch_dir):
    rows = [(i % 3, text, None if i % 4 else i % 2) for i, text in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, LABEL_SCHEMA).repartition(3)
    same = lambda found: sorted(map(tuple, found.collect()), key=repr) == sorted(rows, key=repr)
    write_csv(df, os.path.join(scratch_dir, "plain"))
    assert same(read_exact_csv(spark, os.path.join(scratch_dir, "plain"), LABEL_SCHEMA))
    assert same(read_submission(spark, export_csv_parts(df, scratch_dir)))
    write_csv_by_key(df, os.path.join(scratch_dir, "shards"), "turbine_id")
    merged, path = merge_label_shards(spark, os.path.join(scratch_dir, "shards"), scratch_dir)
    assert same(merged) and same(read_submission(spark, path))


def test_positional_read_keeps_line_breaks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "breaks")
    write_csv(spark.createDataFrame([("a\nb", "x"), ("c\rd", "")], "a string, b string"), path, header=True)
    assert sorted(map(tuple, read_csv_positional(spark, path, ["k", "l"]).collect())) == [("a\nb", "x"), ("c\rd", None)]


def test_submission_in_parts_holds_every_reading(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    found = anomaly_submission_parts(spark, data_dir, scratch_dir)
    raw = read_raw_readings(spark, data_dir).select("turbine_id", "reading_time")
    assert found.select("turbine_id", "reading_time").exceptAll(raw).isEmpty() and found.count() == raw.count()
    assert {r[0] for r in found.select("label").distinct().collect()} == {0, 1, None}
    folder, = os.listdir(scratch_dir)
    assert dt.datetime.strptime(folder, "sub_%Y-%m-%d-%H-%M")
    for part in found.select(F.input_file_name().alias("f")).distinct().collect():
        assert open(part["f"].removeprefix("file://")).readline() == "turbine_id,reading_time,label\n"
