"""Streams stop and restart without losing or repeating output."""

import datetime as dt
import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_root
from gale.plans.telemetry import telemetry_ingest
from gale.streaming.commit import commit_batch
from gale.streaming.hourly import read_hours, run_hourly_stream
from gale.streaming.lines import ingest_lines, stream_text_files
from gale.streaming.telemetry import read_ingested, run_telemetry_stream
from gale.streaming.word_counts import count_words, read_word_counts, run_word_count_stream, words_by_line


def _split_table(src: str, dst_dir: str, parts: int) -> list:
    """Copy a table into ``parts`` files, in row order, returning their paths."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_word_counts_survive_restart_disorder_and_redelivery(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001", "stream_lines.parquet")
    staged = os.path.join(scratch_dir, "staged")
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = _split_table(src, staged, 4)
    schema = spark.read.parquet(src).schema
    out = os.path.join(scratch_dir, "out")

    def run():
        lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        run_word_count_stream(lines, out, trigger={"availableNow": True}).awaitTermination()

    # Newest lines first, one file per micro-batch, and the first file delivered again in a later batch.
    for f in reversed(files):
        shutil.copy(f, inbox)
        run()
    shutil.copy(files[-1], os.path.join(inbox, "again.parquet"))
    run()
    run()  # nothing new: no batch is written twice
    got = {(r["batch_start"], r["word"]): r["count"] for r in read_word_counts(spark, out).collect()}
    lines = spark.read.parquet(src)
    expected = {(r["batch_start"], r["word"]): r["count"] for r in count_words(words_by_line(lines)).collect()}
    assert got == expected
    # One day's counts come from the folders of that day alone.
    day = min(start.date() for start, _ in expected)
    one = read_word_counts(spark, out, [day])
    assert {(r["batch_start"], r["word"]): r["count"] for r in one.collect()} == {k: v for k, v in expected.items() if k[0].date() == day}
    assert all(f"day={day}" in f for f in one.inputFiles())


def test_text_lines_are_numbered_once_and_counted(spark, scratch_dir):
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    os.makedirs(inbox)
    # Made-up lines, with all three kinds of line end.
    files = [b"one two\ntwo\n\none two\n", b"three\rfour\r\n five \n", b"six"]
    lines, before = [], {}
    for i, content in enumerate(files):
        with open(os.path.join(inbox, f"{i}.txt"), "wb") as f:
            f.write(content)
        lines += [["one two", "two", "", "one two"], ["three", "four", " five "], ["six"]][i]
        # Each call starts anew from the saved progress.
        rows = ingest_lines(stream_text_files(spark, inbox), out).collect()
        assert Counter(r["line"] for r in rows) == Counter(lines)
        ids = {r["line_id"]: (r["arrived_at"], r["line"]) for r in rows}
        assert len(ids) == len(rows) and before.items() <= ids.items()
        before = ids
    words = Counter()
    for r in read_word_counts(spark, os.path.join(out, "counts")).collect():
        words[r["word"]] += r["count"]
    assert words == Counter(w for line in lines for w in (line.rstrip(" ").split(" ")))


def test_hours_follow_late_corrections(spark, scratch_dir):
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    # Made-up readings: the last batch corrects the first, redelivers a row and adds a missing measure.
    batches = [[(1, "2026-03-01 10:00:00", "4", 1), (1, "2026-03-01 10:10:00", "6", 1), (2, "2026-03-02 10:00:00", "5", 1)],
               [(1, "2026-03-01 10:10:00", "8", 9), (1, "2026-03-01 10:00:00", "4", 1), (1, "2026-03-01 10:20:00", "-9999", 2)]]
    hour, published = dt.datetime(2026, 3, 1, 10), []
    for rows in batches:
        (spark.createDataFrame(rows, "turbine_id long, reading_time string, wind_speed string, day int").coalesce(1)
         .selectExpr("turbine_id", "reading_time", "wind_speed", "'1' power", "string(null) rotor_speed",
                     "make_timestamp_ntz(2026, 3, day, 0, 0, 0) received_at").write.mode("append").parquet(inbox))
        raw = spark.readStream.schema(spark.read.parquet(inbox).schema).parquet(inbox)
        run_hourly_stream(raw, out, {"availableNow": True}).awaitTermination()
        published.append({(r["turbine_id"], r["hour"]): tuple(r)[2:] for r in read_hours(spark, out).collect()})
    assert published[0][1, hour] == (2, 5.0, 1.0, None) and published[1][1, hour] == (3, 6.0, 1.0, None)
    assert published[0][2, hour + dt.timedelta(days=1)] == published[1][2, hour + dt.timedelta(days=1)] == (1, 5.0, 1.0, None)


def test_telemetry_stream_equals_batch_after_restart(spark, scratch_dir):
    src = os.path.join(data_root(), "sf0.001", "turbine_readings.parquet")
    staged = os.path.join(scratch_dir, "staged")
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(staged)
    os.makedirs(inbox)
    files = _split_table(src, staged, 3)
    schema = spark.read.parquet(src).schema
    out = os.path.join(scratch_dir, "out")
    for i, f in enumerate(files):
        shutil.copy(f, inbox)
        raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        run_telemetry_stream(raw, out, trigger={"availableNow": True}).awaitTermination()
    streamed = sorted(map(tuple, read_ingested(spark, out).collect()), key=repr)
    batch = sorted(map(tuple, telemetry_ingest(spark, os.path.join(data_root(), "sf0.001"),
                                               os.path.join(scratch_dir, "batch")).collect()), key=repr)
    assert streamed == batch
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantined == sum(1 for r in batch if not r[-1])


def test_commit_batch_writes_once(spark, scratch_dir):
    root = os.path.join(scratch_dir, "t")
    df = spark.range(5).withColumn("v", F.lit(1))
    assert commit_batch(df, root, 0)
    assert not commit_batch(df, root, 0)
    assert spark.read.parquet(root).count() == 5
