"""Episodes and next readings, against plain loops over each series."""

import datetime as dt
import random

from pyspark.sql import functions as F

from gale.operators.series import episodes, with_next

START = dt.datetime(2026, 3, 1, 23, 50)


def made_up_series(seed=5):
    """Made-up readings: series 1 has most of them, and its runs pass midnight and whole days."""
    rnd, rows = random.Random(seed), []
    for series, count, most in ((1, 900, 40), (2, 60, 900), (3, 1, 1)):
        at, hit = START, True
        for _ in range(count):
            hit = hit if rnd.random() < 0.93 else not hit
            rows.append((series, at, hit))
            at += dt.timedelta(minutes=rnd.randint(1, most))
    rnd.shuffle(rows)
    return rows


def test_episodes_match_a_loop(spark):
    rows, expected = made_up_series(), []
    for series in (1, 2, 3):
        run = []
        for _, at, hit in sorted(r for r in rows if r[0] == series):
            if hit:
                run.append(at)
            elif run:
                expected.append((series, run[0], run[-1], len(run), False))
                run = []
        if run:
            expected.append((series, run[0], run[-1], len(run), True))
    df = spark.createDataFrame(rows, "turbine long, at timestamp_ntz, hit boolean")
    found = sorted(map(tuple, episodes(df, "turbine", "at", F.col("hit")).collect()))
    assert found == sorted(expected)
    assert any(start.date() != end.date() for _, start, end, _, _ in found)


def test_episode_over_days_without_readings(spark):
    # Made-up readings: one run before midnight, one four days later.
    rows = [(1, START, True), (1, START + dt.timedelta(days=4), True), (1, START + dt.timedelta(days=5), False)]
    df = spark.createDataFrame(rows, "turbine long, at timestamp_ntz, hit boolean")
    assert [tuple(r) for r in episodes(df, "turbine", "at", F.col("hit")).collect()] == [(1, rows[0][1], rows[1][1], 2, False)]
    assert episodes(df.limit(0), "turbine", "at", F.col("hit")).count() == 0


def test_next_reading_matches_a_loop(spark):
    rows = made_up_series()
    df = spark.createDataFrame(rows, "turbine long, at timestamp_ntz, hit boolean")
    found = {(r["turbine"], r["at"]): r["following"] for r in with_next(df, "turbine", "at", "following").collect()}
    for series in (1, 2, 3):
        times = sorted(at for s, at, _ in rows if s == series)
        assert [found[series, at] for at in times] == [*times[1:], None]


def test_next_readings_compute_their_input_once(spark, scratch_dir):
    # Made-up readings, one repeated, one without a turbine and one without a time.
    rows = [*made_up_series(), (1, START, True), (None, START, True), (2, None, True)]
    spark.createDataFrame(rows, "turbine long, at timestamp_ntz, hit boolean").write.parquet(f"{scratch_dir}/rows")
    unique = spark.read.parquet(f"{scratch_dir}/rows").groupBy("turbine", "at").agg(F.max("hit").alias("hit")).where("hit IS NOT NULL")
    following = with_next(unique, "turbine", "at", "following")
    found = {(r["turbine"], r["at"]) for r in following.collect()}
    assert found == {r[:2] for r in rows if None not in r}
    plan = following._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
