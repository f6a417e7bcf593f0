"""Anomaly labelling jobs: one label per reading, and labels that follow from the clusters."""

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from gale.plans import anomaly, grid, upsert
from gale.plans.upsert import current_table, telemetry_incremental_upsert, upsert_daily
from gale.sources.telemetry import read_raw_readings


def test_global_labels_follow_the_clusters(spark, scratch_dir):
    d = os.path.join(data_root(), "odd")
    raw = read_raw_readings(spark, d)
    fit = anomaly.fit_clusters(raw, 48, per_turbine=False)
    flags = anomaly.cluster_flags(fit, 48, 1.0, "density").collect()
    assert len(flags) <= 48
    dominant = [r for r in flags if r["is_dominant"]]
    assert len(dominant) == 1 and dominant[0]["flagged"] == 0
    labels = anomaly.anomaly_labels_global(spark, d, out_dir=os.path.join(scratch_dir, "labels"))
    assert labels.count() == raw.count()
    unfitted = raw.where(F.col("wind_speed").isNull() | F.col("power").isNull()).count()
    assert labels.where(F.col("label").isNull()).count() >= unfitted
    flagged_rows = sum(r["size"] for r in flags if r["flagged"])
    assert labels.where(F.col("label") == 1).count() == flagged_rows
    written = spark.read.csv(os.path.join(scratch_dir, "labels")).count()
    assert written == raw.count()


def test_per_turbine_labels_are_independent(spark, scratch_dir):
    d = os.path.join(data_root(), "sf0.001")
    raw = read_raw_readings(spark, d)
    one = raw.where(F.col("turbine_id") == 1)
    fit_all = anomaly.fit_clusters(raw, 12, per_turbine=True)
    fit_one = anomaly.fit_clusters(one, 12, per_turbine=True)
    a = sorted(r["size"] for r in fit_all.clusters.where("turbine_id = 1").collect())
    b = sorted(r["size"] for r in fit_one.clusters.collect())
    assert a == b
    sizes = fit_all.clusters.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("n")).collect()
    assert all(r["n"] <= 12 for r in sizes)


def test_density_labels_follow_the_clusters(spark, scratch_dir):
    d = os.path.join(data_root(), "sf0.001")
    raw = read_raw_readings(spark, d)
    fit = anomaly.fit_clusters(raw, 12, per_turbine=True)
    sizes = {}
    for r in fit.clusters.collect():
        sizes.setdefault(r["turbine_id"], []).append((-r["size"], r["cluster"], r["center"]))
    expected = {}
    for turbine, clusters in sizes.items():
        clusters.sort()
        apart = [sum((a - b) ** 2 for a, b in zip(c[2], clusters[0][2])) for c in clusters]
        scores = [math.log10(-c[0] / far) if far > 0 else 0.0 for c, far in zip(clusters, apart)]
        limit = sum(scores) / 12 * 1.2
        expected[turbine] = sum(-c[0] for c, far, score in zip(clusters, apart, scores) if far > 0 and score < limit)
    labels = anomaly.anomaly_labels_by_density(spark, d, out_dir=scratch_dir)
    found = labels.where("label is not null").groupBy("turbine_id").agg(F.sum("label").alias("n")).collect()
    assert {r["turbine_id"]: r["n"] for r in found} == expected


def test_methods_are_compared_on_the_same_readings(spark, scratch_dir):
    d = os.path.join(data_root(), "sf0.001")
    found = {r["turbine_id"]: tuple(r)[1:] for r in anomaly.anomaly_method_comparison(spark, d, scratch_dir).collect()}
    kept = spark.read.parquet(os.path.join(scratch_dir, "labels")).collect()
    assert len(kept) == read_raw_readings(spark, d).count()
    expected = {}
    for r in kept:
        labels = tuple(r)[2:]
        if labels[0] is None:
            assert labels == (None, None, None)
            continue
        counts = expected.setdefault(r["turbine_id"], [0] * 6)
        for i, n in enumerate([1, *labels, min(labels), max(labels)]):
            counts[i] += n
    assert found == {turbine: tuple(counts) for turbine, counts in expected.items()}
    flagged = anomaly.density_labels(read_raw_readings(spark, d)).where("label = 1").count()
    assert sum(counts[2] for counts in expected.values()) == flagged


def test_ratio_sweep_is_monotone(spark):
    d = os.path.join(data_root(), "sf0.001")
    rows = sorted(anomaly.anomaly_ratio_sweep(spark, d).collect(), key=lambda r: r["ratio"])
    assert [r["ratio"] for r in rows] == [1.0, 1.2, 1.3, 1.5]
    flagged = [r["flagged"] for r in rows]
    assert any(flagged) and flagged in (sorted(flagged), sorted(flagged, reverse=True))


def test_cost_sweep_within_bounds(spark):
    d = os.path.join(data_root(), "sf0.001")
    rows = anomaly.kmeans_cost_sweep(spark, d).collect()
    assert [r["k"] for r in rows] == list(range(4, 21, 2))
    scaled = anomaly.scaled_features_global(spark, d)
    total = scaled.agg(*[F.var_samp(c) * (F.count(F.lit(1)) - 1) for c in
                         ("scaled_wind", "scaled_power", "scaled_rotor")]).first()
    assert all(0 <= r["cost"] <= sum(total) * (1 + 1e-9) for r in rows)


def test_grid_labels_leave_dominant_cells_clear(spark):
    d = os.path.join(data_root(), "odd")
    flags = grid.grid_flags_density(spark, d)
    dom = grid.grid_dominant_clusters(spark, d)
    joined = flags.join(dom.select("turbine_id", F.col("dominant").alias("cluster")), ["turbine_id", "cluster"])
    assert joined.where(F.col("flagged") == 1).count() == 0


def test_upsert_is_independent_of_batching(spark, scratch_dir):
    d = os.path.join(data_root(), "odd")
    daily = telemetry_incremental_upsert(spark, d, out_dir=os.path.join(scratch_dir, "a"), days_per_commit=200)
    whole = telemetry_incremental_upsert(spark, d, out_dir=os.path.join(scratch_dir, "b"), days_per_commit=10000)
    assert sorted(map(tuple, daily.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    # A rerun applies nothing new and changes nothing.
    upsert_daily(spark, read_raw_readings(spark, d), os.path.join(scratch_dir, "a"), 200)
    again = current_table(spark, os.path.join(scratch_dir, "a"))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, daily.collect()), key=repr)


def test_a_stopped_upsert_changes_nothing(spark, scratch_dir, monkeypatch):
    raw = read_raw_readings(spark, os.path.join(data_root(), "odd"))
    days = sorted(r[0] for r in raw.select(F.to_date("received_at")).distinct().collect())[:4]
    some = raw.where(F.to_date("received_at").isin(days))
    rows = lambda table: sorted(map(tuple, current_table(spark, os.path.join(scratch_dir, table)).collect()), key=repr)
    upsert_daily(spark, some.where(F.to_date("received_at") < days[2]), os.path.join(scratch_dir, "a"))
    before = rows("a")

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch:
        patch.setattr(upsert, "commit_batch", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert_daily(spark, some, os.path.join(scratch_dir, "a"))
    assert before and rows("a") == before
    upsert_daily(spark, some, os.path.join(scratch_dir, "a"))
    upsert_daily(spark, some, os.path.join(scratch_dir, "b"), days_per_commit=4)
    assert rows("a") == rows("b") != before


def test_distance_counts_match_labels(spark, scratch_dir):
    d = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch_dir, "dist")
    labels = anomaly.anomaly_labels_by_distance(spark, d, out_dir=out)
    counts = {r["turbine_id"]: r["anomalies"] for r in spark.read.parquet(f"{out}/anomaly_counts").collect()}
    ones = {r["turbine_id"]: r["n"] for r in labels.where("label = 1").groupBy("turbine_id")
            .agg(F.count(F.lit(1)).alias("n")).collect()}
    turbines = {r["turbine_id"] for r in read_raw_readings(spark, d).select("turbine_id").distinct().collect()}
    assert counts == {t: ones.get(t, 0) for t in turbines}
    folders = [p for p in os.listdir(f"{out}/labels") if p.startswith("turbine_id_part=")]
    assert len(folders) == labels.select("turbine_id").distinct().count()


def test_an_upsert_reads_each_reading_for_its_own_commit_only(spark, scratch_dir, monkeypatch):
    # Made-up readings, one a day, in one file.
    raw = spark.range(6).selectExpr("id AS turbine_id", "'2025-01-01 00:00:00' AS reading_time", "'1' AS wind_speed", "'2' AS power",
                                    "'3' AS rotor_speed", "timestamp_ntz'2025-01-01 10:00:00' + make_dt_interval(CAST(id AS int)) AS received_at")
    raw.coalesce(1).write.parquet(os.path.join(scratch_dir, "raw"))
    found, merge = [], upsert.upsert_batches

    def watched(spark, table_dir, rows, days):
        found.append(sorted(r[0] for r in rows.select("turbine_id").collect()))
        assert not set(rows.inputFiles()) & set(raw_files)
        merge(spark, table_dir, rows, days)
    monkeypatch.setattr(upsert, "upsert_batches", watched)
    stored = spark.read.parquet(os.path.join(scratch_dir, "raw"))
    raw_files = stored.inputFiles()
    upsert_daily(spark, stored, os.path.join(scratch_dir, "table"), days_per_commit=2)
    assert found == [[0, 1], [2, 3], [4, 5]]
    assert current_table(spark, os.path.join(scratch_dir, "table")).count() == 6


def test_an_upsert_finds_the_months_of_stored_readings_by_their_folders(spark, scratch_dir):
    # Made-up readings: the second day corrects the first one's month, the third has none with a time.
    rows = [(1, "2025-01-31 10:00:00", "1", 1), (1, "2025-01-31 10:00:00", "2", 2), (1, "2025-02-01 00:00:00", None, 2),
            (None, "2025-02-01 00:00:00", "3", 2), (2, "no time", "4", 3), (2, None, "5", 3)]
    raw = (spark.createDataFrame(rows, "turbine_id long, reading_time string, wind_speed string, day int")
           .selectExpr("turbine_id", "reading_time", "wind_speed", "'1' power", "string(null) rotor_speed", "make_timestamp_ntz(2025, 2, day, 0, 0, 0) received_at"))
    raw.coalesce(1).write.parquet(os.path.join(scratch_dir, "raw"))
    found, merge = [], upsert.upsert_batches

    def watched(spark, table_dir, rows, days):
        tracker = spark.sparkContext.statusTracker()
        spark.sparkContext.setJobGroup(f"months {scratch_dir} {len(found)}", "finding months")
        months = upsert.touched_months(rows)
        jobs = tracker.getJobIdsForGroup(f"months {scratch_dir} {len(found)}")
        spark.sparkContext.setJobGroup("merge", "merging")
        found.append(([m.isoformat() for m in months], len(jobs) if months else 0))
        # The same rows in memory have the same months.
        assert sorted(upsert.touched_months(spark.createDataFrame(rows.collect(), rows.schema))) == months
        merge(spark, table_dir, rows, days)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(upsert, "upsert_batches", watched)
        upsert_daily(spark, spark.read.parquet(os.path.join(scratch_dir, "raw")), os.path.join(scratch_dir, "table"))
    assert found == [(["2025-01-01"], 0), (["2025-01-01", "2025-02-01"], 0), ([], 0)]
    table = current_table(spark, os.path.join(scratch_dir, "table"))
    assert {(r["turbine_id"], r["reading_ts"].isoformat(), r["wind_speed"]) for r in table.collect()} == {
        (1, "2025-01-31T10:00:00", 2.0), (1, "2025-02-01T00:00:00", None), (None, "2025-02-01T00:00:00", 3.0)}
