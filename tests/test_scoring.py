"""Cluster scoring rules on hand-made profiles."""

import math

import pytest

from gale.operators.scoring import density_scores, distance_scores, flag_clusters

PROFILE = [(1, 0, 1000, [0.0, 0.0, 0.0]), (1, 1, 100, [1.0, 1.0, 0.0]),
           (1, 2, 10, [3.0, 1.0, 0.0]), (1, 3, 500, [0.5, 0.5, 0.0]),
           # A second group with a tie on size and a cluster sharing the dominant centre.
           (2, 5, 7, [1.0, 1.0, 1.0]), (2, 4, 7, [0.0, 0.0, 0.0]), (2, 6, 3, [0.0, 0.0, 0.0])]


@pytest.fixture()
def profile(spark):
    return spark.createDataFrame(PROFILE, "g long, cluster long, size long, center array<double>")


def test_density_worked_example(profile):
    flags = flag_clusters(density_scores(distance_scores(profile, by=["g"])), 1.2, "density", by=["g"])
    rows = {(r["g"], r["cluster"]): r for r in flags.collect()}
    assert math.isclose(rows[(1, 0)]["mean_score"], 1.174743, rel_tol=1e-6)
    assert [c for (g, c), r in rows.items() if g == 1 and r["flagged"]] == [2]
    # Lowest id wins the tie; a cluster on the dominant centre scores 0 and is never flagged.
    assert rows[(2, 4)]["is_dominant"] and rows[(2, 6)]["score"] == 0.0 and rows[(2, 6)]["flagged"] == 0


def test_distance_worked_example(profile):
    d = distance_scores(profile, by=["g"]).withColumnRenamed("distance", "distance")
    flags = flag_clusters(d.withColumn("score", d["distance"]), 0.2, "distance", by=["g"])
    rows = {(r["g"], r["cluster"]): r for r in flags.collect()}
    assert math.isclose(rows[(1, 0)]["mean_score"], 3.125)
    assert sorted(c for (g, c), r in rows.items() if g == 1 and r["flagged"]) == [1, 2]


def test_requested_k_divides_the_mean(profile):
    scored = density_scores(distance_scores(profile, by=["g"]))
    own = {r["cluster"]: r["mean_score"] for r in flag_clusters(scored, 1.0, "density", by=["g"]).collect()}
    wide = {r["cluster"]: r["mean_score"] for r in flag_clusters(scored, 1.0, "density", by=["g"], k=8).collect()}
    assert math.isclose(wide[0], own[0] * 4 / 8)


def test_ten_times_the_sizes_adds_one(spark, profile):
    from pyspark.sql import functions as F
    base = {r["cluster"]: r["score"] for r in density_scores(distance_scores(profile, by=["g"])).collect()}
    big = density_scores(distance_scores(profile.withColumn("size", F.col("size") * 10), by=["g"]))
    for r in big.collect():
        if base[r["cluster"]] != 0.0:
            assert math.isclose(r["score"], base[r["cluster"]] + 1)
