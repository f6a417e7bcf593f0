"""Cluster scoring on fixed grid cells, an exactly checkable stand-in for fitted clusters.

Each fitted reading (all three measures parse) falls in the cell
``floor(wind / 2) * 1000 + floor(power / 500)`` of its turbine.  The cells
then go through the same profile, dominant-cluster, distance, density,
flag, label and cost operators as the fitted clusters of
``gale.plans.anomaly``, so those operators are tested on known clusters.

Only the profile step reads rows: per-turbine deviations and per-cell sums
are both partial aggregations.  A cell centre is the member mean of scaled
values, i.e. the mean of raw values over the turbine's deviation, so rows
are never joined back for it.  Scoring runs on the profile (cells per
turbine) with windows partitioned by turbine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.operators.scoring import (anomaly_counts, density_scores, distance_scores,
                                    dominant_clusters, flag_clusters)
from gale.plans.telemetry import PARSED_READINGS_SQL, fitted_readings
from gale.session import join_checked
from gale.functions.parsing import parse_decimal
from gale.sources.telemetry import MEASURES, read_raw_readings

BY = ["turbine_id"]


def grid_cell(wind: F.Column, power: F.Column) -> F.Column:
    """The stand-in cluster id of a reading, from unscaled wind speed and power."""
    return (F.floor(wind / 2) * 1000 + F.floor(power / 500)).cast("long")


def _safe_scale(x: F.Column, s: F.Column) -> F.Column:
    return F.when(s.isNull() | (s == 0) | F.isnan(s), F.lit(0.0)).otherwise(x / s)


def turbine_deviations(fitted: DataFrame) -> DataFrame:
    """Per turbine sample deviation of each measure over its fitted rows."""
    return fitted.groupBy(*BY).agg(*[F.stddev_samp(m).alias(f"_s_{m}") for m in MEASURES])


def grid_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and scaled centre of each (turbine, cell)."""
    fitted = fitted_readings(spark, data_dir)
    sums = (fitted.withColumn("cluster", grid_cell(F.col("wind_speed"), F.col("power")))
            .groupBy(*BY, "cluster")
            .agg(F.count(F.lit(1)).alias("size"), *[F.avg(m).alias(f"_m_{m}") for m in MEASURES]))
    prof = join_checked(sums, turbine_deviations(fitted), on=BY)
    return prof.select(*BY, "cluster", "size",
                       F.array(*[_safe_scale(F.col(f"_m_{m}"), F.col(f"_s_{m}")) for m in MEASURES])
                       .alias("center"))


def grid_dominant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest cell per turbine (lowest id on ties), its size and the turbine's cell count."""
    return dominant_clusters(grid_cluster_profile(spark, data_dir), by=BY).select(
        *BY, "dominant", "size", "k")


def _distances(spark, data_dir) -> DataFrame:
    return distance_scores(grid_cluster_profile(spark, data_dir), by=BY)


def grid_distance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distance of every cell centre to its turbine's dominant centre."""
    return _distances(spark, data_dir).select(*BY, "cluster", "size", "distance", "is_dominant")


def grid_density_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10(size / distance) per cell; 0 for the dominant cell and cells sharing its centre."""
    return density_scores(_distances(spark, data_dir)).select(*BY, "cluster", "size", "distance", "score")


def _density_flags(spark, data_dir, ratio: float) -> DataFrame:
    return flag_clusters(density_scores(_distances(spark, data_dir)), ratio, "density", by=BY)


def _distance_flags(spark, data_dir, ratio: float) -> DataFrame:
    d = _distances(spark, data_dir).withColumn("score", F.col("distance"))
    return flag_clusters(d, ratio, "distance", by=BY)


def grid_flags_density(spark: SparkSession, data_dir: str, ratio: float = 1.2) -> DataFrame:
    """Cells whose density score is below ``ratio`` times the turbine's mean score."""
    return _density_flags(spark, data_dir, ratio).select(
        *BY, "cluster", "size", "score", "mean_score", "flagged")


def grid_flags_distance(spark: SparkSession, data_dir: str, ratio: float = 0.2) -> DataFrame:
    """Cells whose distance exceeds ``ratio`` times the turbine's mean distance."""
    return _distance_flags(spark, data_dir, ratio).select(
        *BY, "cluster", "size", "distance", "mean_score", "flagged")


def grid_labels(spark: SparkSession, data_dir: str, ratio: float = 1.2) -> DataFrame:
    """Every reading labelled with its cell's density flag; unfitted readings get null."""
    raw = read_raw_readings(spark, data_dir)
    w, p, r = (parse_decimal(m) for m in MEASURES)
    cell = F.when(w.isNotNull() & p.isNotNull() & r.isNotNull(), grid_cell(w, p))
    rows = raw.select("turbine_id", "reading_time", cell.alias("cluster"))
    flags = _density_flags(spark, data_dir, ratio).select(*BY, "cluster", F.col("flagged").alias("label"))
    labelled = join_checked(rows, flags, on=BY + ["cluster"], how="left")
    return labelled.select("turbine_id", "reading_time", F.col("label").cast("int"))


def grid_anomaly_counts(spark: SparkSession, data_dir: str, ratio: float = 0.2) -> DataFrame:
    """Per turbine: fitted rows, cells flagged by the distance rule and rows in them."""
    return anomaly_counts(_distance_flags(spark, data_dir, ratio), by=BY).select(
        *BY, F.col("fitted").cast("long"), "flagged_clusters", "anomalies")


def grid_clustering_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine: cell count and the sum of squared distances of rows to their cell centre.

    A cell's sum is its size times the variance of each scaled measure, so no row is joined.
    """
    fitted = fitted_readings(spark, data_dir)
    cells = (fitted.groupBy(*BY, grid_cell(F.col("wind_speed"), F.col("power")).alias("cluster"))
             .agg(*[(F.count(F.lit(1)) * F.var_pop(m)).alias(f"_q_{m}") for m in MEASURES]))
    rows = join_checked(cells, turbine_deviations(fitted), on=BY)
    squares = [_safe_scale(F.col(f"_q_{m}"), F.col(f"_s_{m}") * F.col(f"_s_{m}")) for m in MEASURES]
    return rows.groupBy(*BY).agg(F.count(F.lit(1)).alias("k"), F.sum(squares[0] + squares[1] + squares[2]).alias("cost"))


# DuckDB statement of the grid profile and scores, shared by the SQL constants.
GRID_PROFILE_SQL = f"""
WITH {PARSED_READINGS_SQL},
fitted AS (SELECT * FROM parsed WHERE wind_speed IS NOT NULL AND power IS NOT NULL AND rotor_speed IS NOT NULL),
dev AS (SELECT turbine_id, stddev_samp(wind_speed) AS sw, stddev_samp(power) AS sp, stddev_samp(rotor_speed) AS sr
        FROM fitted GROUP BY turbine_id),
scaled AS (
  SELECT f.turbine_id, f.reading_time,
    CAST(floor(wind_speed / 2) * 1000 + floor(power / 500) AS BIGINT) AS cluster,
    CASE WHEN sw IS NULL OR sw = 0 OR isnan(sw) THEN 0 ELSE wind_speed / sw END AS xw,
    CASE WHEN sp IS NULL OR sp = 0 OR isnan(sp) THEN 0 ELSE power / sp END AS xp,
    CASE WHEN sr IS NULL OR sr = 0 OR isnan(sr) THEN 0 ELSE rotor_speed / sr END AS xr
  FROM fitted f JOIN dev USING (turbine_id)),
profile AS (SELECT turbine_id, cluster, count(*) AS size, avg(xw) AS cw, avg(xp) AS cp, avg(xr) AS cr
            FROM scaled GROUP BY turbine_id, cluster),
ranked AS (SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY size DESC, cluster) AS rn,
                  count(*) OVER (PARTITION BY turbine_id) AS k FROM profile),
dom AS (SELECT turbine_id, cluster AS dominant, size AS dsize, cw AS dw, cp AS dp, cr AS dr, k FROM ranked WHERE rn = 1),
dist AS (SELECT r.turbine_id, r.cluster, r.size, r.rn = 1 AS is_dominant, d.k,
           CASE WHEN r.rn = 1 THEN 0.0 ELSE (r.cw - d.dw) ** 2 + (r.cp - d.dp) ** 2 + (r.cr - d.dr) ** 2 END AS distance
         FROM ranked r JOIN dom d USING (turbine_id)),
dens AS (SELECT *, CASE WHEN NOT is_dominant AND distance > 0 THEN log10(size / distance) ELSE 0.0 END AS score FROM dist)"""

GRID_CLUSTER_PROFILE_SQL = GRID_PROFILE_SQL + """
SELECT turbine_id, cluster, size, [cw, cp, cr] AS center FROM profile"""

GRID_DOMINANT_CLUSTERS_SQL = GRID_PROFILE_SQL + """
SELECT turbine_id, dominant, dsize AS size, k FROM dom"""

GRID_DISTANCE_SCORES_SQL = GRID_PROFILE_SQL + """
SELECT turbine_id, cluster, size, distance, is_dominant FROM dist"""

GRID_DENSITY_SCORES_SQL = GRID_PROFILE_SQL + """
SELECT turbine_id, cluster, size, distance, score FROM dens"""

GRID_FLAGS_DENSITY_SQL = GRID_PROFILE_SQL + """,
flags AS (SELECT *, sum(score) OVER (PARTITION BY turbine_id) / k AS mean_score FROM dens)
SELECT turbine_id, cluster, size, score, mean_score,
       CASE WHEN NOT is_dominant AND distance > 0 AND score < mean_score * 1.2 THEN 1 ELSE 0 END AS flagged
FROM flags"""

GRID_FLAGS_DISTANCE_SQL = GRID_PROFILE_SQL + """,
flags AS (SELECT *, sum(distance) OVER (PARTITION BY turbine_id) / k AS mean_score FROM dist)
SELECT turbine_id, cluster, size, distance, mean_score,
       CASE WHEN NOT is_dominant AND distance > mean_score * 0.2 THEN 1 ELSE 0 END AS flagged
FROM flags"""

GRID_ANOMALY_COUNTS_SQL = GRID_PROFILE_SQL + """,
flags AS (SELECT *, CASE WHEN NOT is_dominant AND distance > (sum(distance) OVER (PARTITION BY turbine_id) / k) * 0.2
                         THEN 1 ELSE 0 END AS flagged FROM dist)
SELECT turbine_id, sum(size)::BIGINT AS fitted, sum(flagged)::BIGINT AS flagged_clusters,
       sum(size * flagged)::BIGINT AS anomalies FROM flags GROUP BY turbine_id"""

GRID_LABELS_SQL = GRID_PROFILE_SQL + """,
flags AS (SELECT turbine_id, cluster,
            CASE WHEN NOT is_dominant AND distance > 0
                  AND score < (sum(score) OVER (PARTITION BY turbine_id) / k) * 1.2 THEN 1 ELSE 0 END AS flagged
          FROM dens)
SELECT p.turbine_id, p.reading_time, f.flagged AS label
FROM parsed p LEFT JOIN flags f
  ON p.turbine_id = f.turbine_id
 AND p.wind_speed IS NOT NULL AND p.power IS NOT NULL AND p.rotor_speed IS NOT NULL
 AND f.cluster = CAST(floor(p.wind_speed / 2) * 1000 + floor(p.power / 500) AS BIGINT)"""

GRID_CLUSTERING_COST_SQL = GRID_PROFILE_SQL + """
SELECT s.turbine_id, any_value(d.k) AS k,
       sum((s.xw - p.cw) ** 2 + (s.xp - p.cp) ** 2 + (s.xr - p.cr) ** 2) AS cost
FROM scaled s JOIN profile p USING (turbine_id, cluster) JOIN dom d USING (turbine_id)
GROUP BY s.turbine_id"""
