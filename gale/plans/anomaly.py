"""Turbine anomaly labelling by clustering scaled readings.

Readings whose three measures parse are scaled by sample standard deviation
(fleet-wide or per turbine), split top-down into clusters by bisecting
k-means, and each cluster is scored against the largest cluster of its
group.  Readings in flagged clusters get label 1, others 0, and readings
that could not be fitted a null label.

Three variants:

* ``anomaly_labels_global``: one scaling and one clustering for the fleet,
  k = 48, density rule with ratio 1.0 (1.2 scored better on labelled data).
* ``anomaly_labels_by_density``: per turbine, k = 12, density rule, ratio 1.2.
* ``anomaly_labels_by_distance``: per turbine, k = 16, distance rule,
  ratio 0.2, with a per-turbine count of anomalous readings.

Per-turbine variants fit every turbine in the same Spark jobs; see
``gale.operators.bisecting``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.operators.bisecting import BisectingFit, assign_clusters, bisecting_kmeans, cost_for_k
from gale.operators.scaling import scale_features
from gale.operators.scoring import density_scores, distance_scores, flag_clusters
from gale.plans.telemetry import PARSED_READINGS_SQL
from gale.session import bounded_rows, join_small, output_dir
from gale.sources.csv import write_csv, write_csv_by_key
from gale.sources.telemetry import MEASURES, cached_measures, fitted_measures, read_raw_readings

SCALED = ("scaled_wind", "scaled_power", "scaled_rotor")
_RENAME = dict(zip(MEASURES, SCALED))


def scaled_readings(raw: DataFrame, by=(), group_count: int | None = None) -> DataFrame:
    """Fitted readings scaled without centring, fleet-wide or per ``by`` group.

    Columns: turbine_id, reading_time, scaled_wind, scaled_power, scaled_rotor.
    """
    fitted = fitted_measures(raw)
    scaled = scale_features(fitted, MEASURES, by=by, prefix="_scaled_",
                            keep=["turbine_id", "reading_time"], group_count=group_count)
    return scaled.select("turbine_id", "reading_time",
                         *[F.col(f"_scaled_{m}").alias(_RENAME[m]) for m in MEASURES])


def _scaled_sql(partition: str) -> str:
    over = f"OVER (PARTITION BY {partition})" if partition else "OVER ()"
    cols = []
    for m, name in zip(MEASURES, SCALED):
        s = f"stddev_samp({m}) {over}"
        cols.append(f"CASE WHEN {s} IS NULL OR {s} = 0 OR isnan({s}) THEN 0 ELSE {m} / {s} END AS {name}")
    return (f"WITH {PARSED_READINGS_SQL}, fitted AS (SELECT * FROM parsed WHERE wind_speed IS NOT NULL "
            f"AND power IS NOT NULL AND rotor_speed IS NOT NULL) "
            f"SELECT turbine_id, reading_time, {', '.join(cols)} FROM fitted")


SCALED_FEATURES_GLOBAL_SQL = _scaled_sql("")
SCALED_FEATURES_BY_TURBINE_SQL = _scaled_sql("turbine_id")


def scaled_features_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fitted reading's measures divided by the fleet's sample deviations."""
    return scaled_readings(read_raw_readings(spark, data_dir))


def scaled_features_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fitted reading's measures divided by its own turbine's sample deviations."""
    raw = read_raw_readings(spark, data_dir)
    return scaled_readings(raw, by=["turbine_id"], group_count=bounded_rows(raw.select("turbine_id").distinct()))


def fit_clusters(raw: DataFrame, k: int, per_turbine: bool) -> BisectingFit:
    """Scale and cluster the fitted readings, fleet-wide or per turbine.

    For the fleet-wide fit the three deviations are kept on the result as
    ``deviations`` (a dict), so the model can score new readings.
    """
    return _fit_measures(cached_measures(raw), k, per_turbine)


def _fit_measures(readings: DataFrame, k: int, per_turbine: bool) -> BisectingFit:
    fitted = readings.dropna(subset=list(MEASURES))
    deviations = None
    if per_turbine:
        scaled = scale_features(fitted, MEASURES, by=["turbine_id"], prefix="_scaled_", keep=["turbine_id", "reading_time"])
        scaled = scaled.withColumnsRenamed({f"_scaled_{m}": _RENAME[m] for m in MEASURES})
    else:
        row = fitted.agg(*[F.stddev_samp(m).alias(m) for m in MEASURES]).first()
        deviations = {m: row[m] for m in MEASURES}
        scaled = fitted.select("turbine_id", "reading_time", *[
            F.lit(0.0).alias(_RENAME[m]) if not deviations[m] or deviations[m] != deviations[m]
            else (F.col(m) / F.lit(float(deviations[m]))).alias(_RENAME[m]) for m in MEASURES])
    fit = bisecting_kmeans(scaled, SCALED, k, by=["turbine_id"] if per_turbine else [])
    fit.deviations = deviations
    return fit


def cluster_flags(fit: BisectingFit, k: int, ratio: float, rule: str) -> DataFrame:
    """Per (group, cluster): size, distance, score, mean_score, flagged."""
    by = fit.groups
    dist = distance_scores(fit.clusters.select(*by, "cluster", "size", "center"), by=by)
    scored = density_scores(dist) if rule == "density" else dist.withColumn("score", F.col("distance"))
    return flag_clusters(scored, ratio, rule, by=by, k=k)


def label_readings(readings: DataFrame, fit: BisectingFit, flags: DataFrame) -> DataFrame:
    """(turbine_id, reading_time, label) for every one of ``cached_measures``.

    Fitted rows take the flag of their cluster; rows that were not fitted
    (a measure did not parse) get a null label.
    """
    by = fit.groups
    # The flag table has one row per (group, cluster); the fit proves that bound when it is small.
    fitted = join_small(fit.assigned, flags.select(*by, "cluster", F.col("flagged").alias("label")),
                        on=by + ["cluster"], how="inner", row_bound=fit.model_rows)
    fitted = fitted.select("turbine_id", "reading_time", F.col("label").cast("int"))
    return fitted.unionByName(unfitted_readings(readings))


def unfitted_readings(readings: DataFrame) -> DataFrame:
    """Readings with a measure that does not parse, labelled null."""
    missing = F.col("wind_speed").isNull() | F.col("power").isNull() | F.col("rotor_speed").isNull()
    return readings.where(missing).select("turbine_id", "reading_time", F.lit(None).cast("int").alias("label"))


def anomaly_labels_global(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          k: int = 48, ratio: float = 1.0) -> DataFrame:
    """Fleet-wide labels; also written as headerless CSV, replacing ``out_dir``.

    The returned labels are cached (written and returned from one
    computation); call ``unpersist()`` on them when done.
    """
    readings = cached_measures(read_raw_readings(spark, data_dir))
    fit = _fit_measures(readings, k, per_turbine=False)
    labels = label_readings(readings, fit, cluster_flags(fit, k, ratio, "density")).persist(StorageLevel.MEMORY_AND_DISK)
    write_csv(labels, out_dir or output_dir(spark, "anomaly_labels_global"))
    return labels


def density_labels(raw: DataFrame, k: int = 12, ratio: float = 1.2) -> DataFrame:
    """Labels by the density rule, from one clustering per turbine."""
    readings = cached_measures(raw)
    fit = _fit_measures(readings, k, per_turbine=True)
    return label_readings(readings, fit, cluster_flags(fit, k, ratio, "density"))


def anomaly_labels_by_density(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              k: int = 12, ratio: float = 1.2) -> DataFrame:
    """Per-turbine density-rule labels; one CSV folder per turbine under ``out_dir``.

    The returned labels are cached; call ``unpersist()`` on them when done.
    """
    labels = density_labels(read_raw_readings(spark, data_dir), k, ratio).persist(StorageLevel.MEMORY_AND_DISK)
    write_csv_by_key(labels, out_dir or output_dir(spark, "anomaly_labels_by_density"), "turbine_id")
    return labels


def anomaly_labels_by_distance(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               k: int = 16, ratio: float = 0.2) -> DataFrame:
    """Per-turbine distance-rule labels, CSV per turbine, plus anomaly counts.

    The counts (turbine_id, anomalies: fitted readings labelled 1, 0 when
    none) are written as Parquet to ``<out_dir>/anomaly_counts``.  The
    returned labels are cached; call ``unpersist()`` on them when done.
    """
    raw = read_raw_readings(spark, data_dir)
    readings = cached_measures(raw)
    fit = _fit_measures(readings, k, per_turbine=True)
    flags = cluster_flags(fit, k, ratio, "distance")
    labels = label_readings(readings, fit, flags).persist(StorageLevel.MEMORY_AND_DISK)
    out = out_dir or output_dir(spark, "anomaly_labels_by_distance")
    write_csv_by_key(labels, out.rstrip("/") + "/labels", "turbine_id")
    flagged_counts(raw, flags).write.mode("overwrite").parquet(out.rstrip("/") + "/anomaly_counts")
    return labels


def flagged_counts(raw: DataFrame, flags: DataFrame) -> DataFrame:
    """``fitted`` readings and ``anomalies`` among them for every turbine in ``raw``, 0 where none was fitted."""
    counts = flags.groupBy("turbine_id").agg(
        F.sum("size").cast("long").alias("fitted"),
        F.sum(F.col("size") * F.col("flagged")).cast("long").alias("anomalies"))
    return raw.select("turbine_id").distinct().join(counts, "turbine_id", "left").fillna(0, ["fitted", "anomalies"])


def anomaly_counts_by_distance(spark: SparkSession, data_dir: str, k: int = 16, ratio: float = 0.2) -> DataFrame:
    """Per turbine, how many fitted readings lie in clusters that the distance rule flags."""
    raw = read_raw_readings(spark, data_dir)
    return flagged_counts(raw, cluster_flags(fit_clusters(raw, k, per_turbine=True), k, ratio, "distance"))


METHODS = ("global", "density", "distance")


def three_labels(raw: DataFrame) -> DataFrame:
    """(turbine_id, reading_time, global_label, density_label, distance_label) for every raw reading.

    The three labels are added to the same rows, so that repeated readings are
    never matched with one another.
    """
    readings = cached_measures(raw)
    rows = readings.dropna(subset=list(MEASURES)).withColumn("_g", F.lit(0))
    for prefix, by in (("fleet_", []), ("own_", ["turbine_id"])):
        rows = scale_features(rows, MEASURES, by=by, prefix=prefix)
    settings = {"global": ("fleet_", [], 48, 1.0, "density"), "density": ("own_", ["turbine_id"], 12, 1.2, "density"),
                "distance": ("own_", ["turbine_id"], 16, 0.2, "distance")}
    labelled = rows
    for method in METHODS:
        prefix, by, k, ratio, rule = settings[method]
        fit = bisecting_kmeans(rows, [prefix + m for m in MEASURES], k, by=by)
        flags = cluster_flags(fit, k, ratio, rule).select(*fit.groups, "cluster", F.col("flagged").alias(f"{method}_label"))
        labelled = join_small(assign_clusters(labelled, fit), flags, [*fit.groups, "cluster"], row_bound=fit.model_rows).drop("cluster")
    names = [f"{method}_label" for method in METHODS]
    unfitted = unfitted_readings(readings).select("turbine_id", "reading_time", *[F.col("label").alias(n) for n in names])
    return labelled.select("turbine_id", "reading_time", *names).unionByName(unfitted)


def agreement(labels: DataFrame) -> DataFrame:
    """Per turbine, how many of its labelled readings each method flags, and all and any of them."""
    flags = [F.col(f"{method}_label") for method in METHODS]
    count = lambda flag, name: F.sum(flag).cast("long").alias(name)
    return labels.where(flags[0].isNotNull()).groupBy("turbine_id").agg(
        F.count("*").alias("fitted"), *[count(flag, f"{method}_count") for flag, method in zip(flags, METHODS)],
        count(F.least(*flags), "all_count"), count(F.greatest(*flags), "any_count"))


def anomaly_method_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the three labelling methods per turbine, to choose one where true labels are missing.

    Each reading's three labels are written to ``<out_dir>/labels``.
    """
    out = out_dir or output_dir(spark, "anomaly_method_comparison")
    three_labels(read_raw_readings(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/labels")
    return agreement(spark.read.parquet(f"{out}/labels"))


def anomaly_ratio_sweep(spark: SparkSession, data_dir: str, k: int = 48,
                        ratios=(1.0, 1.2, 1.3, 1.5)) -> DataFrame:
    """Flagged clusters and readings for each candidate ratio, from one fleet clustering."""
    raw = read_raw_readings(spark, data_dir)
    fit = fit_clusters(raw, k, per_turbine=False)
    out = None
    for r in ratios:
        flags = cluster_flags(fit, k, r, "density")
        row = flags.agg(F.sum("flagged").cast("long").alias("clusters"),
                        F.coalesce(F.sum(F.col("size") * F.col("flagged")), F.lit(0))
                        .cast("long").alias("flagged"))
        row = row.select(F.lit(float(r)).alias("ratio"), "clusters", "flagged")
        out = row if out is None else out.unionByName(row)
    return out


def bisecting_clusters_global(spark: SparkSession, data_dir: str, k: int = 48) -> DataFrame:
    """Size and centre of each fleet cluster."""
    fit = fit_clusters(read_raw_readings(spark, data_dir), k, per_turbine=False)
    return fit.clusters.select("cluster", "size", "center")


def bisecting_clusters_by_turbine(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Size and centre of each turbine's clusters."""
    fit = fit_clusters(read_raw_readings(spark, data_dir), k, per_turbine=True)
    return fit.clusters.select("turbine_id", "cluster", "size", "center")


def kmeans_cost_sweep(spark: SparkSession, data_dir: str, start: int = 4, end: int = 20,
                      step: int = 2) -> DataFrame:
    """Fleet clustering cost for k = start..end (end included), from one fit at the largest k."""
    ks = list(range(start, end + 1, step))
    fit = fit_clusters(read_raw_readings(spark, data_dir), max(ks), per_turbine=False)
    return cost_for_k(fit, ks).select("k", "cost").orderBy("k")


def kmeans_cost_sweep_by_turbine(spark: SparkSession, data_dir: str, start: int = 4,
                                 end: int = 20, step: int = 2) -> DataFrame:
    """Per-turbine clustering cost for each k, all turbines and all k in one fit."""
    ks = list(range(start, end + 1, step))
    fit = fit_clusters(read_raw_readings(spark, data_dir), max(ks), per_turbine=True)
    return cost_for_k(fit, ks).select("turbine_id", "k", "cost")
