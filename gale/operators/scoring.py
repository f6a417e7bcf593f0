"""Scoring clusters against each group's largest cluster.

For one group, with sizes ``n[i]`` and centres ``c[i]``:

* the dominant cluster ``m`` is the largest, lowest id on ties;
* ``d[i]`` is the squared Euclidean distance from ``c[i]`` to ``c[m]``;
* the density score is ``log10(n[i] / d[i])`` and the distance score ``d[i]``,
  both 0 for ``m`` and for clusters sharing its centre;
* ``mean = sum(score) / k`` where ``k`` may exceed the clusters present;
* a cluster is flagged when it is not ``m``, ``d > 0`` and its score is below
  (density) or above (distance) ``mean * ratio``, strictly.

All of this runs on the cluster profile, a table of at most ``k`` rows per
group, with windows partitioned by group.  Only the final labelling touches
the rows, through one join on (group, cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dominant_clusters(profile: DataFrame, by=(), cluster="cluster") -> DataFrame:
    """One row per group: the dominant cluster, its size and the cluster count."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.col("size").desc(), F.col(cluster).asc())
    g = Window.partitionBy(*by)
    return (profile
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("k", F.count(F.lit(1)).over(g))
            .where(F.col("_rn") == 1)
            .select(*by, F.col(cluster).alias("dominant"), "size", "center", "k"))


def _squared_distance(a: str, b: str) -> F.Column:
    return F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0), lambda acc, v: acc + v)


def distance_scores(profile: DataFrame, by=(), cluster="cluster") -> DataFrame:
    """Adds ``distance`` (squared, to the dominant centre), ``is_dominant`` and ``k``."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(F.col("size").desc(), F.col(cluster).asc())
    g = Window.partitionBy(*by)
    ranked = (profile
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("_dom_center", F.first("center").over(w))
              .withColumn("k", F.count(F.lit(1)).over(g)))
    return (ranked
            .withColumn("is_dominant", F.col("_rn") == 1)
            .withColumn("distance", F.when(F.col("is_dominant"), F.lit(0.0))
                        .otherwise(_squared_distance("center", "_dom_center")))
            .drop("_rn", "_dom_center"))


def density_scores(distances: DataFrame) -> DataFrame:
    """Adds ``score = log10(size / distance)``, 0 for the dominant and zero distances."""
    return distances.withColumn(
        "score",
        F.when(~F.col("is_dominant") & (F.col("distance") > 0),
               F.log10(F.col("size") / F.col("distance"))).otherwise(F.lit(0.0)))


def flag_clusters(scored: DataFrame, ratio: float, rule: str, by=(), k=None,
                  score: str = "score") -> DataFrame:
    """Adds ``mean_score`` and ``flagged`` (int 0/1).

    ``k`` is the divisor of the mean: a number (the requested cluster count)
    or None to use each group's own cluster count (column ``k``).
    ``rule`` is ``"density"`` (flag scores below ``mean * ratio``) or
    ``"distance"`` (flag scores above it).
    """
    by = list(by)
    g = Window.partitionBy(*by)
    divisor = F.col("k") if k is None else F.lit(float(k))
    out = scored.withColumn("mean_score", F.sum(score).over(g) / divisor)
    threshold = F.col("mean_score") * F.lit(float(ratio))
    if rule == "density":
        hit = F.col(score) < threshold
    elif rule == "distance":
        hit = F.col(score) > threshold
    else:
        raise ValueError("rule must be 'density' or 'distance'")
    eligible = ~F.col("is_dominant") & (F.col("distance") > 0)
    return out.withColumn("flagged", F.when(eligible & hit, F.lit(1)).otherwise(F.lit(0)))


def anomaly_counts(flags: DataFrame, by=()) -> DataFrame:
    """Per group: fitted rows, flagged clusters and rows in flagged clusters."""
    by = list(by)
    return flags.groupBy(*by).agg(
        F.sum("size").alias("fitted"),
        F.sum("flagged").cast("long").alias("flagged_clusters"),
        F.sum(F.col("size") * F.col("flagged")).cast("long").alias("anomalies"))
