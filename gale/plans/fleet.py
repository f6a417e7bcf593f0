"""Reports for running a wind farm: rotor faults, energy yield, weak machines, faulty anemometers.

Reports on time use corrected readings: of several for the same turbine and time,
the one received last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gale.functions.parsing import parse_decimal
from gale.functions.time import micros_between
from gale.operators.series import episodes, with_next
from gale.plans.specs import in_band
from gale.plans.telemetry import PARSED_READINGS_SQL, POWER_CURVE_BY_MODEL_SQL
from gale.plans.upsert import TELEMETRY_INCREMENTAL_UPSERT_SQL, latest_versions
from gale.session import join_checked
from gale.sources.telemetry import MEASURES, model_key, parse_readings, read_raw_readings, read_turbines

# The mark for a missing measure.
MISSING = -9999.0
# A reading counts for so long at most.
HELD_MICROS = 10 * 60 * 1_000_000


def corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per turbine and reading time, as received last."""
    return latest_versions(parse_readings(read_raw_readings(spark, data_dir)).where(F.col("reading_ts").isNotNull()))


ROTOR_FAULT_EPISODES_SQL = f"""
WITH latest AS ({TELEMETRY_INCREMENTAL_UPSERT_SQL}),
counted AS (
  SELECT turbine_id, reading_ts, rotor_speed < min_rotor_speed OR rotor_speed > max_rotor_speed AS fault
  FROM latest JOIN turbines USING (turbine_id)
  WHERE wind_speed BETWEEN cut_in_speed AND cut_out_speed
    AND rotor_speed IS NOT NULL AND min_rotor_speed IS NOT NULL AND max_rotor_speed IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT fault) OVER (PARTITION BY turbine_id ORDER BY reading_ts) AS run,
         count(*) FILTER (WHERE NOT fault) OVER (PARTITION BY turbine_id) AS last_run
  FROM counted)
SELECT turbine_id, min(reading_ts) AS started_at, max(reading_ts) AS ended_at, count(*) AS readings,
       run = last_run AS ongoing
FROM numbered WHERE fault GROUP BY turbine_id, run, last_run"""


def rotor_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken episodes of a turbine's rotor turning too slowly or too fast in workable wind.

    Readings in other wind, or without a result, neither end nor lengthen an episode.
    """
    bands = read_turbines(spark, data_dir).select(
        "turbine_id", "cut_in_speed", "cut_out_speed", "min_rotor_speed", "max_rotor_speed")
    rows = join_checked(corrected_readings(spark, data_dir), bands, on="turbine_id")
    healthy = in_band(F.col("rotor_speed"), F.col("min_rotor_speed"), F.col("max_rotor_speed"))
    workable = F.col("wind_speed").between(F.col("cut_in_speed"), F.col("cut_out_speed"))
    return episodes(rows.where(workable & healthy.isNotNull()), "turbine_id", "reading_ts", healthy == 0)


TURBINE_ENERGY_MONTHLY_SQL = f"""
WITH latest AS ({TELEMETRY_INCREMENTAL_UPSERT_SQL}),
held AS (
  SELECT turbine_id, CAST(date_trunc('month', reading_ts) AS DATE) AS month, power,
    least(10 / 60, coalesce(date_diff('microsecond', reading_ts,
      lead(reading_ts) OVER (PARTITION BY turbine_id ORDER BY reading_ts)) / 3600e6, 10 / 60)) AS hours
  FROM latest WHERE power <> -9999),
months AS (
  SELECT turbine_id, month, sum(hours) AS covered_hours, sum(power * hours) AS energy_kwh FROM held GROUP BY ALL)
SELECT m.*, CASE WHEN rated_power > 0 AND isfinite(rated_power) AND covered_hours > 0
                 THEN energy_kwh / (rated_power * covered_hours) END AS capacity_factor
FROM months m LEFT JOIN turbines USING (turbine_id)"""


def turbine_energy_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy yield and capacity factor of each turbine and month.

    A reading's power holds until the turbine's next reading, ten minutes at most.
    """
    rows = corrected_readings(spark, data_dir).where(F.col("power") != MISSING).select("turbine_id", "reading_ts", "power")
    held = F.least(F.coalesce(micros_between("reading_ts", "_next"), F.lit(HELD_MICROS)), F.lit(HELD_MICROS)) / 3.6e9
    months = (with_next(rows, "turbine_id", "reading_ts", "_next").withColumn("_hours", held)
              .groupBy("turbine_id", F.trunc(F.to_date("reading_ts"), "month").alias("month"))
              .agg(F.sum("_hours").alias("covered_hours"), F.sum(F.col("power") * F.col("_hours")).alias("energy_kwh")))
    rated = read_turbines(spark, data_dir).select("turbine_id", "rated_power")
    possible = F.when((F.col("rated_power") > 0) & (F.col("rated_power") < float("inf")), F.col("rated_power") * F.col("covered_hours"))
    return months.join(rated, "turbine_id", "left").select(
        "turbine_id", "month", "covered_hours", "energy_kwh", F.try_divide("energy_kwh", possible).alias("capacity_factor"))


TURBINE_PERFORMANCE_RATIO_SQL = f"""
WITH {PARSED_READINGS_SQL},
curve AS ({POWER_CURVE_BY_MODEL_SQL}),
kept AS (
  SELECT turbine_id, upper(replace(trim(model_code), '-', '')) AS model_key, floor(wind_speed / 0.5) * 0.5 AS wind_bin, power
  FROM parsed JOIN turbines USING (turbine_id) WHERE wind_speed IS NOT NULL AND power IS NOT NULL),
means AS (
  SELECT turbine_id, model_key, count(*) AS readings, avg(power) AS mean_power, avg(curve.mean_power) AS expected_power
  FROM kept JOIN curve USING (model_key, wind_bin) GROUP BY turbine_id, model_key)
SELECT *, mean_power / nullif(expected_power, 0) AS ratio FROM means"""


def turbine_performance_ratio(spark: SparkSession, data_dir: str, bin_width: float = 0.5) -> DataFrame:
    """Each turbine's mean power against what its model delivers in the same wind; below 1 it falls short."""
    raw = read_raw_readings(spark, data_dir).select("turbine_id", *[parse_decimal(m).alias(m) for m in ("wind_speed", "power")])
    # Sums per turbine and bin stand for the readings from here on.
    sums = (raw.where(F.col("wind_speed").isNotNull() & F.col("power").isNotNull())
            .groupBy("turbine_id", F.floor(F.col("wind_speed") / bin_width).alias("wind_bin"))
            .agg(F.count("*").alias("_n"), F.sum("power").alias("_sum")))
    models = read_turbines(spark, data_dir).select("turbine_id", model_key(F.col("model_code")).alias("model_key"))
    binned = sums.join(models, "turbine_id")
    same = Window.partitionBy("model_key", "wind_bin")
    expected = F.sum("_sum").over(same) / F.sum("_n").over(same) * F.col("_n")
    means = (binned.withColumn("_expected", expected).groupBy("turbine_id", "model_key")
             .agg(F.sum("_n").alias("readings"), (F.sum("_sum") / F.sum("_n")).alias("mean_power"),
                  (F.sum("_expected") / F.sum("_n")).alias("expected_power")))
    return means.withColumn("ratio", F.try_divide("mean_power", "expected_power"))


HOURLY_AVERAGES_SQL = f"""
WITH latest AS ({TELEMETRY_INCREMENTAL_UPSERT_SQL})
SELECT turbine_id, date_trunc('hour', reading_ts) AS hour, count(*) AS readings,
       avg(nullif(wind_speed, -9999)) AS mean_wind, avg(nullif(power, -9999)) AS mean_power,
       avg(nullif(rotor_speed, -9999)) AS mean_rotor
FROM latest GROUP BY turbine_id, hour"""


def hourly_averages(readings: DataFrame) -> DataFrame:
    """Readings and mean measures per turbine and hour; missing measures don't count."""
    hour = F.date_trunc("hour", F.col("reading_ts").cast("timestamp")).cast("timestamp_ntz").alias("hour")
    means = [F.avg(F.when(F.col(m) != MISSING, F.col(m))).alias(name)
             for m, name in zip(MEASURES, ("mean_wind", "mean_power", "mean_rotor"))]
    return readings.groupBy("turbine_id", hour).agg(F.count("*").alias("readings"), *means)


ANEMOMETER_CHECK_SQL = f"""
WITH hours AS ({HOURLY_AVERAGES_SQL}),
farms AS (SELECT turbine_id, farm_code, hour, mean_wind FROM hours JOIN turbines USING (turbine_id) WHERE mean_wind IS NOT NULL),
pairs AS (
  SELECT a.turbine_id, a.farm_code, a.hour, any_value(a.mean_wind) AS wind, avg(b.mean_wind) AS others
  FROM farms a JOIN farms b ON a.farm_code = b.farm_code AND a.hour = b.hour AND a.turbine_id <> b.turbine_id GROUP BY ALL)
SELECT turbine_id, farm_code, count(*) AS hours, avg(wind) AS mean_wind, avg(others) AS neighbour_wind,
       avg(abs(wind - others)) AS mean_gap
FROM pairs GROUP BY turbine_id, farm_code"""


def anemometer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine's wind against the mean of its farm neighbours in the same hours; a wide gap suggests a faulty anemometer."""
    farms = read_turbines(spark, data_dir).select("turbine_id", "farm_code")
    hours = hourly_averages(corrected_readings(spark, data_dir)).where(F.col("mean_wind").isNotNull())
    rows = hours.select("turbine_id", "hour", "mean_wind").join(farms, "turbine_id")
    together = rows.groupBy("farm_code", "hour").agg(F.sum("mean_wind").alias("_sum"), F.count("*").alias("_n")).where("_n > 1")
    others = (F.col("_sum") - F.col("mean_wind")) / (F.col("_n") - 1)
    return (rows.join(together, ["farm_code", "hour"]).withColumn("_others", others).groupBy("turbine_id", "farm_code")
            .agg(F.count("*").alias("hours"), F.avg("mean_wind").alias("mean_wind"), F.avg("_others").alias("neighbour_wind"),
                 F.avg(F.abs(F.col("mean_wind") - F.col("_others"))).alias("mean_gap")))
