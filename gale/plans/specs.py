"""Turbine specifications and the healthy rotor-speed band.

The specification table has one row per turbine, far fewer rows than the
readings.  It is broadcast to the readings only after its size is checked
(``join_checked``); beyond the bound the planner shuffles both sides and
adaptive execution splits the hot turbine's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.plans.telemetry import PARSED_READINGS_SQL
from gale.session import join_checked, output_dir
from gale.sources.telemetry import MEASURES, model_key, parse_readings, read_raw_readings, read_turbines

TURBINE_SPEC_VALIDATION_SQL = """
SELECT turbine_id, upper(replace(trim(model_code), '-', '')) AS model_key,
       min_rotor_speed, max_rotor_speed,
       coalesce(min_rotor_speed <= max_rotor_speed, false) AS band_ok
FROM turbines"""


def _band_ok() -> F.Column:
    return F.coalesce(F.col("min_rotor_speed") <= F.col("max_rotor_speed"), F.lit(False))


def validated_specs(specs: DataFrame) -> DataFrame:
    """Specifications with a canonical model key and a band check."""
    return specs.select("turbine_id", model_key(F.col("model_code")).alias("model_key"),
                        "min_rotor_speed", "max_rotor_speed", _band_ok().alias("band_ok"))


def turbine_spec_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per turbine with its band check; bad bands go to ``<out_dir>/quarantine``."""
    specs = read_turbines(spark, data_dir)
    checked = validated_specs(specs)
    out = out_dir or output_dir(spark, "turbine_spec_validation")
    specs.where(~_band_ok()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def in_band(value: F.Column, low: F.Column, high: F.Column) -> F.Column:
    """1 when ``low <= value <= high``, 0 when not, null when any input is null."""
    return F.when(value.isNull() | low.isNull() | high.isNull(), F.lit(None).cast("int")) \
        .when((value >= low) & (value <= high), F.lit(1)).otherwise(F.lit(0))


READINGS_WITH_SPECS_SQL = f"""
WITH {PARSED_READINGS_SQL}
SELECT p.turbine_id, p.reading_time, p.wind_speed, p.power, p.rotor_speed,
  CASE WHEN p.rotor_speed IS NULL OR t.min_rotor_speed IS NULL OR t.max_rotor_speed IS NULL THEN NULL
       WHEN p.rotor_speed >= t.min_rotor_speed AND p.rotor_speed <= t.max_rotor_speed THEN 1 ELSE 0 END AS in_band
FROM parsed p JOIN turbines t USING (turbine_id)"""


def readings_with_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings of known turbines with the rotor-band flag (1 = healthy)."""
    p = parse_readings(read_raw_readings(spark, data_dir)).select("turbine_id", "reading_time", *MEASURES)
    bands = read_turbines(spark, data_dir).select("turbine_id", "min_rotor_speed", "max_rotor_speed")
    joined = join_checked(p, bands, on="turbine_id")
    return joined.select("turbine_id", "reading_time", *MEASURES,
                         in_band(F.col("rotor_speed"), F.col("min_rotor_speed"),
                                 F.col("max_rotor_speed")).alias("in_band"))


ROTOR_BAND_RATES_SQL = f"""
WITH rows AS ({READINGS_WITH_SPECS_SQL})
SELECT turbine_id, count(*) AS readings,
  count(*) FILTER (WHERE in_band = 1) AS in_band_count,
  count(*) FILTER (WHERE in_band = 0) AS out_band_count,
  count(*) FILTER (WHERE in_band IS NULL) AS unknown_count,
  CASE WHEN count(in_band) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE in_band = 1)) / count(in_band) END AS in_band_share
FROM rows GROUP BY turbine_id"""


def rotor_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known turbine: readings inside, outside and without a rotor-band result."""
    rows = readings_with_specs(spark, data_dir)
    inside = F.count(F.when(F.col("in_band") == 1, 1))
    outside = F.count(F.when(F.col("in_band") == 0, 1))
    return rows.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("readings"), inside.alias("in_band_count"),
        outside.alias("out_band_count"), F.count(F.when(F.col("in_band").isNull(), 1)).alias("unknown_count"),
        F.try_divide(inside.cast("double"), (inside + outside).cast("double")).alias("in_band_share"))
