"""Jobs over raw turbine telemetry: ingest, extracts, conversions and profiles.

Every job reads ``turbine_readings`` from a data folder, parses it with the
null-tolerant expressions of ``gale.functions.parsing`` and works on whole
columns with built-in expressions, so scans prune columns, filters reach the
Parquet reader and aggregations combine partially on the map side.  Turbine 1
holds a tenth of all rows; every per-turbine aggregate here is decomposable,
so that hot key is pre-aggregated in every input task before the shuffle.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.json import encode_json
from gale.functions.parsing import parse_decimal, parse_reading_time
from gale.functions.time import epoch_seconds, format_time, micros_between
from gale.operators.profiling import correlation_matrix, describe_columns
from gale.operators.relational import distinct_keys, filter_equal
from gale.session import join_checked, output_dir
from gale.sources.telemetry import (MEASURES, READING_COLUMNS, model_key, parse_readings,
                                    read_raw_readings, read_turbines)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

# Shared DuckDB parsing of raw readings, used by the SQL constants below.
PARSED_READINGS_SQL = r"""
parsed AS (
  SELECT turbine_id, reading_time, received_at,
    CASE WHEN regexp_full_match(trim(reading_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(trim(reading_time), 'T', ' '), '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(trim(reading_time), '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(trim(reading_time), '%Y/%m/%d %H:%M') END AS reading_ts,
    CASE WHEN regexp_full_match(trim(wind_speed), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(wind_speed) AS DOUBLE)) THEN TRY_CAST(trim(wind_speed) AS DOUBLE) END AS wind_speed,
    CASE WHEN regexp_full_match(trim(power), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(power) AS DOUBLE)) THEN TRY_CAST(trim(power) AS DOUBLE) END AS power,
    CASE WHEN regexp_full_match(trim(rotor_speed), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(rotor_speed) AS DOUBLE)) THEN TRY_CAST(trim(rotor_speed) AS DOUBLE) END AS rotor_speed
  FROM turbine_readings
)"""

TELEMETRY_INGEST_SQL = f"""
WITH {PARSED_READINGS_SQL}
SELECT turbine_id, reading_time, reading_ts, wind_speed, power, rotor_speed, received_at,
       (reading_ts IS NOT NULL AND wind_speed IS NOT NULL AND power IS NOT NULL
        AND rotor_speed IS NOT NULL) AS valid
FROM parsed"""


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_readings(read_raw_readings(spark, data_dir))


def telemetry_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type raw telemetry, keeping every row; set aside rows that do not parse.

    Writes the typed table to ``<out_dir>/readings`` and the invalid rows,
    with their raw text, to ``<out_dir>/quarantine``; both are replaced on a
    rerun into the same folder.  Returns the written typed table.
    """
    out = out_dir or output_dir(spark, "telemetry_ingest")
    raw = read_raw_readings(spark, data_dir)
    typed = parse_readings(raw)
    typed.write.mode("overwrite").parquet(f"{out}/readings")
    unparsed_readings(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/readings").select(*READING_COLUMNS)


def unparsed_readings(raw: DataFrame) -> DataFrame:
    """Raw rows whose time or a measure does not parse, unchanged, with the names of those fields in ``failed``."""
    parsed = {"reading_time": parse_reading_time("reading_time"), **{m: parse_decimal(m) for m in MEASURES}}
    failed = F.array_compact(F.array(*[F.when(value.isNull(), F.lit(name)) for name, value in parsed.items()]))
    return raw.withColumn("failed", failed).where(F.size("failed") > 0)


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw readings that ingest sets aside, for repair at the source."""
    return unparsed_readings(read_raw_readings(spark, data_dir))


TURBINE_READINGS_EXTRACT_SQL = TELEMETRY_INGEST_SQL + " WHERE turbine_id = 1"


def turbine_readings_extract(spark: SparkSession, data_dir: str, turbine: int = 1) -> DataFrame:
    """The parsed readings of one turbine; the id filter reaches the Parquet scan."""
    return parse_readings(filter_equal(read_raw_readings(spark, data_dir), "turbine_id", turbine))


READING_TIME_EPOCH_SQL = f"""
WITH {PARSED_READINGS_SQL}
SELECT turbine_id, reading_time, CAST(epoch(reading_ts) AS BIGINT) AS epoch_seconds FROM parsed"""


def reading_time_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds of each reading's parsed time (null when it does not parse)."""
    raw = read_raw_readings(spark, data_dir)
    return raw.select("turbine_id", "reading_time",
                      epoch_seconds(parse_reading_time("reading_time")).alias("epoch_seconds"))


RECEIVED_TIME_TEXT_SQL = """
SELECT turbine_id, received_at, strftime(received_at, '%Y-%m-%d %H:%M:%S') AS received_text
FROM turbine_readings"""


def received_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt time rendered as ``yyyy-MM-dd HH:mm:ss`` text."""
    raw = read_raw_readings(spark, data_dir)
    return raw.select("turbine_id", "received_at", format_time("received_at").alias("received_text"))


def readings_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed reading as a JSON object with fixed key order and explicit nulls."""
    p = _readings(spark, data_dir)
    return p.select("turbine_id", encode_json("turbine_id", "reading_time", *MEASURES).alias("json"))


def telemetry_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of the three parsed measures, fleet-wide."""
    p = read_raw_readings(spark, data_dir).select(*[parse_decimal(m).alias(m) for m in MEASURES])
    return describe_columns(p, MEASURES)


def fitted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose three measures all parse (turbine_id, reading_time, measures)."""
    raw = read_raw_readings(spark, data_dir)
    p = raw.select("turbine_id", "reading_time", *[parse_decimal(m).alias(m) for m in MEASURES])
    return p.dropna(subset=list(MEASURES))


TURBINE_READING_STATS_SQL = f"""
WITH {PARSED_READINGS_SQL}
SELECT turbine_id, count(*) AS n,
  avg(wind_speed) AS wind_speed_mean, stddev_samp(wind_speed) AS wind_speed_std,
  min(wind_speed) AS wind_speed_min, max(wind_speed) AS wind_speed_max,
  avg(power) AS power_mean, stddev_samp(power) AS power_std, min(power) AS power_min, max(power) AS power_max,
  avg(rotor_speed) AS rotor_speed_mean, stddev_samp(rotor_speed) AS rotor_speed_std,
  min(rotor_speed) AS rotor_speed_min, max(rotor_speed) AS rotor_speed_max
FROM parsed WHERE wind_speed IS NOT NULL AND power IS NOT NULL AND rotor_speed IS NOT NULL
GROUP BY turbine_id"""


def turbine_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine: row count and mean, deviation, min and max of each measure."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in MEASURES:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std"),
                 F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    return fitted_readings(spark, data_dir).groupBy("turbine_id").agg(*aggs)


CORRELATION_VARIABLES = ("turbine_id", "time", "wind_speed", "power", "rotor_speed")

TELEMETRY_CORRELATION_SQL = f"""
WITH {PARSED_READINGS_SQL},
v AS (SELECT CAST(turbine_id AS DOUBLE) AS turbine_id, CAST(epoch(reading_ts) AS DOUBLE) AS time,
             wind_speed, power, rotor_speed FROM parsed
      WHERE reading_ts IS NOT NULL AND wind_speed IS NOT NULL AND power IS NOT NULL AND rotor_speed IS NOT NULL),
long AS (SELECT a.name AS a, b.name AS b, a.x AS xa, b.x AS xb FROM
         (SELECT row_number() OVER () AS rid, * FROM v) r,
         LATERAL (VALUES ('turbine_id', r.turbine_id), ('time', r.time), ('wind_speed', r.wind_speed),
                         ('power', r.power), ('rotor_speed', r.rotor_speed)) AS a(name, x),
         LATERAL (VALUES ('turbine_id', r.turbine_id), ('time', r.time), ('wind_speed', r.wind_speed),
                         ('power', r.power), ('rotor_speed', r.rotor_speed)) AS b(name, x))
SELECT a, b, CASE WHEN count(*) < 2 OR stddev_samp(xa) = 0 OR stddev_samp(xb) = 0 THEN NULL
                  WHEN a = b THEN 1.0
                  ELSE greatest(-1.0, least(1.0, covar_samp(xa, xb) / (stddev_samp(xa) * stddev_samp(xb)))) END AS r
FROM long GROUP BY a, b"""


def telemetry_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of turbine id, reading time (epoch) and the measures, 25 rows."""
    p = _readings(spark, data_dir)
    vars_ = p.select(F.col("turbine_id").cast("double").alias("turbine_id"),
                     F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                      F.col("reading_ts")).cast("double").alias("time"),
                     *MEASURES)
    return correlation_matrix(vars_, CORRELATION_VARIABLES)


TELEMETRY_QUALITY_REPORT_SQL = f"""
WITH {PARSED_READINGS_SQL},
dups AS (
  SELECT turbine_id, sum(c - 1) AS repeated_rows FROM (
    SELECT turbine_id, count(*) AS c FROM turbine_readings
    GROUP BY turbine_id, reading_time, wind_speed, power, rotor_speed, received_at) GROUP BY turbine_id)
SELECT p.turbine_id, count(*) AS row_count,
  count(*) FILTER (WHERE wind_speed IS NULL) AS bad_wind,
  count(*) FILTER (WHERE power IS NULL) AS bad_power,
  count(*) FILTER (WHERE rotor_speed IS NULL) AS bad_rotor,
  count(*) FILTER (WHERE reading_ts IS NULL) AS bad_time,
  any_value(d.repeated_rows)::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE reading_ts IS NOT NULL AND date_diff('microsecond', reading_ts, received_at) > 3600000000) AS late_rows
FROM parsed p JOIN dups d USING (turbine_id)
GROUP BY p.turbine_id"""


def telemetry_quality_report(spark: SparkSession, data_dir: str,
                             late_micros: int = HOUR_MICROS) -> DataFrame:
    """Per turbine: unparseable fields, exact repeats and late receipts.

    Identical raw rows parse identically, so the job first groups on all six
    raw columns (one shuffle, pre-aggregated map-side), parses each distinct
    row once and weights it by its multiplicity; the second aggregation is
    over distinct rows only.
    """
    raw = read_raw_readings(spark, data_dir)
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    ts = parse_reading_time("reading_time")
    late = ts.isNotNull() & (micros_between(ts, F.col("received_at")) > F.lit(late_micros))

    def weighted(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, F.col("_c")).otherwise(F.lit(0))).cast("long")

    return distinct.groupBy("turbine_id").agg(
        F.sum("_c").cast("long").alias("row_count"),
        weighted(parse_decimal("wind_speed").isNull()).alias("bad_wind"),
        weighted(parse_decimal("power").isNull()).alias("bad_power"),
        weighted(parse_decimal("rotor_speed").isNull()).alias("bad_rotor"),
        weighted(ts.isNull()).alias("bad_time"),
        F.sum(F.col("_c") - 1).cast("long").alias("repeated_rows"),
        weighted(late).alias("late_rows"))


DUPLICATE_READING_CONFLICTS_SQL = f"""
WITH {PARSED_READINGS_SQL}
SELECT turbine_id, reading_ts, sum(c)::BIGINT AS row_count, count(*) AS versions,
       min(lo) AS first_received, max(hi) AS last_received
FROM (SELECT turbine_id, reading_ts, wind_speed, power, rotor_speed, count(*) AS c,
             min(received_at) AS lo, max(received_at) AS hi
      FROM parsed WHERE reading_ts IS NOT NULL
      GROUP BY turbine_id, reading_ts, wind_speed, power, rotor_speed)
GROUP BY turbine_id, reading_ts HAVING count(*) >= 2"""


def duplicate_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(turbine, reading time) keys reported with two or more distinct measure triples.

    Two-level aggregation: first per distinct triple (nulls group together),
    then per key; the first level collapses exact repeats map-side.
    """
    p = _readings(spark, data_dir).where(F.col("reading_ts").isNotNull())
    versions = (p.groupBy("turbine_id", "reading_ts", *MEASURES)
                .agg(F.count(F.lit(1)).alias("_c"), F.min("received_at").alias("_lo"),
                     F.max("received_at").alias("_hi")))
    return (versions.groupBy("turbine_id", "reading_ts")
            .agg(F.sum("_c").cast("long").alias("row_count"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("_lo").alias("first_received"), F.max("_hi").alias("last_received"))
            .where(F.col("versions") >= 2))


LATE_READINGS_BY_DAY_SQL = f"""
WITH {PARSED_READINGS_SQL}
SELECT CAST(reading_ts AS DATE) AS reading_day, count(*) AS readings,
  count(*) FILTER (WHERE date_diff('microsecond', reading_ts, received_at) > 3600000000) AS late,
  count(*) FILTER (WHERE date_diff('microsecond', reading_ts, received_at) > 86400000000) AS very_late,
  CAST(trunc(max(date_diff('microsecond', reading_ts, received_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM parsed WHERE reading_ts IS NOT NULL GROUP BY 1"""


def late_readings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day of reading time: readings, late (> 1 h), very late (> 1 day), max delay."""
    raw = read_raw_readings(spark, data_dir)
    ts = parse_reading_time("reading_time")
    p = raw.select(ts.alias("reading_ts"), "received_at").where(F.col("reading_ts").isNotNull())
    delay = micros_between("reading_ts", "received_at")
    p = p.select(F.to_date("reading_ts").alias("reading_day"), delay.alias("_d"))
    return p.groupBy("reading_day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_d") > HOUR_MICROS, 1)).alias("late"),
        F.count(F.when(F.col("_d") > DAY_MICROS, 1)).alias("very_late"),
        (F.max("_d") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"))


POWER_CURVE_BY_MODEL_SQL = f"""
WITH {PARSED_READINGS_SQL}
SELECT upper(replace(trim(t.model_code), '-', '')) AS model_key,
       floor(p.wind_speed / 0.5) * 0.5 AS wind_bin, count(*) AS readings,
       avg(p.power) AS mean_power, min(p.power) AS min_power, max(p.power) AS max_power
FROM parsed p JOIN turbines t USING (turbine_id)
WHERE p.wind_speed IS NOT NULL AND p.power IS NOT NULL
GROUP BY 1, 2"""


def power_curve_by_model(spark: SparkSession, data_dir: str, bin_width: float = 0.5) -> DataFrame:
    """Mean, min and max power per turbine model and wind-speed bin.

    Readings are first reduced to (turbine, bin) partial sums, which are few,
    then joined to the specifications; the join never sees raw rows.
    """
    raw = read_raw_readings(spark, data_dir)
    p = raw.select("turbine_id", parse_decimal("wind_speed").alias("w"), parse_decimal("power").alias("p"))
    p = p.where(F.col("w").isNotNull() & F.col("p").isNotNull())
    partial = (p.withColumn("wind_bin", F.floor(F.col("w") / bin_width) * F.lit(bin_width))
               .groupBy("turbine_id", "wind_bin")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("p").alias("_s"),
                    F.min("p").alias("_lo"), F.max("p").alias("_hi")))
    specs = read_turbines(spark, data_dir).select("turbine_id", model_key(F.col("model_code")).alias("model_key"))
    joined = partial.join(specs, on="turbine_id", how="inner")
    return (joined.groupBy("model_key", F.col("wind_bin").cast("double").alias("wind_bin"))
            .agg(F.sum("_n").cast("long").alias("readings"),
                 (F.sum("_s") / F.sum("_n")).alias("mean_power"),
                 F.min("_lo").alias("min_power"), F.max("_hi").alias("max_power")))


def power_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th power percentiles per turbine, with exact counts.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so the
    hot turbine is summarised in parallel; rank error is at most n / accuracy.
    """
    raw = read_raw_readings(spark, data_dir)
    p = raw.select("turbine_id", parse_decimal("power").alias("power")).where(F.col("power").isNotNull())
    q = F.percentile_approx("power", [0.05, 0.5, 0.95], accuracy)
    return (p.groupBy("turbine_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("turbine_id", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


TURBINE_IDS_SQL = "SELECT DISTINCT turbine_id FROM turbine_readings ORDER BY turbine_id"


def turbine_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct turbine ids of the readings: the keys that per-turbine jobs cover."""
    return distinct_keys(read_raw_readings(spark, data_dir), "turbine_id")
