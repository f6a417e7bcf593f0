"""Turbine telemetry and specification tables.

Raw telemetry arrives as exported text: ``reading_time`` and the three
measures are strings.  ``parse_readings`` types them with null-tolerant
parsers, keeping every input row, so that one bad field never stops a job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.parsing import parse_decimal, parse_reading_time
from gale.session import spread
from gale.sources.tables import read_table

MEASURES = ("wind_speed", "power", "rotor_speed")
READING_COLUMNS = ("turbine_id", "reading_time", "reading_ts", "wind_speed", "power",
                   "rotor_speed", "received_at", "valid")


def read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turbine_readings")


def read_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turbines")


def parse_readings(raw: DataFrame, keep=()) -> DataFrame:
    """Typed readings, one row per raw row, with the further columns ``keep``.

    ``reading_time`` is kept as given; ``reading_ts`` is its parsed wall-clock
    time; measures become doubles; ``valid`` says whether the time and all
    three measures parsed.
    """
    out = raw.select(
        F.col("turbine_id"),
        F.col("reading_time"),
        parse_reading_time("reading_time").alias("reading_ts"),
        *[parse_decimal(m).alias(m) for m in MEASURES],
        F.col("received_at"),
        *keep,
    )
    valid = F.col("reading_ts").isNotNull()
    for m in MEASURES:
        valid = valid & F.col(m).isNotNull()
    return out.withColumn("valid", valid)


def fitted_measures(raw: DataFrame, keep=("turbine_id", "reading_time")) -> DataFrame:
    """Rows whose three measures all parse, with the measures as doubles.

    These are the rows that scaling and clustering fit on; repeats stay.
    """
    cols = [F.col(c) for c in keep] + [parse_decimal(m).alias(m) for m in MEASURES]
    out = raw.select(*cols)
    return out.where(F.col("wind_speed").isNotNull() & F.col("power").isNotNull()
                     & F.col("rotor_speed").isNotNull())


def cached_measures(raw: DataFrame) -> DataFrame:
    """Every reading's turbine_id, reading_time and measures as doubles, null where they do not parse.

    Cached, as parsing text costs more than reading its result again.
    """
    rows = spread(raw.select("turbine_id", "reading_time", *MEASURES))
    return rows.withColumns({m: parse_decimal(m) for m in MEASURES}).persist(StorageLevel.MEMORY_AND_DISK)


def model_key(c) -> F.Column:
    """Canonical turbine model code: trimmed, upper-cased, hyphens removed."""
    return F.upper(F.regexp_replace(F.trim(c), "-", ""))
