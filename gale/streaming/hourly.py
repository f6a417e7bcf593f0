"""Hourly averages per turbine, kept up to date while telemetry streams in.

A correction may arrive long after its hour was published.  Readings are kept by
day, and each micro-batch averages the days that it touches anew, from the last
received version of each reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.plans.fleet import hourly_averages
from gale.plans.upsert import TABLE_COLUMNS, latest_versions
from gale.session import output_dir
from gale.sources.streams import stream_table
from gale.sources.telemetry import parse_readings
from gale.streaming.days import commit_days, read_results


def _averages_by_day(readings: DataFrame) -> DataFrame:
    return hourly_averages(latest_versions(readings)).withColumn("day", F.to_date("hour"))


def run_hourly_stream(raw: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start the stream; readings go to ``<out_dir>/readings``, averages to ``<out_dir>/hours``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        commit_days(parse_readings(batch).select(*TABLE_COLUMNS), F.to_date("reading_ts"), f"{out_dir}/readings",
                    f"{out_dir}/hours", batch_id, _averages_by_day)

    return (raw.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_hours(spark: SparkSession, out_dir: str, days=None) -> DataFrame:
    """The averages as they stand, of all days or of the given ones."""
    return read_results(spark, f"{out_dir}/hours", days)


def turbine_hourly_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream ``turbine_readings`` to its end and return the hourly averages."""
    out = out_dir or output_dir(spark, "turbine_hourly_stream")
    raw = stream_table(spark, data_dir, "turbine_readings", max_files_per_trigger=max_files_per_trigger)
    run_hourly_stream(raw, out, trigger={"availableNow": True}).awaitTermination()
    return read_hours(spark, out)
