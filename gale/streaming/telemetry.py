"""Telemetry ingest as an unbounded stream, surviving stops and restarts.

Raw readings are read as a file stream in the order they were written
(receipt order), parsed exactly as the batch ingest parses them, and each
micro-batch is committed once to the typed table and, for rows that do not
parse, to a quarantine table with the raw text.  Progress lives in the
checkpoint folder; a restarted query resumes from it, and a micro-batch
replayed after a crash finds its output already committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.plans.telemetry import unparsed_readings
from gale.session import output_dir
from gale.sources.streams import stream_table
from gale.sources.telemetry import READING_COLUMNS, parse_readings
from gale.streaming.commit import commit_batch


def run_telemetry_stream(raw: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start the ingest stream into ``<out_dir>/readings`` and ``<out_dir>/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        commit_batch(parse_readings(batch), f"{out_dir}/readings", batch_id)
        commit_batch(unparsed_readings(batch), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    return (raw.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed readings committed so far."""
    return spark.read.parquet(f"{out_dir}/readings").select(*READING_COLUMNS)


def telemetry_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Stream ``turbine_readings`` to its end into the typed table and return that table.

    A micro-batch takes many files, oldest first, so that a backlog keeps all cores busy.
    """
    out = out_dir or output_dir(spark, "telemetry_stream_ingest")
    raw = stream_table(spark, data_dir, "turbine_readings", max_files_per_trigger=max_files_per_trigger)
    run_telemetry_stream(raw, out, trigger={"availableNow": True}).awaitTermination()
    return read_ingested(spark, out)
