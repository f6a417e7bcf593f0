"""Ingest of plain text lines, from files or a socket, into a table of numbered lines.

A raw line has no identity.  Each micro-batch gives its lines ids above all earlier
ones and the time it took them in, and commits them once, so that a restart neither
loses nor repeats a line nor changes an id.  The table can then be streamed on, as
the word count does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.session import output_dir
from gale.streaming.commit import commit_batch
from gale.streaming.word_counts import run_word_count_stream

LINE_SCHEMA = "line_id bigint, arrived_at timestamp_ntz, line string"


def stream_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files in ``folder``, new files included; a line ends at a line feed, a carriage return or both."""
    return spark.readStream.text(folder).withColumnRenamed("value", "line")


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines sent by a text server.  It can't send them again, so those in flight are lost if the job stops."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load().withColumnRenamed("value", "line")


def _next_id(spark: SparkSession, root: str, batch_id: int) -> int:
    """The first free id, from the last batch that had lines."""
    for earlier in range(batch_id - 1, -1, -1):
        last = spark.read.parquet(f"{root}/batch_id={earlier}").agg(F.max("line_id")).first()[0]
        if last is not None:
            return last + 1
    return 0


def number_lines(lines: DataFrame, start: int) -> DataFrame:
    """``lines`` with different ids from ``start`` on, without a shuffle: the tasks take turns."""
    tasks = lines.rdd.getNumPartitions()
    place = F.monotonically_increasing_id()
    task, row = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
    return lines.select((F.lit(start) + row * tasks + task).alias("line_id"), F.localtimestamp().alias("arrived_at"), "line")


def run_line_stream(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start the ingest of ``lines`` (column ``line``) into ``<out_dir>/lines``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        root = f"{out_dir}/lines"
        commit_batch(number_lines(batch, _next_id(batch.sparkSession, root, batch_id)), root, batch_id)

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def stream_numbered_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested lines as a stream of their own."""
    return spark.readStream.schema(LINE_SCHEMA).parquet(f"{out_dir}/lines")


def ingest_lines(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Take in all lines that are there, count their words under ``<out_dir>/counts``, and return the table of lines."""
    spark = lines.sparkSession
    out, trigger = out_dir or output_dir(spark, "line_stream_ingest"), {"availableNow": True}
    run_line_stream(lines, out, trigger).awaitTermination()
    run_word_count_stream(stream_numbered_lines(spark, out), f"{out}/counts", trigger).awaitTermination()
    return spark.read.schema(LINE_SCHEMA).parquet(f"{out}/lines").select("line_id", "arrived_at", "line")
