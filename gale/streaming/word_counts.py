"""Word counts per one-second batch of arrival, over a line stream.

Each micro-batch commits its lines' words once, with the id of the line, by day of
arrival, and counts the days that it touches anew (``gale.streaming.days``).  A line
may be delivered again, in any later batch, and lines may arrive in any order and
however late: counting keeps one copy of each line id, so nothing is lost and
nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.functions.text import split_words
from gale.functions.time import truncate_to_second
from gale.session import output_dir
from gale.sources.streams import stream_table
from gale.streaming.days import commit_days, read_results

STREAM_WORD_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT line_id, arrived_at, line FROM stream_lines),
words AS (
  SELECT date_trunc('second', arrived_at) AS batch_start,
         unnest(CASE WHEN rtrim(line, ' ') = '' AND line <> '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines)
SELECT batch_start, word, count(*) AS count FROM words GROUP BY batch_start, word"""


def words_by_line(lines: DataFrame) -> DataFrame:
    """line_id, the second of arrival, and the line's words."""
    return lines.select("line_id", truncate_to_second("arrived_at").alias("batch_start"), split_words("line").alias("words"))


def count_words(words: DataFrame) -> DataFrame:
    """(batch_start, word, count) of ``words_by_line`` rows, each line id counting once."""
    return (words.dropDuplicates(["line_id"]).select("batch_start", F.explode("words").alias("word"))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))


def run_word_count_stream(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start the stream; words go to ``<out_dir>/words``, counts to ``<out_dir>/counts``, progress to ``<out_dir>/checkpoint``."""
    by_day = lambda words: count_words(words).withColumn("day", F.to_date("batch_start"))

    def write(batch: DataFrame, batch_id: int) -> None:
        commit_days(words_by_line(batch), F.to_date("batch_start"), f"{out_dir}/words", f"{out_dir}/counts", batch_id, by_day)

    return (lines.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_word_counts(spark: SparkSession, out_dir: str, days=None) -> DataFrame:
    """Counts per (batch_start, word) over all committed lines, or those that arrived on ``days``."""
    return read_results(spark, f"{out_dir}/counts", days)


def stream_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count words per arrival second over ``stream_lines``, read as a stream to its end."""
    out = out_dir or output_dir(spark, "stream_word_counts")
    q = run_word_count_stream(stream_table(spark, data_dir, "stream_lines"), out,
                              trigger={"availableNow": True})
    q.awaitTermination()
    return read_word_counts(spark, out)
