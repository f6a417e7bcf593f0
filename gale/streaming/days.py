"""Tables that a stream keeps by day, and results that follow them.

Late rows change days that were reported before.  Rows are therefore kept by day,
and each micro-batch computes anew only the days that it touches, from the rows of
those days alone.  A result stays readable meanwhile: a day's new rows appear by
one rename, and readers take the newest version of each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.streaming.commit import commit_batch


def read_days(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Rows of the table at ``root``, or only those of the given days (dates), without reading others."""
    rows = spark.read.parquet(root)
    return rows if days is None else rows.where(F.col("day").isin(list(days)))


def commit_days(batch: DataFrame, day: Column, rows_root: str, result_root: str, batch_id: int, compute) -> None:
    """Add ``batch`` to the rows and replace the results of its days by ``compute(rows of these days)``.

    Rows without a day are left out.  A micro-batch that runs again changes nothing.
    """
    spark = batch.sparkSession
    dated = batch.withColumn("day", day).where(F.col("day").isNotNull())
    commit_batch(dated, rows_root, batch_id, by="day")
    days = [r["day"] for r in read_days(spark, rows_root).where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
    if days:
        commit_batch(compute(read_days(spark, rows_root, days)), result_root, batch_id, by="day")


def read_results(spark: SparkSession, root: str, days=None) -> DataFrame:
    """The newest results of every day, or only of the given ones."""
    newest = read_days(spark, root, days).groupBy("day").agg(F.max("batch_id").alias("batch")).collect()
    paths = [f"{root}/batch_id={r['batch']}/day={r['day']}" for r in newest]
    schema = spark.read.parquet(root).drop("batch_id", "day").schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
