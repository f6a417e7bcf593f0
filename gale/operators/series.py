"""Time-ordered analysis of many series, each split into days.

A series may hold a large part of all rows, so none is put in order as a whole.
Rows are ordered within one (series, day), which is small, and what passes from
day to day comes from a table with one row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gale.session import store_small


def episodes(rows: DataFrame, series: str, time: str, hit: Column) -> DataFrame:
    """Longest unbroken runs of rows with ``hit``: (series, started_at, ended_at, readings, ongoing).

    Times differ within a series and ``hit`` is never null.  ``ongoing`` marks
    the run that ends its series.

    A run's number is the count of rows without ``hit`` before it.  The parts of a
    run that crosses midnight have the same number.
    """
    day = [series, "_day"]
    marked = rows.select(series, time, hit.alias("_hit"), F.to_date(time).alias("_day"))
    so_far = F.sum((~F.col("_hit")).cast("long")).over(Window.partitionBy(*day).orderBy(time))
    # One row for each part of a run, and one for all rows of the day without a hit.
    parts = store_small(marked.withColumn("_run", F.when(F.col("_hit"), so_far)).groupBy(*day, "_run").agg(
        F.min(time).alias("_start"), F.max(time).alias("_end"), F.count("*").alias("_n")))
    days = parts.groupBy(*day).agg(F.coalesce(F.sum(F.when(F.col("_run").isNull(), F.col("_n"))), F.lit(0)).alias("_clear"))
    by_day, whole = Window.partitionBy(series).orderBy("_day"), Window.partitionBy(series)
    days = days.select(*day, (F.sum("_clear").over(by_day) - F.col("_clear")).alias("_before"), F.sum("_clear").over(whole).alias("_all"))
    joined = parts.where(F.col("_run").isNotNull()).join(days, day)
    return (joined.groupBy(series, (F.col("_before") + F.col("_run")).alias("_number"))
            .agg(F.min("_start").alias("started_at"), F.max("_end").alias("ended_at"), F.sum("_n").alias("readings"),
                 F.first(F.col("_all")).alias("_all"))
            .select(series, "started_at", "ended_at", "readings", (F.col("_number") == F.col("_all")).alias("ongoing")))


def with_next(rows: DataFrame, series: str, time: str, name: str) -> DataFrame:
    """``rows`` with the time of the series' next row as ``name``, null for the last one; times differ within a series.

    Rows without a series or time are left out.
    """
    day = [series, "_day"]
    # The join below drops these rows too, but Spark would filter its two sides differently and so compute ``rows`` for each.
    marked = rows.withColumn("_day", F.to_date(time)).where(F.col(series).isNotNull() & F.col("_day").isNotNull())
    first = marked.groupBy(*day).agg(F.min(time).alias("_first"))
    later = first.select(*day, F.lead("_first").over(Window.partitionBy(series).orderBy("_day")).alias("_later"))
    following = F.lead(time).over(Window.partitionBy(*day).orderBy(time))
    return (marked.withColumn(name, following).join(later, day)
            .withColumn(name, F.coalesce(name, "_later")).drop("_day", "_later"))
