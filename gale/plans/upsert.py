"""Current-readings table maintained by upserting daily batches of receipts.

The table holds one row per (turbine_id, reading_ts): the version with the
greatest ``received_at``, ties broken by the greatest (wind, power, rotor)
with null lowest.  That rule is a maximum, so merging is associative and
idempotent: applying batches one by one, all at once, or twice gives the
same table.

Layout, all under one folder owned by the job:

* ``versions/<name>/reading_month=<first day>``: Parquet.  Each commit writes
  the months that its batches touch to a new version and changes no older
  one; late receipts touch a few past months, never the whole table.
* ``log/batch_id=<n>``: one entry per commit, with the batch days it applied
  and the months its version holds.  The entry appears by one atomic rename,
  which switches the table to the new months and marks the days as applied at
  once.  A stop before it leaves the table as it was, and a rerun applies
  those days again.

A month's current rows are in the last version that holds it.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.plans.telemetry import PARSED_READINGS_SQL
from gale.session import output_dir
from gale.sources.telemetry import MEASURES, parse_readings, read_raw_readings
from gale.streaming.commit import commit_batch

KEY = ["turbine_id", "reading_ts"]
TABLE_COLUMNS = ["turbine_id", "reading_ts", *MEASURES, "received_at"]
TABLE_SCHEMA = ("turbine_id bigint, reading_ts timestamp_ntz, " + "".join(f"{m} double, " for m in MEASURES)
                + "received_at timestamp_ntz")
LOG_SCHEMA = "batch_day date, reading_month date, version string"


def _month(c: str) -> F.Column:
    return F.trunc(F.to_date(c), "month")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per key: the greatest (received_at, wind, power, rotor), nulls lowest."""
    best = F.max(F.struct("received_at", *MEASURES)).alias("_best")
    return rows.groupBy(*KEY).agg(best).select(
        *KEY, *[F.col(f"_best.{m}").alias(m) for m in MEASURES], F.col("_best.received_at").alias("received_at"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, table_dir: str) -> list:
    """Entries of all commits in order; their number is bounded by calendar days and months."""
    if not _exists(spark, f"{table_dir}/log"):
        return []
    log = spark.read.schema(f"{LOG_SCHEMA}, batch_id long").parquet(f"{table_dir}/log")
    return sorted(log.collect(), key=lambda r: r["batch_id"])


def current_table(spark: SparkSession, table_dir: str, months=None, log=None) -> DataFrame:
    """The table as of the last commit, or only its given months; ``log`` saves reading the log again."""
    log = read_log(spark, table_dir) if log is None else log
    newest = {r["reading_month"]: r["version"] for r in log if r["version"]}
    paths = [f"{table_dir}/versions/{v}/reading_month={m}" for m, v in newest.items() if months is None or m in months]
    return spark.read.schema(TABLE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TABLE_SCHEMA)


def touched_months(rows: DataFrame) -> list[dt.date]:
    """First days of the months in ``rows``; rows stored in folders named by month are not read for it."""
    folders = [re.search(r".*/reading_month=([0-9-]+)/", f) for f in rows.inputFiles()]
    if folders and all(folders):
        return sorted({dt.date.fromisoformat(f[1]) for f in folders})
    return [r["m"] for r in rows.select(_month("reading_ts").alias("m")).distinct().collect()]


def upsert_batches(spark: SparkSession, table_dir: str, rows: DataFrame, days) -> None:
    """Merge ``rows``, the parsed ones received on ``days``, into the table and record those days."""
    touched = touched_months(rows)
    version, log = uuid.uuid4().hex, read_log(spark, table_dir)
    if touched:
        merged = latest_versions(rows.select(*TABLE_COLUMNS).unionByName(current_table(spark, table_dir, touched, log)))
        # Adaptive execution splits a large month over several writers.
        merged.withColumn("reading_month", _month("reading_ts")).hint("rebalance", "reading_month") \
            .write.partitionBy("reading_month").parquet(f"{table_dir}/versions/{version}")
    entries = [(d, None, None) for d in days] + [(None, m, version) for m in touched]
    number = max((r["batch_id"] for r in log), default=-1) + 1
    if not commit_batch(spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1), f"{table_dir}/log", number):
        raise RuntimeError(f"another job committed to {table_dir} at the same time; run this one again")


def upsert_daily(spark: SparkSession, raw: DataFrame, table_dir: str, days_per_commit: int = 1) -> None:
    """Apply every pending receipt day of ``raw`` in order, ``days_per_commit`` days per commit."""
    day = F.to_date("received_at")
    all_days = sorted(r["d"] for r in raw.select(day.alias("d")).distinct().collect())
    done = {r["batch_day"] for r in read_log(spark, table_dir)}
    pending = [d for d in all_days if d not in done]
    commits = [pending[i:i + days_per_commit] for i in range(0, len(pending), days_per_commit)]
    if not commits:
        return
    # Rows are parsed and dealt to their commits once, so that no commit reads those of others.  The
    # folders' names tell which months a commit touches.
    number = spark.createDataFrame([(d, i) for i, days in enumerate(commits) for d in days], "_day date, _commit int")
    rows = parse_readings(raw.withColumn("_day", day).join(F.broadcast(number), "_day").select(*raw.columns, "_commit"), keep=["_commit"])
    dealt = f"{output_dir(spark, 'pending_readings')}/rows"
    (rows.where(F.col("reading_ts").isNotNull()).select(*TABLE_COLUMNS, "_commit", _month("reading_ts").alias("reading_month"))
     .hint("rebalance", "_commit", "reading_month").write.partitionBy("_commit", "reading_month").parquet(dealt))
    for i, days in enumerate(commits):
        own = f"{dealt}/_commit={i}"
        rows = spark.read.schema(TABLE_SCHEMA).parquet(own) if _exists(spark, own) else spark.createDataFrame([], TABLE_SCHEMA)
        upsert_batches(spark, table_dir, rows, days)


TELEMETRY_INCREMENTAL_UPSERT_SQL = f"""
WITH {PARSED_READINGS_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY turbine_id, reading_ts ORDER BY received_at DESC,
             wind_speed DESC NULLS LAST, power DESC NULLS LAST, rotor_speed DESC NULLS LAST) AS rn
           FROM parsed WHERE reading_ts IS NOT NULL)
SELECT turbine_id, reading_ts, wind_speed, power, rotor_speed, received_at FROM ranked WHERE rn = 1"""


def telemetry_incremental_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 days_per_commit: int = 31) -> DataFrame:
    """Upsert every receipt day of ``turbine_readings`` in order; return the current table.

    A scheduler applying one day per run uses ``days_per_commit=1``; catching
    up on history commits several days at once, which gives the same table.
    """
    table_dir = out_dir or output_dir(spark, "telemetry_incremental_upsert")
    upsert_daily(spark, read_raw_readings(spark, data_dir), table_dir, days_per_commit)
    return current_table(spark, table_dir)


