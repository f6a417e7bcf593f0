"""Submissions of anomaly labels: merged from per-turbine folders, or written in many parts.

Labels are written as one headerless CSV folder per turbine; only the
turbines present in a run are replaced.  The merge reads every existing
turbine folder (only ``.csv`` files, markers ignored) as one table, so
listing and reading are distributed, and writes a single CSV file with one
header line named with the run's minute stamp.  A result too large for one
file is published as a folder of CSV files instead, written by many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from gale.plans.anomaly import density_labels
from gale.session import output_dir
from gale.sources.csv import export_csv_parts, export_single_csv, read_csv_shards, read_exact_csv
from gale.sources.telemetry import read_raw_readings

LABEL_SCHEMA = StructType([StructField("turbine_id", LongType()), StructField("reading_time", StringType()),
                           StructField("label", IntegerType())])


def merge_label_shards(spark: SparkSession, root: str, out_dir: str, keys=None,
                       now: _dt.datetime | None = None) -> tuple[DataFrame, str]:
    """Union of the turbine folders under ``root`` and the path of the merged CSV file."""
    rows = read_csv_shards(spark, root, LABEL_SCHEMA, "turbine_id", keys=keys)
    path = export_single_csv(rows, out_dir, prefix="sub_", now=now)
    return rows, path


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """A submission read back: one file with a header, or a folder of them."""
    return read_exact_csv(spark, path, LABEL_SCHEMA, header=True)


def anomaly_submission_parts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-turbine density labels as a submission of many CSV files in a new folder under ``out_dir``, read back.

    The files are sized by bytes, so their number grows with the labels.
    """
    labels = density_labels(read_raw_readings(spark, data_dir)).hint("rebalance")
    return read_submission(spark, export_csv_parts(labels, out_dir or output_dir(spark, "anomaly_submission_parts")))
