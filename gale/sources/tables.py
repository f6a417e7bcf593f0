"""Readers for the Parquet tables a job works on.

Each table is one Parquet file or folder named ``<name>.parquet`` under a
data folder.  Reading through ``spark.read.parquet`` keeps column pruning
and filter push-down into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    if "://" in data_dir:
        return data_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
