"""Streaming reads of the tables in a data folder.

A table is ``<data_dir>/<name>.parquet``: a folder of part files, or one file.
The file stream source watches folders, so a single-file table is streamed
from its parent folder with a file-name filter.  ``max_files_per_trigger``
takes files oldest first, which replays a table in the order it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gale.sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded DataFrame over the table's files, with the table's own schema."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
