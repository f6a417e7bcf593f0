"""CSV sources and sinks.

Positional reads take an explicit all-string schema, so columns are named by
position whatever the header says and no value is guessed or trimmed.

Files written here keep every value: blanks, quotes and line breaks stay, null
is an empty field and the empty text a pair of quotes.  ``read_exact_csv`` reads
them back the same.  A value may hold line breaks, so one task reads a whole
file; the writers therefore split large results into many files.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Blanks stay, and a quote inside a quoted value is doubled, as is standard.
_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
_WRITTEN = {**_TEXT, "lineSep": "\n"}
# Spark takes values equal to ``nullValue`` for null. With a value that no text holds, only empty fields are null.
_WRITTEN_READ = {**_WRITTEN, "multiLine": "true", "nullValue": "\u0000null"}


def string_schema(names) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_csv_positional(spark: SparkSession, path: str, names, header: bool = True,
                        **options) -> DataFrame:
    """Read CSV as text columns named by position.

    The header line, if any, is skipped and its names are ignored.  Values
    are not trimmed, quoted ones may hold line breaks, and an empty field reads
    as null.  Where no value holds a line break, ``multiLine="false"`` lets many
    tasks share a large file.
    """
    reader = spark.read.schema(string_schema(names)).option("header", str(header).lower())
    reader = reader.option("enforceSchema", "true").option("mode", "PERMISSIVE")
    return reader.options(**{**_TEXT, "multiLine": "true", **options}).csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: StructType, header: bool = False, **options) -> DataFrame:
    """Rows exactly as a writer of this module got them."""
    return spark.read.schema(schema).options(header=header, **_WRITTEN_READ, **options).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace ``path`` with CSV part files (headerless by default)."""
    df.write.mode("overwrite").options(header=header, **_WRITTEN).csv(path)


def write_csv_by_key(df: DataFrame, path: str, key: str, folder: str | None = None) -> None:
    """Write one headerless CSV folder per value of ``key`` under ``path``.

    Folders are named ``<folder>=<value>`` (``folder`` defaults to
    ``<key>_part``).  Only the keys present in ``df`` are replaced; other
    folders stay.  The key also stays in every row: the folder column is a
    copy of it.
    """
    folder = folder or f"{key}_part"
    # Rebalancing sizes the writers by bytes: a hot key gets as many as it fills, small keys share one.
    (df.withColumn(folder, F.col(key)).hint("rebalance", F.col(folder))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder)
     .option("header", "false").options(**_WRITTEN).csv(path))


def read_csv_shards(spark: SparkSession, root: str, schema: StructType, key: str,
                    folder: str | None = None, keys=None) -> DataFrame:
    """Union of the per-key CSV folders written by ``write_csv_by_key``.

    Reads every existing key folder (or only ``keys``), only files ending in
    ``.csv``, ignoring marker files; repeated rows stay.  Folder pruning turns
    a ``keys`` list into a partition filter, so unlisted folders are not read.
    """
    folder = folder or f"{key}_part"
    df = read_exact_csv(spark, root, schema, pathGlobFilter="*.csv", basePath=root)
    if keys is not None:
        df = df.where(F.col(folder).isin(list(keys)))
    return df.drop(folder)


def export_csv_parts(df: DataFrame, directory: str, prefix: str = "sub_", now: _dt.datetime | None = None) -> str:
    """Write ``df`` as a folder of CSV parts, each with the header line, by as many tasks as ``df`` has.

    The folder is named as the file of ``export_single_csv`` without ``.csv``
    and must not exist.  Returns its path.
    """
    target = _child(directory, prefix + (now or _dt.datetime.now()).strftime("%Y-%m-%d-%H-%M"))
    df.write.mode("errorifexists").option("header", "true").options(**_WRITTEN).csv(target)
    return target


def export_single_csv(df: DataFrame, directory: str, prefix: str = "sub_",
                      now: _dt.datetime | None = None) -> str:
    """Write ``df`` as one CSV file with a single header line.

    The file is named ``<prefix>yyyy-MM-dd-HH-mm.csv`` from ``now`` (default:
    the local time of the run) and placed in ``directory``.  One file has one
    writer, so rows meet in a single task only at that final write: the
    shuffle into it keeps every earlier step (reading shards, computing the
    rows) parallel.  Returns the file's path.
    """
    stamp = (now or _dt.datetime.now()).strftime("%Y-%m-%d-%H-%M")
    staging = _child(directory, f"_{prefix}{stamp}_{uuid.uuid4().hex[:12]}_staging")
    (df.repartition(1).write.mode("errorifexists").option("header", "true").options(**_WRITTEN)
     .csv(staging))
    target = _child(directory, f"{prefix}{stamp}.csv")
    _rename_single_part(df.sparkSession, staging, target)
    return target


def _child(parent: str, name: str) -> str:
    return parent.rstrip("/") + "/" + name if "://" in parent else os.path.join(parent, name)


def _rename_single_part(spark: SparkSession, staging: str, target: str) -> None:
    """Move the one part file of ``staging`` to ``target`` with the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    dst = jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(dst):
        raise FileExistsError(target)
    if not fs.rename(parts[0], dst):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    # The staging folder was created by this call and now holds only markers.
    fs.delete(src_dir, True)
