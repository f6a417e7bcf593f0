"""Exactly-once output of micro-batches written with ``foreachBatch``.

A micro-batch may run again after a restart (its output was written but the
checkpoint had not yet recorded it).  Each attempt writes to a fresh staging
folder and then renames it to ``<root>/batch_id=<id>``.  A rename is atomic
on distributed file systems, so the first complete attempt wins; a later
attempt finds the folder present and removes only its own staging copy.
Readers read ``<root>`` as a table partitioned by ``batch_id``; staging
folders start with ``_`` and are ignored by Spark's file listing.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def commit_batch(df: DataFrame, root: str, batch_id: int, by: str | None = None) -> bool:
    """Write ``df`` as micro-batch ``batch_id`` of the table at ``root``, once, in a folder for each value of ``by``.

    Returns False when that batch was already committed by an earlier attempt.
    """
    spark = df.sparkSession
    target = f"{root}/batch_id={int(batch_id)}"
    fs, target_path = _fs(spark, target)
    if fs.exists(target_path):
        return False
    staging = f"{root}/_staging/{int(batch_id)}-{uuid.uuid4().hex}"
    # Rebalancing gives each folder few files, and a large one as many as it fills.
    writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
    writer.mode("errorifexists").parquet(staging)
    _, staging_path = _fs(spark, staging)
    fs.mkdirs(target_path.getParent())
    if _rename_new(spark, staging_path, target_path):
        return True
    # Another attempt committed first; the staging folder is this attempt's own.
    fs.delete(staging_path, True)
    return False


def _rename_new(spark, source, target) -> bool:
    """Rename a folder unless the target exists; a plain rename would move it inside that folder."""
    hadoop, gateway = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._gateway
    files = hadoop.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(source, target, gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True
