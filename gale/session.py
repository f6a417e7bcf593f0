"""Session-level helpers: shared folders, size-checked broadcasts, materialisation.

The caller owns the SparkSession.  Nothing here changes query semantics; it
only decides where intermediate tables live and how small tables are joined.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count for which a table is hinted as a broadcast side.  Small
# tables here are model-sized (centres, flags, per-turbine statistics); above
# this bound they are joined by shuffle and adaptive execution handles skew.
BROADCAST_ROW_LIMIT = 2_000_000

OUTPUT_DIR_CONF = "gale.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Only a local
    session without that setting gets a fresh private temporary folder; on a
    cluster the setting is required, because a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gale-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the side outputs (tables, CSV folders) of one job run.

    ``gale.output.dir`` chooses the parent; otherwise the shared checkpoint
    folder is used.  Each call returns a new sub-folder, so a run never
    deletes anything it did not create.
    """
    parent = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_root(spark)
    return _join(parent, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(parent: str, child: str) -> str:
    if "://" in parent:
        return parent.rstrip("/") + "/" + child
    return os.path.join(parent, child)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               row_bound: int | None = None) -> DataFrame:
    """Join ``big`` with a table that is small when ``row_bound`` proves it.

    The broadcast hint is given only when the caller supplies a row bound
    under ``BROADCAST_ROW_LIMIT``.  Otherwise the join is left to the planner,
    which still broadcasts by measured size and splits skewed partitions
    under adaptive execution.
    """
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)


def bounded_rows(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> int | None:
    """Row count of ``small`` when it is at most ``limit``, else None; meant as ``row_bound`` for ``join_small``."""
    n = small.count()
    return n if n <= limit else None


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join with ``small`` broadcast only after its size is checked.

    The small side is often an aggregate of the big table (per-turbine
    statistics, cluster flags).  It is cached when its size is checked, so
    the join reuses it instead of recomputing it from the big table; a lost
    cache block is recomputed from its lineage.
    """
    cached = small.persist(StorageLevel.MEMORY_AND_DISK)
    return join_small(big, cached, on=on, how=how, row_bound=bounded_rows(cached, limit))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the default parallelism before they are used several times."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def store_small(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into Parquet under the shared checkpoint folder and read it back.

    The copy is a plain file scan with real size statistics and no lineage
    back to the tables it was computed from.
    """
    spark = df.sparkSession
    path = _join(checkpoint_root(spark), f"small-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def model_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A model-sized table built on the driver, stored once under the checkpoint folder.

    Reading it back gives later plans a file scan in the JVM with real size
    statistics (so joins against it can be broadcast), instead of a table that
    re-runs Python workers on every use.
    """
    return store_small(spark.createDataFrame(rows, schema).coalesce(1))
