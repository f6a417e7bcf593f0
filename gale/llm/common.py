"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.session import checkpoint_root
from gale.sources.tables import read_table


def read_columns(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The given columns of one table; the scan reads no others."""
    return read_table(spark, data_dir, name).select(*columns)


def stored(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    The copy survives the loss of executors, is computed once however often it
    is used, and tells the planner its true size, so that small tables are
    broadcast by Spark's own byte threshold and large ones are not.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *added: str) -> DataFrame:
    """``df`` without columns that bear the name of an added one, so results have no name twice."""
    names = {a.lower() for a in added}
    return df.drop(*[c for c in df.columns if c.lower() in names])


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(texts: pa.Array, letters: int) -> Iterator[pa.Array]:
    """``texts`` in parts that end where another ``letters`` bytes are full; one at least, which may be empty."""
    full = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // letters
    cuts = [0, *np.flatnonzero(np.diff(full)) + 1, len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False))
