"""Truncated SVD of the uncentred embedding matrix.

MLlib's distributed ``RowMatrix.computeSVD`` builds the d x d Gram matrix with
a tree aggregation over all partitions and solves the small eigenproblem on the
driver, so only d x d numbers leave the executors.  The left vectors
``U = A V / s`` are a column expression on the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gale.session import output_dir
from gale.sources.tables import read_table


def _sign_fix(v: np.ndarray) -> np.ndarray:
    """+1 or -1 per column so that each column's largest-magnitude entry (first on ties) is positive."""
    idx = np.argmax(np.abs(v), axis=0)
    signs = np.sign(v[idx, np.arange(v.shape[1])])
    signs[signs == 0] = 1.0
    return signs


def truncated_svd_of(rows: DataFrame, id_col: str, vec_col: str, k: int):
    """(s, V, U rows) of the top-``k`` SVD, V columns sign-fixed, U as a DataFrame (id, u)."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(array_to_vector(vec_col).alias("v")), "v")
    svd = RowMatrix(vectors).computeSVD(k)
    s, v = np.array(svd.s.toArray()), svd.V.toArray()
    v = v * _sign_fix(v)

    def coordinate(i: int) -> F.Column:
        direction = F.array(*[F.lit(float(x)) for x in v[:, i] / s[i]])
        return F.aggregate(F.zip_with(vec_col, direction, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)

    return s, v, rows.select(id_col, F.array(*[coordinate(i) for i in range(len(s))]).alias("u"))


def truncated_svd(spark: SparkSession, data_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """Top ``k`` singular values and right vectors; left coordinates go to ``<out_dir>/left``."""
    emb = read_table(spark, data_dir, "embeddings")
    usable = emb.where(F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull()))
    usable = usable.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    s, v, u_df = truncated_svd_of(usable, "vec_id", "embedding", k)
    out = out_dir or output_dir(spark, "truncated_svd")
    u_df.write.mode("overwrite").parquet(f"{out}/left")
    rows = [(i + 1, float(s[i]), [float(x) for x in v[:, i]]) for i in range(len(s))]
    return spark.createDataFrame(rows, "component int, singular_value double, v array<double>")
