"""Feature vectors for MLlib estimators."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


def assemble_features(df: DataFrame, columns, output: str = "features") -> DataFrame:
    """Pack numeric ``columns``, in order, into one vector column; a null fails the job."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error").transform(df)
