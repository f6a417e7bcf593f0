"""Table profiling: summary statistics, value counts and correlation.

Every statistic is one distributed aggregation with map-side partial
aggregation, so a hot key or a huge table never lands in a single task.
Results are model-sized (a handful of rows).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from gale.functions.parsing import DECIMAL_PATTERN

SUMMARIES = ("count", "mean", "stddev", "min", "max")


def _numeric_view(df: DataFrame, c: str) -> F.Column:
    """The column as doubles; text counts only where it reads wholly as a decimal number."""
    field = df.schema[c].dataType
    if isinstance(field, NumericType):
        return F.col(c).cast("double")
    if isinstance(field, StringType):
        return F.when(F.col(c).rlike(DECIMAL_PATTERN), F.col(c).try_cast("double"))
    return F.lit(None).cast("double")


def describe_columns(df: DataFrame, columns=None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, as text.

    One row per statistic (``summary``) and one text column per input column.
    Numbers are ordered numerically and text lexically by code point; text
    contributes to mean and deviation only where it reads as a number.
    """
    columns = list(columns or df.columns)
    aggs = []
    for j, c in enumerate(columns):
        x = _numeric_view(df, c)
        aggs += [F.count(c).alias(f"n{j}"), F.avg(x).alias(f"m{j}"),
                 F.stddev_samp(x).alias(f"s{j}"), F.min(c).alias(f"lo{j}"),
                 F.max(c).alias(f"hi{j}")]
    stats = df.agg(*aggs)
    rows = []
    for i, name in enumerate(SUMMARIES):
        prefix = ["n", "m", "s", "lo", "hi"][i]
        rows.append(F.struct(F.lit(name).alias("summary"),
                             *[F.col(f"{prefix}{j}").cast("string").alias(c)
                               for j, c in enumerate(columns)]))
    return stats.select(F.inline(F.array(*rows)))


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, as (a, b, r) rows.

    Only rows where every column is non-null count.  r is null when either
    deviation is zero or fewer than two rows count; the diagonal is exactly 1
    otherwise.  One aggregation computes all pairs.
    """
    columns = list(columns)
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    aggs = [F.count(F.lit(1)).alias("_n")]
    for j, c in enumerate(columns):
        aggs.append(F.stddev_samp(c).alias(f"_sd{j}"))
    for i, j in product(range(len(columns)), repeat=2):
        if i < j:
            aggs.append(F.covar_samp(columns[i], columns[j]).alias(f"_cv{i}_{j}"))
    stats = complete.agg(*aggs)
    entries = []
    for i, j in product(range(len(columns)), repeat=2):
        sd_i, sd_j = F.col(f"_sd{i}"), F.col(f"_sd{j}")
        ok = (F.col("_n") >= 2) & (sd_i > 0) & (sd_j > 0)
        if i == j:
            r = F.when(ok, F.lit(1.0))
        else:
            cov = F.col(f"_cv{min(i, j)}_{max(i, j)}")
            r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / (sd_i * sd_j))))
        entries.append(F.struct(F.lit(columns[i]).alias("a"), F.lit(columns[j]).alias("b"),
                                r.cast("double").alias("r")))
    return stats.select(F.inline(F.array(*entries)))
