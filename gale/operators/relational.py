"""Relational building blocks used by the jobs: projections, filters, joins, counts and sorts.

Each is one DataFrame operation, so Catalyst still sees the whole plan:
filters reach the Parquet scan, projections prune columns, and counts
aggregate partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, columns, names=None) -> DataFrame:
    """Select ``columns`` and, when ``names`` is given, rename them by position."""
    out = df.select(*[_col(c) for c in columns])
    return out.toDF(*names) if names is not None else out


def filter_equal(df: DataFrame, column, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; nulls never match."""
    return df.where(_col(column) == F.lit(value))


def filter_range(df: DataFrame, column, low, high) -> DataFrame:
    """Rows with ``low < column < high``; both ends exclusive, nulls drop out."""
    c = _col(column)
    return df.where((c > F.lit(low)) & (c < F.lit(high)))


def count_where(df: DataFrame, predicate: Column, name: str = "count") -> DataFrame:
    """One row: the number of rows matching ``predicate``."""
    return df.where(predicate).agg(F.count(F.lit(1)).alias(name))


def frequent_values(df: DataFrame, column: str, where: Column | None = None, more_than: int = 10,
                    name: str = "count") -> DataFrame:
    """Rows per value (null its own group) above ``more_than``, least frequent first."""
    rows = df if where is None else df.where(where)
    return (rows.groupBy(column).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > more_than).orderBy(F.col(name).asc()))


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of ``column``."""
    return df.select(column).distinct().orderBy(column)


def sort_rows(df: DataFrame, by, n: int | None = None) -> DataFrame:
    """Rows sorted ascending (nulls first); with ``n``, only the first ``n`` (a top-k, no full sort)."""
    out = df.orderBy(*[_col(c).asc_nulls_first() for c in ([by] if isinstance(by, str) else by)])
    return out.limit(n) if n is not None else out


def limit_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def join_tags(items: DataFrame, tags: DataFrame, key: str, tag_key: Column) -> DataFrame:
    """Inner one-to-many join of ``items`` to ``tags`` on ``key``; ``tag_key`` types the tag side's key.

    Both sides keep their repeats, so repeated rows multiply.  The planner
    broadcasts a side it measures as small and shuffles both otherwise.
    """
    keyed = tags.withColumn(key, tag_key)
    return items.join(keyed, on=key, how="inner")
