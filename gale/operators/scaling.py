"""Scaling by sample standard deviation without centring.

The statistics are one distributed aggregation (partial aggregation on the
map side).  Fleet-wide statistics are three numbers and reach the driver as
literals; per-group statistics stay a table joined back on the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gale.session import bounded_rows, join_small, store_small


def _safe_ratio(x: F.Column, s: F.Column) -> F.Column:
    # 0 when the deviation is 0 or undefined (fewer than two rows).
    return F.when(s.isNull() | (s == 0) | F.isnan(s), F.lit(0.0)).otherwise(x / s)


def scale_features(df: DataFrame, columns, by=(), prefix="scaled_", keep=None,
                   group_count: int | None = None) -> DataFrame:
    """Divide each of ``columns`` by its sample standard deviation.

    With ``by`` the deviation is taken per group, so one group's rows never
    change another group's output.  ``group_count`` is a known bound on the
    number of groups; it lets the statistics table be broadcast.  Output keeps
    ``keep`` (default: all input columns) and adds ``prefix + column``.
    """
    columns = list(columns)
    by = list(by)
    keep = list(df.columns) if keep is None else list(keep)
    stats = [F.stddev_samp(c).alias(f"_s_{c}") for c in columns]
    if not by:
        row = df.agg(*stats).first()
        scaled = [_safe_ratio(F.col(c), F.lit(row[f"_s_{c}"]).cast("double")).alias(prefix + c)
                  for c in columns]
        return df.select(*[F.col(c) for c in keep], *scaled)
    # Stored, so that rows which are read several times get the same deviations each time.
    table = store_small(df.groupBy(*by).agg(*stats))
    group_count = group_count or bounded_rows(table)
    joined = join_small(df, table, on=by, row_bound=group_count)
    scaled = [_safe_ratio(F.col(c), F.col(f"_s_{c}")).alias(prefix + c) for c in columns]
    return joined.select(*[F.col(c) for c in keep], *scaled)
