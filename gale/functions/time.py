"""Time conversions as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_time(c, fmt: str = TEXT_FORMAT) -> Column:
    """Wall-clock text of a timestamp; fractional seconds are dropped."""
    return F.date_format(_col(c), fmt)


def epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock time read in the session zone."""
    return F.unix_seconds(_col(c).cast("timestamp"))


def truncate_to_second(c) -> Column:
    """A ``timestamp_ntz`` cut to its whole second, independent of the session zone."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                                F.floor(F.second(t)).cast("decimal(8,6)"))


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (both wall-clock times)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
