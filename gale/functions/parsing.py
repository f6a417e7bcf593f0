"""Column expressions that turn exported text into typed values.

Every parser returns null for text it cannot read instead of failing the
job, and all of them are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, because $ would also accept a line break after the value.
# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Reading times: yyyy-MM-dd HH:mm:ss (space or T) or yyyy/MM/dd HH:mm.
DASHED_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
SLASHED_TIME_PATTERN = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"
# Question times: as dashed reading times, with an optional trailing Z.
ISO_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})Z?\z"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
LEADING_INTEGER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Text to double: trimmed decimal or exponent form, anything else null.

    ``NA``, ``NaN``, empty text, infinities and comma decimal marks give null;
    sentinels such as ``-9999`` are numbers and pass through.
    """
    t = F.trim(_col(c))
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(_INF)), value)


def _field(t: Column, pos: int, length: int) -> Column:
    """A fixed-position digit field; the shape check before it guarantees digits there."""
    return F.substring(t, pos, length).try_cast("int")


def parse_reading_time(c) -> Column:
    """Reading-time text to ``timestamp_ntz`` (wall clock, no zone).

    Accepts ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` and
    ``yyyy/MM/dd HH:mm``; impossible dates and other text give null.  One
    regular expression checks the shape; fields are then read by position.
    """
    t = F.trim(_col(c))
    dashed = F.try_make_timestamp_ntz(_field(t, 1, 4), _field(t, 6, 2), _field(t, 9, 2),
                                      _field(t, 12, 2), _field(t, 15, 2), _field(t, 18, 2))
    slashed = F.try_make_timestamp_ntz(_field(t, 1, 4), _field(t, 6, 2), _field(t, 9, 2),
                                       _field(t, 12, 2), _field(t, 15, 2), F.lit(0))
    return (F.when(t.rlike(DASHED_TIME_PATTERN) & (_field(t, 18, 2) < 60), dashed)
            .when(t.rlike(SLASHED_TIME_PATTERN), slashed))


def parse_utc_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss[Z]`` read as UTC, to ``timestamp``."""
    t = F.trim(_col(c))
    ts = F.try_make_timestamp(_field(t, 1, 4), _field(t, 6, 2), _field(t, 9, 2),
                              _field(t, 12, 2), _field(t, 15, 2), _field(t, 18, 2), F.lit("UTC"))
    return F.when(t.rlike(ISO_TIME_PATTERN) & (_field(t, 18, 2) < 60), ts)


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` to ``date``; impossible dates and other text give null."""
    t = F.trim(_col(c))
    ts = F.try_make_timestamp_ntz(_field(t, 1, 4), _field(t, 6, 2), _field(t, 9, 2),
                                  F.lit(0), F.lit(0), F.lit(0))
    return F.when(t.rlike(DATE_PATTERN), ts.cast("date"))


def parse_truncated_int(c) -> Column:
    """Trimmed integer or decimal text to int, truncating toward zero.

    ``12.9`` gives 12 and ``-3.5`` gives -3; other text and values outside
    the int range give null.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(LEADING_INTEGER_PATTERN), whole.try_cast("int"))


def parse_strict_int(c) -> Column:
    """Untrimmed ``-?digits`` text within the int range to int, else null."""
    t = _col(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
