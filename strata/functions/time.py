"""Timestamp parsing, durations and calendar attributes.

Trip timestamps arrive without a zone (``timestamp_ntz``). Everything here works on the wall-clock value
directly, so results do not depend on the session time zone; for zone-aware timestamps the instant is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

# The one text layout accepted for exported trip times.
EXACT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Monthly trip files are named trips_YYYY-MM.parquet; the month in the name is the source period.
PERIOD_PATTERN = r"([0-9]{4})-([0-9]{2})"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_exact_timestamp(col: Column | str) -> Column:
    """Text of exactly ``yyyy-MM-dd HH:mm:ss`` becomes that wall-clock timestamp; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(EXACT_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def epoch_seconds(col: Column | str, dtype: DataType) -> Column:
    """Whole seconds since the epoch, rounded down; a ``timestamp_ntz`` wall clock is read as UTC."""
    c = _c(col)
    if isinstance(dtype, TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), c)
        return F.floor(micros / F.lit(1_000_000))
    return F.unix_seconds(c)


def duration_minutes(start: Column | str, end: Column | str, dtype: DataType) -> Column:
    """(whole epoch seconds of ``end`` - those of ``start``) / 60; fractional or negative values stay."""
    return (epoch_seconds(end, dtype) - epoch_seconds(start, dtype)) / F.lit(60.0)


def day_of_week(col: Column | str) -> Column:
    """Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(_c(col))


def weekday(col: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(col))


def is_weekend(col: Column | str) -> Column:
    """True on Saturday and Sunday (day_of_week 7 or 1)."""
    return day_of_week(col).isin(1, 7)


def calendar_names(col: Column | str) -> tuple[Column, Column]:
    """Full English day and month names, e.g. ("Monday", "January")."""
    c = _c(col)
    return F.date_format(c, "EEEE"), F.date_format(c, "MMMM")


def period_of_file(col: Column | str) -> tuple[Column, Column]:
    """(year, month) named in a monthly file name such as ``trips_2025-03.parquet``."""
    c = _c(col)
    year = F.regexp_extract(c, PERIOD_PATTERN, 1)
    month = F.regexp_extract(c, PERIOD_PATTERN, 2)
    return (
        F.when(year != "", year.cast("int")),
        F.when(month != "", month.cast("int")),
    )
