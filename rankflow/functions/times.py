"""Log timestamp conversion and date part extraction.

The click logs store times as millisecond offsets from ``LOG_ORIGIN_MS``. Dates and hours are computed with
integer arithmetic, so they are in UTC regardless of the session or system time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankflow.functions.columns import ColumnOrName, as_column

# Unix time in milliseconds that corresponds to log offset 0.
LOG_ORIGIN_MS = 1465876799998

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

SATURDAY = 5


def period_number(time_ms: ColumnOrName, period_ms: int) -> Column:
    """Return the zero-based index of the fixed-length period containing ``time_ms``, using floor division."""
    return F.floor(as_column(time_ms) / period_ms)


def log_timestamp(ts_ms: ColumnOrName, origin_ms: int = LOG_ORIGIN_MS) -> Column:
    """Convert a log time offset to a timestamp."""
    return F.timestamp_millis(as_column(ts_ms) + origin_ms)


def log_date(ts_ms: ColumnOrName, origin_ms: int = LOG_ORIGIN_MS) -> Column:
    """Convert a log time offset to a UTC date."""
    return F.date_from_unix_date(
        period_number(as_column(ts_ms) + origin_ms, DAY_MS).cast("int")
    )


def log_hour(ts_ms: ColumnOrName, origin_ms: int = LOG_ORIGIN_MS) -> Column:
    """Convert a log time offset to a timestamp truncated to the UTC hour."""
    return F.timestamp_millis(
        period_number(as_column(ts_ms) + origin_ms, HOUR_MS) * HOUR_MS
    )


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Extract the year, month, day of month and a 0/1 weekend flag (Saturday or Sunday)."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "isweekend": (F.weekday(date) >= SATURDAY).cast("int"),
    }
