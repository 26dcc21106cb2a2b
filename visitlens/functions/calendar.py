"""Time columns: POSIX seconds to UTC timestamps, calendar parts, compact dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_timestamp(seconds: str | Column = "visitStartTime") -> Column:
    """POSIX seconds as a timestamp (read in the session time zone, UTC)."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(c)


def compact_date(col: str | Column = "date") -> Column:
    """A ``yyyymmdd`` integer day as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c.cast("string"), "yyyyMMdd")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, day of month, weekday (Monday 0) and ISO week of a timestamp."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "weekday": F.weekday(ts),
        "weekofyear": F.weekofyear(ts),
    }
