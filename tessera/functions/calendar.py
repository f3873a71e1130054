"""Time conversions and calendar parts of epoch-millisecond event times.

All results are in UTC: the session time zone is set to UTC by
:func:`tessera.session.build_session`.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(_c(ms))


def epoch_ms_to_second(ms) -> Column:
    """Epoch milliseconds to a timestamp in whole seconds (remainder dropped)."""
    c = _c(ms)
    return F.timestamp_seconds(((c - c % 1000) / 1000).cast("long"))


def weekday_sunday0(ts) -> Column:
    """Weekday numbered 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


CALENDAR_PARTS = {
    "hour": F.hour, "day": F.dayofmonth, "week": F.weekofyear, "month": F.month,
    "year": F.year, "weekday": lambda t: weekday_sunday0(t),
}


def calendar_part(ts, name: str) -> Column:
    """One named calendar part (hour, day, week, month, year or weekday) of a timestamp."""
    return CALENDAR_PARTS[name](_c(ts)).cast("int").alias(name)


def calendar_parts(ts) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday (Sunday = 0)."""
    t = _c(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_sunday0(t).alias("weekday"),
    ]


def calendar_names(ts) -> list[Column]:
    """Calendar parts with English month and weekday names and the year as text."""
    t = _c(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.date_format(t, "MMMM").alias("month"),
        F.year(t).cast("string").alias("year"),
        F.date_format(t, "EEEE").alias("weekday"),
    ]


def utc_day(ms) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.to_date(epoch_ms_to_timestamp(ms))
