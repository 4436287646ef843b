"""Time forms of an event instant, as the three star profiles store them.

Events carry ``ts`` as epoch milliseconds.  Every form here is computed in UTC
from a ``timestamp_ntz`` built by adding the milliseconds to the epoch, so the
results do not depend on the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_timestamp(ts_ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` keeping the milliseconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", _col(ts_ms), epoch)


def epoch_seconds(ts_ms: ColumnOrName) -> Column:
    """Epoch milliseconds to whole epoch seconds, halves rounded up (away from zero).

    Decimal arithmetic keeps the rounding exact: 1764633599500 gives 1764633600.
    """
    return F.round(_col(ts_ms).cast("decimal(20,0)") / F.lit(1000)).cast("long")


def text_seconds(ts_ms: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, cut (not rounded) to the second."""
    return F.date_format(utc_timestamp(ts_ms), "yyyy-MM-dd HH:mm:ss")


def hour(t: Column) -> Column:
    return F.hour(t)


def day(t: Column) -> Column:
    return F.dayofmonth(t)


def iso_week(t: Column) -> Column:
    """ISO 8601 week number: 2025-12-29 is in week 1."""
    return F.weekofyear(t)


def month(t: Column) -> Column:
    return F.month(t)


def calendar_year(t: Column) -> Column:
    """The calendar year, not the ISO week-year: 2025-12-29 stays in 2025."""
    return F.year(t)


def weekday_monday0(t: Column) -> Column:
    """Weekday as text, Monday '0' through Sunday '6' (relational profile)."""
    return F.weekday(t).cast("string")


def weekday_sunday0(t: Column) -> Column:
    """Weekday as text, Sunday '0' through Saturday '6' (warehouse profile)."""
    return (F.dayofweek(t) - 1).cast("string")


def weekday_name(t: Column) -> Column:
    """English three-letter weekday name, 'Mon' to 'Sun' (lake profile)."""
    return F.date_format(t, "E")


def calendar_parts(t: Column) -> dict[str, Column]:
    """Hour, day of month, ISO week, month and calendar year of ``t``."""
    return {
        "hour": hour(t),
        "day": day(t),
        "week": iso_week(t),
        "month": month(t),
        "year": calendar_year(t),
    }
