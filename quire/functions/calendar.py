"""Column expressions that place UTC instants on a local calendar.

Only instants (``*_at``) are shifted; calendar days (``*_date``) are local
already and are never converted. Conversion follows the zone's rules at each
instant, so it stays right across daylight-saving changes.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_timestamp(instant: str | Column, tz: str) -> Column:
    """Wall-clock time in ``tz`` of a UTC instant (session zone must be UTC)."""
    return F.from_utc_timestamp(col_of(instant), tz)


def local_date(instant: str | Column, tz: str) -> Column:
    return F.to_date(local_timestamp(instant, tz))


def local_month(instant: str | Column, tz: str) -> Column:
    return F.date_format(local_timestamp(instant, tz), "yyyy-MM")


def day_month(day: str | Column) -> Column:
    """'yyyy-MM' of a calendar day."""
    return F.date_format(col_of(day), "yyyy-MM")


def offset_minutes(instant: str | Column, tz: str) -> Column:
    """Local minus UTC, in minutes, by the zone's rules at that instant."""
    shifted = F.unix_seconds(local_timestamp(instant, tz))
    return ((shifted - F.unix_seconds(col_of(instant))) / F.lit(60)).cast("int")


def within(c: str | Column, start: date | datetime, end: date | datetime) -> Column:
    """Half-open range test; written as two comparisons so it pushes down to the scan."""
    c = col_of(c)
    return (c >= F.lit(start)) & (c < F.lit(end))


def utc_text(instant: str | Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' rendering of an instant (session zone must be UTC)."""
    return F.date_format(col_of(instant), "yyyy-MM-dd'T'HH:mm:ss'Z'")
