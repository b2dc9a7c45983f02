"""Calendar expressions: surrogate date key, ISO week parts and UTC day of an instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Date as ``yyyyMMdd`` text, the date dimension's key."""
    return F.date_format(_col(d), "yyyyMMdd")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number 1-53 (weeks start Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(d))


def iso_week_year(d: Column | str) -> Column:
    """ISO week-numbering year, which differs from the calendar year around New Year."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """Day of week, 1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(_col(d)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
