"""Calendar column functions.

All are built-in Column expressions, so they stay inside whole-stage codegen.
Weeks follow the warehouse calendar's convention: week 1 holds 1 January and
weeks start on Sunday, giving numbers 1 to 54 (not ISO weeks).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL_DATE = dt.date(1900, 1, 1)


def as_date(ts: Column | str) -> Column:
    """Drop the time of day."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def date_key(d: Column | str) -> Column:
    """Date to the integer yyyymmdd; NULL stays NULL."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def add_days(d: Column | str, n: int | Column) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return F.date_add(d, n if isinstance(n, Column) else F.lit(n))


def weekday_number(d: Column | str) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(F.col(d) if isinstance(d, str) else d)


def week_number(d: Column | str) -> Column:
    """Sunday-start week of the year, week 1 containing 1 January (1..54)."""
    d = F.col(d) if isinstance(d, str) else d
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1


def weekday_name(d: Column | str) -> Column:
    return F.date_format(F.col(d) if isinstance(d, str) else d, "EEEE")


def month_name(d: Column | str) -> Column:
    return F.date_format(F.col(d) if isinstance(d, str) else d, "MMMM")


def is_weekend(d: Column | str) -> Column:
    """Saturday or Sunday."""
    return weekday_number(d).isin(1, 7)


def month_start(d: Column | str) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def to_date_value(value: dt.date | str | None) -> dt.date | None:
    """Accept a date or an ISO date string for job parameters; times are refused."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        raise TypeError("date parameters take dates, not timestamps")
    return dt.date.fromisoformat(str(value))


def as_instant(column: str) -> Column:
    """A time without a zone as the instant it is in UTC, whatever the session's zone: event times must be instants."""
    seconds = F.unix_date(F.to_date(column)).cast("long") * 86400 + F.hour(column) * 3600 + F.minute(column) * 60
    return F.timestamp_micros(seconds * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(column)) * 1_000_000).cast("long"))
