"""Time expressions.

Staged tables keep times as whole epoch seconds.  All conversions here are
integer arithmetic on instants, so none depends on the session time zone: a
day is a UTC calendar day and a week starts on Monday, UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
_MICROS = 1_000_000
_EPOCH = dt.date(1970, 1, 1)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 UTC, rounded to whole seconds, halves away from zero.

    ``23:59:59.5`` becomes the next midnight.  Spark's own casts drop the
    fraction instead, so the rounding is done on the microsecond count.
    NULL stays NULL.
    """
    micros = F.unix_micros(ts.cast("timestamp"))
    magnitude = F.abs(micros) + F.lit(_MICROS // 2)
    whole = (magnitude - magnitude % F.lit(_MICROS)) / F.lit(_MICROS)
    return F.when(micros < 0, -whole).otherwise(whole).cast("long")


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def week_start(day: Column) -> Column:
    """Monday of the week holding ``day``."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """First day of the month holding ``day``."""
    return F.trunc(day, "month")


def unix_day(day: dt.date) -> int:
    """Days from 1970-01-01 to ``day``."""
    return (day - _EPOCH).days


def day_start_seconds(day: dt.date, offset_days: int = 0) -> int:
    """Epoch seconds of 00:00 UTC on ``day`` plus ``offset_days``."""
    return (unix_day(day) + offset_days) * SECONDS_PER_DAY


def monday_of(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def _instant(seconds: int, micros_offset: int) -> Column:
    return F.timestamp_micros(F.lit(seconds * _MICROS + micros_offset))


def raw_time_at_or_after(ts: Column, seconds: int) -> Column:
    """``epoch_seconds(ts) >= seconds``, written on the raw column.

    Rounding is monotone, so the bound moves half a second earlier.  Written on
    the bare column the predicate reaches the Parquet scan, where row-group
    statistics can skip data.
    """
    return ts >= _instant(seconds, -_MICROS // 2)


def raw_time_before(ts: Column, seconds: int) -> Column:
    """``epoch_seconds(ts) < seconds``, written on the raw column."""
    return ts < _instant(seconds, -_MICROS // 2)


def day_series(first: Column, last: Column, step_days: int = 1) -> Column:
    """Dates from ``first`` through ``last``, inclusive, every ``step_days`` days, as an array.

    Built on day numbers, so no time zone enters.  Empty (NULL, which
    explodes to no rows) when ``first`` is after ``last`` or either bound is
    NULL, where ``sequence`` alone would fail.
    """
    numbers = F.sequence(F.unix_date(first), F.unix_date(last), F.lit(step_days))
    return F.when(first <= last, F.transform(numbers, lambda n: F.date_from_unix_date(n)))


def week_series(first: Column, last: Column) -> Column:
    """Every Monday from ``first`` (a Monday) through ``last``, inclusive, as an array."""
    return day_series(first, last, 7)
