"""Column expressions shared by the operators."""

from teamlens.functions.time import (
    SECONDS_PER_DAY,
    day_series,
    day_start_seconds,
    epoch_seconds,
    month_start,
    raw_time_at_or_after,
    raw_time_before,
    unix_day,
    utc_date,
    week_series,
    week_start,
)

__all__ = [
    "SECONDS_PER_DAY",
    "day_series",
    "day_start_seconds",
    "epoch_seconds",
    "month_start",
    "raw_time_at_or_after",
    "raw_time_before",
    "unix_day",
    "utc_date",
    "week_series",
    "week_start",
]
