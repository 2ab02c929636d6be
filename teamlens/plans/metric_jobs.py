"""Jobs computing the five engagement metrics from a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamlens.functions.time import (
    day_start_seconds,
    monday_of,
    raw_time_at_or_after,
    raw_time_before,
)
from teamlens.operators import metrics
from teamlens.plans.inputs import Inputs, resolve_as_of


def daily_active_teams(spark: SparkSession, root: str) -> DataFrame:
    """Distinct teams per day that started or created an event."""
    return metrics.daily_active_teams(Inputs(spark, root).stg_events)


def rsvp_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, declined and unanswered RSVP rows per event and response day."""
    return metrics.rsvp_summary(Inputs(spark, root).stg_event_rsvps)


def rsvps_answered_between(inp: Inputs, lo: int | None, hi: int | None) -> DataFrame:
    """Staged RSVPs answered in ``[lo, hi)`` epoch seconds, filtered on the raw column first.

    Staging treats rows independently, so filtering raw rows by the
    equivalent raw-time bounds gives the same staged rows while letting the
    Parquet scan skip row groups.
    """
    raw = inp.event_rsvps
    ts = F.col("responded_at")
    if lo is not None:
        raw = raw.where(raw_time_at_or_after(ts, lo))
    if hi is not None:
        raw = raw.where(raw_time_before(ts, hi))
    return inp.staged_rsvps_of(raw)


def attendance_rate_30_days(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Percentage of RSVP rows accepted among those answered in the 31 days ending on ``as_of``."""
    inp = Inputs(spark, root)
    as_of = resolve_as_of(spark, as_of)
    lo, hi = metrics.trailing_window(as_of)
    return metrics.attendance_rate_30_days(rsvps_answered_between(inp, lo, hi), as_of)


def new_vs_returning_members(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """New and returning answering memberships per week through the week of ``as_of``."""
    inp = Inputs(spark, root)
    as_of = resolve_as_of(spark, as_of)
    end = day_start_seconds(monday_of(as_of), 7)
    return metrics.new_vs_returning_members(rsvps_answered_between(inp, None, end), as_of)


def events_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Events hosted per country of the hosting team."""
    inp = Inputs(spark, root)
    return metrics.events_per_region(inp.stg_events, inp.stg_teams)
