"""The five engagement metrics over staged tables.

``as_of`` replaces "today" so that results are reproducible; it is a
``datetime.date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.functions.numeric import exact_percentage
from teamlens.functions.time import (
    day_start_seconds,
    monday_of,
    utc_date,
    week_series,
    week_start,
)


def event_activity_days(stg_events: DataFrame) -> DataFrame:
    """``(team_id, event_date)`` for each event's start day and creation day, NULL days dropped.

    One scan unpivots both times with ``explode``; a multi-day event counts on
    its start day only.
    """
    days = F.array(utc_date(F.col("event_start")), utc_date(F.col("created_at")))
    return (
        stg_events.select("team_id", F.explode(days).alias("event_date"))
        .where(F.col("event_date").isNotNull())
    )


def daily_active_teams(stg_events: DataFrame) -> DataFrame:
    """Distinct teams per UTC day that started or created an event, busiest days first."""
    return (
        event_activity_days(stg_events)
        .groupBy("event_date")
        .agg(F.count_distinct("team_id").alias("distinct_active_teams"))
        .orderBy(F.desc("distinct_active_teams"), "event_date")
    )


def timed_rsvps(stg_rsvps: DataFrame) -> DataFrame:
    return stg_rsvps.where(F.col("responded_at").isNotNull())


def status_counts(status: str = "rsvp_status") -> list[F.Column]:
    """Accepted, declined and unanswered row counts."""
    s = F.col(status)
    return [
        F.count_if(s == 1).alias("accepted_rsvps"),
        F.count_if(s == 2).alias("declined_rsvps"),
        F.count_if(s == 0).alias("no_response_rsvps"),
    ]


SUMMARY_COLUMNS = ["event_id", "rsvp_date", "accepted_rsvps", "declined_rsvps", "no_response_rsvps"]


def rsvp_summary(stg_rsvps: DataFrame) -> DataFrame:
    """Accepted, declined and unanswered RSVP rows per event and UTC response day.

    Rows without a response time are ignored; every row counts, repeats
    included.  Partial aggregation before the shuffle keeps a hot event's
    rows from landing in one task.  Left unsorted: the result is nearly as
    large as its input.
    """
    return (
        timed_rsvps(stg_rsvps)
        .groupBy("event_id", utc_date(F.col("responded_at")).alias("rsvp_date"))
        .agg(*status_counts())
    )


# Length of the trailing window of the attendance rates: ``as_of`` and the 30 days before it.
TRAILING_DAYS = 31


def trailing_window(as_of: dt.date) -> tuple[int, int]:
    """Epoch-second bounds ``[as_of - 30 days, as_of + 1 day)`` at UTC midnights: 31 days."""
    return day_start_seconds(as_of, 1 - TRAILING_DAYS), day_start_seconds(as_of, 1)


def in_trailing_window(column: str, as_of: dt.date) -> F.Column:
    lo, hi = trailing_window(as_of)
    c = F.col(column)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def attendance_rate_30_days(stg_rsvps: DataFrame, as_of: dt.date) -> DataFrame:
    """Percentage of RSVP rows accepted among those answered in the 31 days ending on ``as_of``.

    Zero rows when the window is empty; otherwise one row with the exact
    percentage rounded to two places.
    """
    return (
        stg_rsvps.where(in_trailing_window("responded_at", as_of))
        .agg(
            F.count_if(F.col("rsvp_status") == 1).alias("accepted"),
            F.count(F.lit(1)).alias("answered"),
        )
        .where(F.col("answered") > 0)
        .select(
            exact_percentage(F.col("accepted"), F.col("answered")).alias(
                "overall_attendance_rate_percentage_last_30_days"
            )
        )
    )


def member_weeks(stg_rsvps: DataFrame) -> DataFrame:
    """``(membership_id, week_start_date)`` of each answered RSVP, any status, with repeats."""
    return timed_rsvps(stg_rsvps).select(
        "membership_id",
        week_start(utc_date(F.col("responded_at"))).alias("week_start_date"),
    )


def weekly_new_and_active(stg_rsvps: DataFrame, last_week: dt.date | None = None) -> DataFrame:
    """Per week: memberships answering for the first time, and all answering memberships.

    One shuffle by membership collects its distinct weeks (at most one per
    calendar week, so bounded by the time span, and merged map-side) and its
    first week; the per-week totals are then tiny.
    """
    weeks = member_weeks(stg_rsvps)
    if last_week is not None:
        weeks = weeks.where(F.col("week_start_date") <= F.lit(last_week))
    per_member = weeks.groupBy("membership_id").agg(
        F.min("week_start_date").alias("first_week"),
        F.collect_set("week_start_date").alias("weeks"),
    )
    return (
        per_member.select(F.explode("weeks").alias("week_start_date"), "first_week")
        .groupBy("week_start_date")
        .agg(
            F.count_if(F.col("week_start_date") == F.col("first_week")).alias("new_members"),
            F.count(F.lit(1)).alias("active_members"),
        )
    )


def fill_weeks(weekly: DataFrame, last_week: dt.date) -> DataFrame:
    """New and returning counts for every Monday from the first week of ``weekly`` through ``last_week``.

    ``weekly`` has one row per active week (bounded by the time span), so it
    folds into one row holding a week-to-counts map; the series is exploded
    from that row and looked up in the map.  The input is read once, where a
    join of the series with ``weekly`` would compute ``weekly`` twice.
    """
    folded = weekly.agg(
        F.min("week_start_date").alias("first"),
        F.map_from_entries(
            F.collect_list(F.struct("week_start_date", F.struct("new_members", "active_members")))
        ).alias("by_week"),
    )
    series = folded.select(
        F.explode(week_series(F.col("first"), F.lit(last_week))).alias("week_start_date"), "by_week"
    )
    counts = F.col("by_week")[F.col("week_start_date")]
    return series.select(
        "week_start_date",
        F.coalesce(counts["new_members"], F.lit(0)).alias("new_event_participants_this_week"),
        F.coalesce(counts["active_members"] - counts["new_members"], F.lit(0)).alias(
            "returning_event_participants_this_week"
        ),
    )


def new_vs_returning_members(stg_rsvps: DataFrame, as_of: dt.date) -> DataFrame:
    """New and returning answering memberships per Monday week, empty weeks filled with zeros.

    Weeks run from the earliest first answer through the week of ``as_of``.
    Answers after that week are ignored; returning means an earlier first
    week, however long the gap.  The weekly totals are reduced to one row per
    week before the week series is filled in.
    """
    last_week = monday_of(as_of)
    return fill_weeks(weekly_new_and_active(stg_rsvps, last_week), last_week).orderBy("week_start_date")


def events_per_team(stg_events: DataFrame) -> DataFrame:
    """Staged event rows per team id, reduced map-side before any join."""
    return stg_events.groupBy("team_id").agg(F.count(F.lit(1)).alias("team_event_rows"))


def events_per_region(stg_events: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """Events hosted per country of the hosting team.

    Every matching (event row, team row) pair counts once.  Events are first
    counted per team, so the join carries one row per team instead of every
    event, and a team hosting many events is no hot key.
    """
    return (
        events_per_team(stg_events)
        .join(stg_teams.select("team_id", "country_code"), "team_id")
        .groupBy("country_code")
        .agg(F.sum("team_event_rows").cast("long").alias("events_hosted"))
        .orderBy("country_code")
    )
