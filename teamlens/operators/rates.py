"""Acceptance rates by team, by event start, and as a daily trailing series.

RSVP rows are counted per event before they meet the events table, so the
join carries one row per event and a hot event is no hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamlens.functions.numeric import exact_percentage
from teamlens.functions.time import utc_date
from teamlens.operators.metrics import TRAILING_DAYS, in_trailing_window


def _per_event_counts(stg_rsvps: DataFrame) -> DataFrame:
    return stg_rsvps.groupBy("event_id").agg(
        F.count_if(F.col("rsvp_status") == 1).alias("accepted"),
        F.count(F.lit(1)).alias("rows"),
    )


def attendance_rate_by_team_30_days(
    stg_rsvps: DataFrame, stg_events: DataFrame, as_of: dt.date
) -> DataFrame:
    """The trailing 31-day accepted percentage per team hosting each event."""
    counts = _per_event_counts(stg_rsvps.where(in_trailing_window("responded_at", as_of)))
    hosts = stg_events.select("event_id", "team_id").distinct()
    return (
        counts.join(hosts, "event_id")
        .groupBy("team_id")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rows").cast("long").alias("rsvps"))
        .select("team_id", "rsvps", exact_percentage(F.col("accepted"), F.col("rsvps")).alias(
            "attendance_rate_pct"
        ))
    )


def invite_acceptance_rate_30_days(
    stg_rsvps: DataFrame, stg_events: DataFrame, as_of: dt.date
) -> DataFrame:
    """Percentage of invitations accepted for events starting in the 31 days ending on ``as_of``.

    Every (RSVP, staged event row) pair counts, answered or not.
    """
    counts = _per_event_counts(stg_rsvps)
    starting = (
        stg_events.where(in_trailing_window("event_start", as_of))
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("event_rows"))
    )
    return (
        counts.join(starting, "event_id")
        .agg(
            F.sum(F.col("accepted") * F.col("event_rows")).alias("a"),
            F.sum(F.col("rows") * F.col("event_rows")).alias("n"),
        )
        .where(F.col("n") > 0)
        .select(exact_percentage(F.col("a"), F.col("n")).alias("acceptance_rate_pct"))
    )


def trailing_attendance_rate_daily(stg_rsvps: DataFrame) -> DataFrame:
    """The 31-day attendance rate for every day from the first to the last response day.

    Answers are counted per day, and each day's counts are added to the 31
    report days that include it.  Days without answers in reach have no row, so
    a single wrong date adds 31 rows and no calendar up to it.
    """
    daily = (
        stg_rsvps.where(F.col("responded_at").isNotNull())
        .groupBy(utc_date(F.col("responded_at")).alias("day"))
        .agg(
            F.count_if(F.col("rsvp_status") == 1).alias("accepted"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    reached = daily.select(
        F.explode(F.sequence(F.unix_date("day"), F.unix_date("day") + (TRAILING_DAYS - 1))).alias("day_number"),
        F.unix_date("day").alias("answered"),
        "accepted",
        "rows",
    )
    # One row per report day; the last answer's day ends the series.
    return (
        reached.groupBy("day_number")
        .agg(F.sum("rows").alias("rsvps"), F.sum("accepted").alias("accepted"), F.max("answered").alias("answered"))
        .withColumn("last_day", F.max("answered").over(Window.partitionBy()))
        .where(F.col("day_number") <= F.col("last_day"))
        .select(
            F.date_from_unix_date("day_number").alias("as_of_date"),
            F.col("rsvps").cast("long").alias("rsvps"),
            exact_percentage(F.col("accepted"), F.col("rsvps")).alias("attendance_rate_pct"),
        )
    )
