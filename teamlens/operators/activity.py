"""Activity over time: teams hosting events and memberships answering RSVPs.

Per-team and per-membership histories are reduced to one row per calendar
day or week before any window runs, so a window partition holds at most one
row per day or week of the time span, however many rows a hot team or event
has.
"""

from __future__ import annotations

import datetime as dt
from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamlens.functions.time import (
    day_start_seconds,
    monday_of,
    month_start,
    utc_date,
    week_series,
    week_start,
)
from teamlens.operators.metrics import event_activity_days, member_weeks

# Relative standard deviation of the approximate distinct counts.  The allowed
# error is 5% of the exact count, five standard deviations at this setting.
APPROX_RSD = 0.01


def daily_active_teams_by_country(stg_events: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """Distinct active teams per hosting team's country and UTC day.

    Activity is reduced to distinct ``(team_id, event_date)`` before the join,
    so a team hosting many events brings one row per day to it.
    """
    team_days = event_activity_days(stg_events).distinct()
    countries = stg_teams.select("team_id", "country_code").distinct()
    return (
        team_days.join(countries, "team_id")
        .groupBy("country_code", "event_date")
        .agg(F.count_distinct("team_id").alias("distinct_active_teams"))
    )


def monthly_active_teams(stg_events: DataFrame) -> DataFrame:
    """Distinct teams per UTC calendar month with an event started or created in it."""
    months = F.array(
        month_start(utc_date(F.col("event_start"))), month_start(utc_date(F.col("created_at")))
    )
    return (
        stg_events.select("team_id", F.explode(months).alias("month_start"))
        .where(F.col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(F.count_distinct("team_id").alias("active_teams"))
    )


def weekly_active_members(stg_rsvps: DataFrame) -> DataFrame:
    """Distinct memberships answering at least one RSVP per Monday week."""
    return (
        member_weeks(stg_rsvps)
        .groupBy("week_start_date")
        .agg(F.count_distinct("membership_id").alias("active_members"))
    )


def approx_daily_active_teams(stg_events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Daily active teams with a HyperLogLog++ estimate: one bounded sketch per day."""
    return (
        event_activity_days(stg_events)
        .groupBy("event_date")
        .agg(F.approx_count_distinct("team_id", rsd).alias("distinct_active_teams_est"))
    )


def approx_weekly_active_members(stg_rsvps: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Weekly answering memberships with a HyperLogLog++ estimate per week."""
    return (
        member_weeks(stg_rsvps)
        .groupBy("week_start_date")
        .agg(F.approx_count_distinct("membership_id", rsd).alias("active_members_est"))
    )


def approx_distinct_invitees_per_event(stg_rsvps: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct memberships invited per event; sketches merge map-side for a hot event.

    Most events have few invitees, so their sketches start small and grow with them.
    """
    lg_registers = ceil(2 * log2(1.04 / rsd))
    sketch = F.hll_sketch_agg("membership_id", lg_registers)
    return stg_rsvps.groupBy("event_id").agg(F.hll_sketch_estimate(sketch).alias("invitees_est"))


def first_weeks(stg_rsvps: DataFrame) -> DataFrame:
    """Per membership: its first answering week and the set of weeks it answered."""
    return member_weeks(stg_rsvps).groupBy("membership_id").agg(
        F.min("week_start_date").alias("cohort_week"),
        F.collect_set("week_start_date").alias("weeks"),
    )


def member_retention_cohorts(stg_rsvps: DataFrame) -> DataFrame:
    """Memberships by week of first answer, counted in each later week they answer."""
    return (
        first_weeks(stg_rsvps)
        .select("cohort_week", F.explode("weeks").alias("week_start_date"))
        .select(
            "cohort_week",
            (F.datediff("week_start_date", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )


def member_answer_streaks(stg_rsvps: DataFrame) -> DataFrame:
    """Per membership: active weeks, its longest run of consecutive weeks, first and last week.

    Consecutive weeks, moved back by their position, fall on one date, so runs are
    found with one row number over the membership's distinct weeks.
    """
    weeks = member_weeks(stg_rsvps).distinct()
    by_member = Window.partitionBy("membership_id").orderBy("week_start_date")
    runs = weeks.withColumn("run", F.date_sub("week_start_date", 7 * F.row_number().over(by_member)))
    lengths = runs.groupBy("membership_id", "run").agg(
        F.count(F.lit(1)).alias("length"),
        F.min("week_start_date").alias("run_first"),
        F.max("week_start_date").alias("run_last"),
    )
    return lengths.groupBy("membership_id").agg(
        F.sum("length").cast("long").alias("active_weeks"),
        F.max("length").alias("longest_streak_weeks"),
        F.min("run_first").alias("first_week"),
        F.max("run_last").alias("last_week"),
    )


def hosting_gaps_per_team(stg_events: DataFrame) -> DataFrame:
    """Per team: the number of days with an event start and the longest pause between them."""
    days = (
        stg_events.where(F.col("event_start").isNotNull())
        .select("team_id", utc_date(F.col("event_start")).alias("day"))
        .distinct()
    )
    by_team = Window.partitionBy("team_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(by_team)))
    return gaps.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.max("gap").cast("int").alias("longest_gap_days"),
    )


def join_weeks(stg_memberships: DataFrame) -> DataFrame:
    """Per membership with a join time: the Monday week of its earliest ``joined_at``."""
    return (
        stg_memberships.where(F.col("joined_at").isNotNull())
        .groupBy("membership_id")
        .agg(F.min("joined_at").alias("joined_at"))
        .select("membership_id", week_start(utc_date(F.col("joined_at"))).alias("join_week"))
    )


def membership_growth_weekly(stg_memberships: DataFrame) -> DataFrame:
    """New memberships per join week with the running total.

    The running total is a window over one row per week, which is bounded by
    the time span and so fits one task.
    """
    weekly = (
        join_weeks(stg_memberships)
        .groupBy(F.col("join_week").alias("week_start_date"))
        .agg(F.count(F.lit(1)).alias("new_memberships"))
    )
    running = Window.orderBy("week_start_date").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("total_memberships", F.sum("new_memberships").over(running).cast("long"))


def join_week_cohorts(stg_memberships: DataFrame, stg_rsvps: DataFrame, as_of: dt.date) -> DataFrame:
    """Per week through the week of ``as_of``: memberships joining, and earlier joiners answering.

    Both weekly tables are one row per week; they fold into one row holding a
    week-to-counts map from which the full series is exploded, so the
    memberships are not aggregated a third time for the series' start.
    """
    last_week = monday_of(as_of)
    joins = join_weeks(stg_memberships)
    joined = joins.groupBy(F.col("join_week").alias("week_start_date")).agg(
        F.count(F.lit(1)).alias("joined")
    )
    answering = (
        member_weeks(stg_rsvps)
        .where(F.col("week_start_date") <= F.lit(last_week))
        .distinct()
        .join(joins, "membership_id")
        .where(F.col("join_week") < F.col("week_start_date"))
        .groupBy("week_start_date")
        .agg(F.count(F.lit(1)).alias("returning"))
    )
    weekly = joined.join(answering, "week_start_date", "full")
    folded = weekly.agg(
        F.min(F.when(F.col("joined").isNotNull(), F.col("week_start_date"))).alias("first"),
        F.map_from_entries(
            F.collect_list(F.struct("week_start_date", F.struct("joined", "returning")))
        ).alias("by_week"),
    )
    counts = F.col("by_week")[F.col("week_start_date")]
    return folded.select(
        F.explode(week_series(F.col("first"), F.lit(last_week))).alias("week_start_date"), "by_week"
    ).select(
        "week_start_date",
        F.coalesce(counts["joined"], F.lit(0)).cast("long").alias("joined"),
        F.coalesce(counts["returning"], F.lit(0)).cast("long").alias("returning"),
    )


def dormant_teams(stg_teams: DataFrame, stg_events: DataFrame, as_of: dt.date) -> DataFrame:
    """Staged teams with an event before ``as_of`` ends but none starting in its last 90 days."""
    end = day_start_seconds(as_of, 1)
    recent = day_start_seconds(as_of, -89)
    last = (
        stg_events.where(F.col("event_start").isNotNull() & (F.col("event_start") < F.lit(end)))
        .groupBy("team_id")
        .agg(F.max("event_start").alias("last_event_start"))
        .where(F.col("last_event_start") < F.lit(recent))
    )
    return last.join(stg_teams.select("team_id").distinct(), "team_id", "left_semi")


def first_event_lag_per_team(stg_teams: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Per staged team and creation time: its first event start and the whole days until it."""
    firsts = (
        stg_events.where(F.col("event_start").isNotNull())
        .groupBy("team_id")
        .agg(F.min("event_start").alias("first_event_start"))
    )
    created = stg_teams.where(F.col("created_at").isNotNull()).select("team_id", "created_at").distinct()
    return created.join(firsts, "team_id").select(
        "team_id",
        "created_at",
        "first_event_start",
        F.floor((F.col("first_event_start") - F.col("created_at")) / F.lit(86400)).cast("long").alias(
            "lag_days"
        ),
    )
