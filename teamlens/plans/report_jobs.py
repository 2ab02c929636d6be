"""Jobs for the breakdowns, histories, rates and anomaly reports of a raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamlens.config import checkpoint_dir, store_root
from teamlens.functions.time import day_start_seconds, monday_of
from teamlens.operators import (
    activity,
    anomalies,
    answers,
    dormancy,
    graph,
    invitations,
    leadtime,
    metrics,
    models,
    rates,
    teams,
)
from teamlens.plans.inputs import Inputs, resolve_as_of
from teamlens.plans.metric_jobs import rsvps_answered_between
from teamlens.sources.store import TableStore


def daily_active_teams_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active teams per day and per hosting team's country."""
    inp = Inputs(spark, root)
    return activity.daily_active_teams_by_country(inp.stg_events, inp.stg_teams)


def monthly_active_teams(spark: SparkSession, root: str) -> DataFrame:
    """Distinct teams per calendar month with an event started or created in it."""
    return activity.monthly_active_teams(Inputs(spark, root).stg_events)


def weekly_active_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct memberships answering at least one RSVP per week."""
    return activity.weekly_active_members(Inputs(spark, root).stg_event_rsvps)


def approx_daily_active_teams(spark: SparkSession, root: str) -> DataFrame:
    """Daily active teams with approximate distinct counts."""
    return activity.approx_daily_active_teams(Inputs(spark, root).stg_events)


def approx_weekly_active_members(spark: SparkSession, root: str) -> DataFrame:
    """Weekly answering memberships, approximated."""
    return activity.approx_weekly_active_members(Inputs(spark, root).stg_event_rsvps)


def approx_distinct_invitees_per_event(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct memberships invited per event."""
    return activity.approx_distinct_invitees_per_event(Inputs(spark, root).stg_event_rsvps)


def member_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Memberships by week of first answer, counted in each later week they answer."""
    return activity.member_retention_cohorts(Inputs(spark, root).stg_event_rsvps)


def member_answer_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per membership: active weeks and the longest run of consecutive answering weeks."""
    return activity.member_answer_streaks(Inputs(spark, root).stg_event_rsvps)


def hosting_gaps_per_team(spark: SparkSession, root: str) -> DataFrame:
    """Per team: days with an event start and the longest pause between them."""
    return activity.hosting_gaps_per_team(Inputs(spark, root).stg_events)


def membership_growth_weekly(spark: SparkSession, root: str) -> DataFrame:
    """New memberships per join week, with the running total."""
    return activity.membership_growth_weekly(Inputs(spark, root).stg_memberships)


def join_week_cohorts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per week: memberships joining and earlier joiners answering an RSVP."""
    inp = Inputs(spark, root)
    as_of = resolve_as_of(spark, as_of)
    end = day_start_seconds(monday_of(as_of), 7)
    return activity.join_week_cohorts(inp.stg_memberships, rsvps_answered_between(inp, None, end), as_of)


def dormant_teams(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Teams that hosted before but started no event in the 90 days up to ``as_of``."""
    inp = Inputs(spark, root)
    return activity.dormant_teams(inp.stg_teams, inp.stg_events, resolve_as_of(spark, as_of))


def first_event_lag_per_team(spark: SparkSession, root: str) -> DataFrame:
    """Per staged team: its first event's start and the days from creation to it."""
    inp = Inputs(spark, root)
    return activity.first_event_lag_per_team(inp.stg_teams, inp.stg_events)


def latest_rsvp_answers(spark: SparkSession, root: str) -> DataFrame:
    """Current answer of each membership to each event."""
    return answers.latest_rsvp_answers(Inputs(spark, root).stg_event_rsvps)


def event_attendance_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per event: memberships currently accepting, declining or undecided."""
    latest = answers.latest_rsvp_answers(Inputs(spark, root).stg_event_rsvps)
    return answers.event_attendance_latest(latest)


def unanswered_upcoming_invites(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Events of the next seven days with memberships whose current answer is unanswered."""
    inp = Inputs(spark, root)
    latest = answers.latest_rsvp_answers(inp.stg_event_rsvps)
    return answers.unanswered_upcoming_invites(inp.stg_events, latest, resolve_as_of(spark, as_of))


def rsvp_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per event and response day, status counts up to and including that day."""
    return answers.rsvp_running_totals(metrics.rsvp_summary(Inputs(spark, root).stg_event_rsvps))


def attendance_rate_by_team_30_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The trailing 31-day attendance rate per hosting team."""
    inp = Inputs(spark, root)
    as_of = resolve_as_of(spark, as_of)
    lo, hi = metrics.trailing_window(as_of)
    return rates.attendance_rate_by_team_30_days(
        rsvps_answered_between(inp, lo, hi), inp.stg_events, as_of
    )


def invite_acceptance_rate_30_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Percentage of invitations accepted for events starting in the 31 days up to ``as_of``."""
    inp = Inputs(spark, root)
    return rates.invite_acceptance_rate_30_days(
        inp.stg_event_rsvps, inp.stg_events, resolve_as_of(spark, as_of)
    )


def trailing_attendance_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """The 31-day attendance rate for every day, as a time series."""
    return rates.trailing_attendance_rate_daily(Inputs(spark, root).stg_event_rsvps)


def response_lead_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per event: answers and min, exact median and max lead time in hours."""
    inp = Inputs(spark, root)
    return leadtime.response_lead_time_stats(inp.stg_event_rsvps, inp.stg_events)


def approx_response_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per event: approximate median and 90th percentile of answer lead time."""
    inp = Inputs(spark, root)
    return leadtime.approx_response_lead_time_quantiles(inp.stg_event_rsvps, inp.stg_events)


def team_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per staged team: events hosted and invitations to them by status."""
    inp = Inputs(spark, root)
    return teams.team_engagement_summary(inp.stg_teams, inp.stg_events, inp.stg_event_rsvps)


def top_teams_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The three teams hosting the most events in each country."""
    inp = Inputs(spark, root)
    return teams.top_teams_per_country(inp.stg_teams, inp.stg_events)


def cross_team_rsvps(spark: SparkSession, root: str) -> DataFrame:
    """Per hosting team: invitations from its own and from other teams' memberships."""
    inp = Inputs(spark, root)
    return teams.cross_team_rsvps(inp.stg_event_rsvps, inp.stg_events, inp.stg_memberships)


def teams_per_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct staged teams per activity text."""
    return teams.teams_per_activity(Inputs(spark, root).stg_teams)


def silent_teams(spark: SparkSession, root: str) -> DataFrame:
    """Staged teams that host no staged event."""
    inp = Inputs(spark, root)
    return teams.silent_teams(inp.stg_teams, inp.stg_events)


def members_without_rsvps(spark: SparkSession, root: str) -> DataFrame:
    """Per team: memberships and how many never appear in a staged RSVP."""
    inp = Inputs(spark, root)
    return teams.members_without_rsvps(inp.stg_memberships, inp.stg_event_rsvps)


def admin_share_per_team(spark: SparkSession, root: str) -> DataFrame:
    """Per team: memberships by role."""
    return teams.admin_share_per_team(Inputs(spark, root).stg_memberships)


def events_per_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Events hosted per country and calendar month of the start."""
    inp = Inputs(spark, root)
    return teams.events_per_country_month(inp.stg_events, inp.stg_teams)


def events_per_country_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events hosted per country and activity, with the country's share of the activity."""
    inp = Inputs(spark, root)
    return teams.events_per_country_activity(inp.stg_events, inp.stg_teams)


def events_per_region_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Events hosted per country, sub-region, region and overall."""
    inp = Inputs(spark, root)
    per_country = metrics.events_per_region(inp.stg_events, inp.stg_teams)
    return teams.events_per_region_rollup(per_country, inp.country_codes)


def event_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Staged events with missing or inconsistent times."""
    return anomalies.event_time_anomalies(Inputs(spark, root).stg_events)


def coordinate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Staged events with an impossible or half-missing location."""
    return anomalies.coordinate_anomalies(Inputs(spark, root).stg_events)


def duplicate_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeated identically in the four raw entity tables."""
    inp = Inputs(spark, root)
    return anomalies.duplicate_raw_rows(
        {name: inp.raw(name) for name in ("teams", "memberships", "team_events", "event_rsvps")}
    )


def conflicting_rsvp_answers(spark: SparkSession, root: str) -> DataFrame:
    """Raw RSVP ids that occur with different contents."""
    return anomalies.conflicting_rsvp_answers(Inputs(spark, root).event_rsvps)


def rsvp_answer_history(spark: SparkSession, root: str) -> DataFrame:
    """Each membership's answers to each event with their validity periods, stored and extended.

    Closed versions (those with an end) live in an append-only table: each
    refresh adds those not stored before, as one new version of that table, and
    never rewrites earlier ones.  A late answer can only bring a version's end
    forward; the corrected row is added and the earliest end wins on reading.
    Open versions are replaced in a second table.
    """
    store = TableStore(spark, store_root(spark, root))
    history = answers.rsvp_answer_history(Inputs(spark, root).stg_event_rsvps)
    closed_name, open_name = "rsvp_answer_history_closed", "rsvp_answer_history_open"
    keys = ["event_id", "membership_id", "rsvp_status", "valid_from"]
    stored_closed = store.read_all(closed_name)
    fresh_closed = history.where(~F.col("is_current"))
    if stored_closed is not None:
        fresh_closed = fresh_closed.join(stored_closed, [*keys, "valid_to"], "left_anti")
    store.write(closed_name, fresh_closed)
    store.write(open_name, history.where(F.col("is_current")))
    closed = store.read_all(closed_name).groupBy(*keys).agg(F.min("valid_to").alias("valid_to"))
    return closed.withColumn("is_current", F.lit(False)).unionByName(store.read(open_name))


def cross_team_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of staged teams linked by memberships answering other teams' events."""
    checkpoint_dir(spark)
    inp = Inputs(spark, root)
    return graph.cross_team_components(
        inp.stg_teams, inp.stg_memberships, inp.stg_events, inp.stg_event_rsvps
    )


def rsvp_acceptance_model(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Acceptance probability of each open invitation, from a model fit on answers up to ``as_of``."""
    inp = Inputs(spark, root)
    return models.rsvp_acceptance_scores(
        inp.stg_event_rsvps, inp.stg_events, inp.stg_teams, resolve_as_of(spark, as_of)
    )


def weekly_rsvp_forecast(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Answers per country forecast for the four weeks after the week of ``as_of``."""
    inp = Inputs(spark, root)
    return models.weekly_rsvp_forecast(
        inp.stg_event_rsvps, inp.stg_events, inp.stg_teams, resolve_as_of(spark, as_of)
    )


def team_dormancy_risk(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Active teams and the chance that each hosts nothing in the 90 days after ``as_of``."""
    inp = Inputs(spark, root)
    return dormancy.team_dormancy_risk(inp.stg_teams, inp.stg_events, resolve_as_of(spark, as_of))


def event_no_show_risk(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Expected withdrawals of accepted invitees for events of the four weeks after ``as_of``."""
    inp = Inputs(spark, root)
    return models.event_no_show_risk(inp.stg_event_rsvps, inp.stg_events, resolve_as_of(spark, as_of))


def invitation_answer_speed(spark: SparkSession, root: str) -> DataFrame:
    """Share of invitations answered within one and seven days of being sent, per team and week."""
    inp = Inputs(spark, root)
    return invitations.invitation_answer_speed(inp.stg_event_rsvps, inp.stg_events, inp.invitation_sends)


def member_reliability(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per membership: accepted invitations and how many were later withdrawn, as known on ``as_of``."""
    end = day_start_seconds(resolve_as_of(spark, as_of), 1)
    return invitations.member_reliability(rsvps_answered_between(Inputs(spark, root), None, end))


def double_booked_people(spark: SparkSession, root: str) -> DataFrame:
    """People who accepted two events that overlap in time."""
    inp = Inputs(spark, root)
    latest = answers.latest_rsvp_answers(inp.stg_event_rsvps)
    return invitations.double_booked_people(latest, inp.stg_events, inp.person_memberships)


def activity_variants(spark: SparkSession, root: str) -> DataFrame:
    """Activity texts of staged teams that differ only in case, accents, width, spacing or invisible marks."""
    return teams.activity_variants(Inputs(spark, root).stg_teams)
