"""The five metrics and staging on the hand-checked data set and its variations."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from teamlens.operators import metrics, staging
from teamlens.schemas import RAW_SCHEMAS
from tests import fixtures
from tests.fixtures import AS_OF, ts


def staged(spark, **overrides):
    raw = fixtures.frames(spark, **overrides)
    teams = staging.stage_teams(raw["teams"], raw["country_codes"])
    memberships = staging.stage_memberships(raw["memberships"])
    events = staging.stage_events(raw["team_events"])
    rsvps = staging.stage_event_rsvps(raw["event_rsvps"], events, memberships)
    return teams, memberships, events, rsvps


def ids(df, column):
    return sorted(r[0] for r in df.select(column).collect())


def test_staging_keeps_expected_rows(spark):
    teams, memberships, events, rsvps = staged(spark)
    assert ids(teams, "team_id") == ["t1", "t2", "t3"]
    assert ids(memberships, "membership_id") == ["m1", "m2", "m3", "m4"]
    assert ids(events, "event_id") == ["e1", "e2", "e3", "e4"]
    assert ids(rsvps, "event_rsvp_id") == [f"r{i:02d}" for i in range(1, 11)]


def test_epoch_rounding_moves_half_seconds_to_next_day(spark):
    _, _, events, rsvps = staged(spark)
    e3 = events.where("event_id = 'e3'").first()
    assert e3["created_at"] == int(dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc).timestamp())
    times = {r["event_rsvp_id"]: r["responded_at"] for r in rsvps.collect()}
    assert times["r01"] == int(ts("2024-02-11 23:59:59").timestamp())
    assert times["r02"] == int(ts("2024-02-12 00:00:00").timestamp())
    assert times["r05"] is None


def test_daily_active_teams(spark):
    _, _, events, _ = staged(spark)
    rows = [tuple(r) for r in metrics.daily_active_teams(events).collect()]
    assert rows == [(dt.date(2024, 2, 15), 2), (dt.date(2024, 3, 20), 2), (dt.date(2024, 2, 1), 1)]


def test_rsvp_summary(spark):
    _, _, _, rsvps = staged(spark)
    rows = sorted(tuple(r) for r in metrics.rsvp_summary(rsvps).collect())
    d = dt.date
    assert rows == [
        ("e1", d(2024, 2, 11), 1, 0, 0),
        ("e1", d(2024, 2, 12), 1, 1, 0),
        ("e2", d(2024, 2, 15), 0, 0, 1),
        ("e3", d(2024, 3, 4), 1, 1, 0),
        ("e3", d(2024, 3, 13), 0, 1, 0),
        ("e3", d(2024, 3, 18), 1, 0, 0),
        ("e4", d(2024, 3, 14), 1, 0, 0),
    ]


def test_attendance_rate(spark):
    _, _, _, rsvps = staged(spark)
    rows = metrics.attendance_rate_30_days(rsvps, AS_OF).collect()
    assert [r[0] for r in rows] == [Decimal("33.33")]


def test_new_vs_returning(spark):
    _, _, _, rsvps = staged(spark)
    rows = [tuple(r) for r in metrics.new_vs_returning_members(rsvps, AS_OF).collect()]
    d = dt.date
    assert rows == [
        (d(2024, 2, 5), 1, 0),
        (d(2024, 2, 12), 1, 1),
        (d(2024, 2, 19), 0, 0),
        (d(2024, 2, 26), 0, 0),
        (d(2024, 3, 4), 1, 0),
        (d(2024, 3, 11), 1, 1),
    ]


def test_events_per_region(spark):
    teams, _, events, _ = staged(spark)
    assert [tuple(r) for r in metrics.events_per_region(events, teams).collect()] == [("GBR", 1), ("NOR", 2)]


def test_no_timed_rsvps_give_empty_metrics(spark):
    untimed = [(r[0], r[1], r[2], r[3], None) for r in fixtures.rsvps_rows()]
    _, _, _, rsvps = staged(spark, event_rsvps=untimed)
    assert metrics.rsvp_summary(rsvps).count() == 0
    assert metrics.attendance_rate_30_days(rsvps, AS_OF).count() == 0
    assert metrics.new_vs_returning_members(rsvps, AS_OF).count() == 0


def test_reporting_date_before_all_activity(spark):
    _, _, _, rsvps = staged(spark)
    early = dt.date(2024, 1, 1)
    assert metrics.attendance_rate_30_days(rsvps, early).count() == 0
    assert metrics.new_vs_returning_members(rsvps, early).count() == 0


def test_reporting_date_after_all_activity(spark):
    _, _, _, rsvps = staged(spark)
    late = dt.date(2024, 6, 1)
    assert metrics.attendance_rate_30_days(rsvps, late).count() == 0
    weeks = metrics.new_vs_returning_members(rsvps, late).collect()
    assert len(weeks) == 17 and weeks[-1][0] == dt.date(2024, 5, 27)


def test_all_declined_gives_zero(spark):
    declined = [(r[0], r[1], r[2], 2 if r[3] in (0, 1) else r[3], r[4]) for r in fixtures.rsvps_rows()]
    _, _, _, rsvps = staged(spark, event_rsvps=declined)
    assert [r[0] for r in metrics.attendance_rate_30_days(rsvps, AS_OF).collect()] == [Decimal("0.00")]


def test_rate_is_exact_decimal(spark):
    rows = [(f"x{i}", "e1", "m1", 1 if i < 23 else 2, ts("2024-03-01 12:00:00")) for i in range(160)]
    rsvps = spark.createDataFrame(rows, RAW_SCHEMAS["event_rsvps"]).select(
        "event_rsvp_id", "event_id", "membership_id", "rsvp_status",
        F.lit(int(ts("2024-03-01 12:00:00").timestamp())).alias("responded_at"),
    )
    assert [r[0] for r in metrics.attendance_rate_30_days(rsvps, AS_OF).collect()] == [Decimal("14.38")]


def test_repeated_parent_multiplies_children(spark):
    events = fixtures.events_rows() + [fixtures.events_rows()[0]]
    teams, _, stg_events, rsvps = staged(spark, team_events=events)
    assert rsvps.count() == 13
    assert dict(tuple(r) for r in metrics.events_per_region(stg_events, teams).collect())["NOR"] == 3


def test_null_start_is_staged(spark):
    events = [("e1", "t1", None, *fixtures.events_rows()[0][3:])] + fixtures.events_rows()[1:]
    _, _, stg_events, _ = staged(spark, team_events=events)
    assert stg_events.where("event_id = 'e1' AND event_start IS NULL").count() == 1


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    _, _, _, rsvps = staged(spark)
    base = sorted(tuple(r) for r in metrics.rsvp_summary(rsvps).collect())
    spread = sorted(tuple(r) for r in metrics.rsvp_summary(rsvps.repartition(partitions)).collect())
    assert base == spread


@pytest.mark.parametrize(
    "name",
    ["daily_active_teams", "rsvp_summary", "new_vs_returning_members", "monthly_active_teams",
     "trailing_attendance_rate_daily", "join_week_cohorts", "hosting_gaps_per_team"],
)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    from teamlens.plans.catalog import JOBS

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(r) for r in JOBS[name](spark, sf001).collect())
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
        shifted = sorted(tuple(r) for r in JOBS[name](spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == shifted
