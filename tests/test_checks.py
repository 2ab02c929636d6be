"""Every data-quality check reports its failing rows and passes the valid ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from teamlens.operators import quality

D = dt.date(2024, 1, 1)


def reported(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_attendance_rate_bounds(spark):
    schema = "overall_attendance_rate_percentage_last_30_days decimal(5,2)"
    values = [Decimal("-0.01"), Decimal("100.01"), Decimal("0"), Decimal("100"), None]
    df = spark.createDataFrame([(v,) for v in values], schema)
    assert reported(quality.check_attendance_rate(df)) == [(Decimal("-0.01"),), (Decimal("100.01"),)]
    assert quality.check_attendance_rate(df.limit(0)).count() == 0


def test_daily_active_teams_check(spark):
    df = spark.createDataFrame(
        [(None, 1), (D, None), (D, -1), (D, 0)], "event_date date, distinct_active_teams bigint"
    )
    assert len(reported(quality.check_daily_active_teams(df))) == 3


def test_member_counts_check(spark):
    df = spark.createDataFrame(
        [(None, 0, 0), (D, None, 0), (D, 0, -1), (D, 0, 0)],
        "week_start_date date, new_event_participants_this_week bigint, "
        "returning_event_participants_this_week bigint",
    )
    assert len(reported(quality.check_member_counts(df))) == 3


def test_events_per_region_check(spark):
    bad = ["AAA", "NO", "nor", "NORW", "NOR\n", None]
    good = ["NOR", "MMR"]
    rows = [(c, 1) for c in bad + good] + [("GBR", None), ("GBR", -1)]
    df = spark.createDataFrame(rows, "country_code string, events_hosted bigint")
    flagged = {(r[0], r[1]) for r in quality.check_events_per_region(df).collect()}
    assert flagged == {(c, 1) for c in bad} | {("GBR", None), ("GBR", -1)}


def test_reconcile_reports_both_directions(spark):
    summary_schema = (
        "event_id string, rsvp_date date, accepted_rsvps bigint, declined_rsvps bigint, "
        "no_response_rsvps bigint"
    )
    stamp = int(dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp())
    staged = spark.createDataFrame(
        [("r1", "e1", "m1", 1, stamp), ("r2", "e1", "m2", 2, stamp), ("r3", "e2", "m1", 1, stamp),
         ("r4", "e3", "m1", 1, stamp)],
        "event_rsvp_id string, event_id string, membership_id string, rsvp_status int, responded_at bigint",
    )
    summary = spark.createDataFrame(
        [("e1", D, 1, 0, 0), ("e2", D, 1, 0, 0), ("e9", D, 1, 0, 0), (None, D, 1, 0, 0),
         ("e2", D, -1, 1, 1)],
        summary_schema,
    )
    forward = reported(quality.reconcile_rsvp_summary(summary, staged))
    assert {r[0] for r in forward} == {"e1", "e9", None, "e2"}
    assert len(forward) == 4
    assert ("e1", D, 1, 0, 0, 2, 1) in forward
    backward = reported(quality.reconcile_rsvp_summary_reverse(summary, staged))
    assert backward == [("e1", D, 2, 1), ("e3", D, 1, None)]


def test_column_checks(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), (None, 2), ("b", None), ("B", 9)], "k string, v int"
    )
    assert reported(quality.null_counts(df, ["k", "v"], "t")) == [("t", "k", 1), ("t", "v", 1)]
    assert reported(quality.repeated_values(df, ["k", "v"], "t")) == [("t", "k", "a", 2), ("t", "v", "2", 2)]
    assert reported(quality.outside_values(df, "v", (1, 2), "t")) == [("t", "v", "9", 1)]


def test_single_column_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 2), ("b", 7)], "k string, v int")
    assert reported(quality.not_null(df, "k")) == [(None, 2)]
    assert reported(quality.unique(df, "k")) == [("a", 2)]
    assert reported(quality.accepted_values(df, "v", (1, 2))) == [(7, 1)]
