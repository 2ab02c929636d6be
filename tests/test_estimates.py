"""Approximate counts and quantiles stay within their stated error of the exact values."""

import math

import pytest
from pyspark.sql import functions as F

from teamlens.plans.catalog import JOBS


def within(estimate, exact):
    return estimate >= 0 and abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "approx, exact, key, est_col, exact_col",
    [
        ("approx_daily_active_teams", "daily_active_teams", "event_date", "distinct_active_teams_est",
         "distinct_active_teams"),
        ("approx_weekly_active_members", "weekly_active_members", "week_start_date", "active_members_est",
         "active_members"),
    ],
)
def test_distinct_estimates(spark, data_dir, folder, approx, exact, key, est_col, exact_col):
    root = str(data_dir / folder)
    a = {r[key]: r[est_col] for r in JOBS[approx](spark, root).collect()}
    e = {r[key]: r[exact_col] for r in JOBS[exact](spark, root).collect()}
    assert set(a) == set(e)
    assert all(within(a[k], e[k]) for k in e)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_invitee_estimates(spark, data_dir, folder):
    root = str(data_dir / folder)
    from teamlens.plans.inputs import Inputs

    exact = {
        r[0]: r[1]
        for r in Inputs(spark, root).stg_event_rsvps.groupBy("event_id")
        .agg(F.count_distinct("membership_id")).collect()
    }
    est = {r[0]: r[1] for r in JOBS["approx_distinct_invitees_per_event"](spark, root).collect()}
    assert set(est) == set(exact)
    assert all(within(est[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_have_close_ranks(spark, data_dir, folder):
    root = str(data_dir / folder)
    from teamlens.plans.inputs import Inputs

    inp = Inputs(spark, root)
    starts = inp.stg_events.where("event_start IS NOT NULL").select("event_id", "event_start").distinct()
    leads = (
        inp.stg_event_rsvps.where("responded_at IS NOT NULL").join(starts, "event_id")
        .select("event_id", "event_start", ((F.col("event_start") - F.col("responded_at")) / 3600.0).alias("lead"))
        .groupBy("event_id", "event_start").agg(F.collect_list("lead").alias("leads"))
    )
    exact = {(r[0], r[1]): sorted(r[2]) for r in leads.collect()}
    approx = JOBS["approx_response_lead_time_quantiles"](spark, root).collect()
    stats = {(r[0], r[1]): r for r in JOBS["response_lead_time_stats"](spark, root).collect()}
    assert {(r[0], r[1]) for r in approx} == set(exact) == set(stats)
    for r in approx:
        values = exact[(r[0], r[1])]
        n = len(values)
        assert r["responses"] == n == stats[(r[0], r[1])]["responses"]
        for q, v in ((0.5, r["p50_lead_hours"]), (0.9, r["p90_lead_hours"])):
            slack = max(1, 0.01 * n)
            assert sum(x < v for x in values) <= math.ceil(q * n) + slack
            assert sum(x <= v for x in values) >= math.ceil(q * n) - slack
