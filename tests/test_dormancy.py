"""The dormancy model on dates whose outcome is known."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from teamlens.functions.time import day_start_seconds
from teamlens.operators.dormancy import team_dormancy_risk
from teamlens.plans.inputs import Inputs
from tests import fixtures


@pytest.mark.parametrize("as_of", [dt.date(2024, 3, 31), dt.date(2024, 6, 30)])
def test_chances_beat_the_average_on_held_out_dates(spark, sf001, as_of):
    inp, end = Inputs(spark, sf001), day_start_seconds(as_of, 1)
    hosts = inp.stg_events.where(F.col("event_start").between(end, end + 90 * 86400 - 1)).select("team_id").distinct().withColumn("hosts", F.lit(1))
    rows = team_dormancy_risk(inp.stg_teams, inp.stg_events, as_of).join(hosts, "team_id", "left").toPandas()
    quiet = rows.hosts.isna().astype(float)
    assert len(rows) >= 50 and rows.dormancy_risk.between(0, 1).all() and (rows.recent_events > 0).all()
    assert ((rows.dormancy_risk - quiet) ** 2).mean() <= 0.9 * ((quiet.mean() - quiet) ** 2).mean()


def test_events_not_yet_known_change_nothing(spark, sf001):
    inp, as_of = Inputs(spark, sf001), dt.date(2024, 6, 30)
    end = day_start_seconds(as_of, 1)
    known = inp.stg_events.where((F.col("event_start") < end) | (F.col("created_at") < end))
    given, without = ({tuple(row) for row in team_dormancy_risk(inp.stg_teams, events, as_of).collect()} for events in (inp.stg_events, known))
    assert {(t, n) for t, n, _ in given} == {(t, n) for t, n, _ in without}
    assert dict((t, r) for t, _, r in given) == pytest.approx(dict((t, r) for t, _, r in without), abs=1e-6)


def test_few_events_give_even_chances(spark):
    tables = fixtures.frames(spark)
    from teamlens.operators.staging import stage_events, stage_teams

    teams, events = stage_teams(tables["teams"], tables["country_codes"]), stage_events(tables["team_events"])
    assert sorted(map(tuple, team_dormancy_risk(teams, events, fixtures.AS_OF).collect())) == [("t1", 2, 0.5)]
    assert team_dormancy_risk(teams, events.limit(0), fixtures.AS_OF).count() == 0
