"""Team clusters against a brute-force search, and the learned scores on held-out data."""

import datetime as dt

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from teamlens.operators import graph, models
from teamlens.plans.inputs import Inputs

AS_OF = dt.date(2024, 6, 30)


def brute_components(nodes, links):
    neighbours = {n: set() for n in nodes}
    for a, b in links:
        neighbours[a].add(b)
        neighbours[b].add(a)
    out = {}
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            for m in neighbours[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        out[n] = min(seen)
    return out


def test_components_match_brute_force(spark):
    # A made-up graph: a long chain (needs several rounds), a triangle, a pair, and lone nodes.
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]
    links = chain + [("t1", "t2"), ("t2", "t3"), ("t3", "t1"), ("p2", "p1")]
    nodes = sorted({n for pair in links for n in pair} | {"z1", "a0"})
    nodes_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    both = links + [(b, a) for a, b in links]
    links_df = spark.createDataFrame(both, "src string, dst string")
    got = {r[0]: r[1] for r in graph.connected_components(nodes_df, links_df).collect()}
    assert got == brute_components(nodes, links)


def test_team_clusters_on_sample(spark, sf001):
    inp = Inputs(spark, sf001)
    result = graph.cross_team_components(inp.stg_teams, inp.stg_memberships, inp.stg_events, inp.stg_event_rsvps)
    links = graph.team_links(inp.stg_teams, inp.stg_memberships, inp.stg_events, inp.stg_event_rsvps)
    nodes = [r[0] for r in inp.stg_teams.select("team_id").distinct().collect()]
    expected = brute_components(nodes, [tuple(r) for r in links.collect()])
    rows = result.collect()
    assert {r[0]: r[1] for r in rows} == expected
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r[2] == sizes[r[1]] for r in rows)


def test_acceptance_model_beats_chance_on_held_out_answers(spark, sf001):
    inp = Inputs(spark, sf001)
    examples = models.answered_examples(inp.stg_event_rsvps, inp.stg_events, inp.stg_teams, AS_OF)
    train, test = examples.randomSplit([0.8, 0.2], seed=7)
    model = models.fit_acceptance_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.55


def test_acceptance_model_works_its_examples_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Made-up answers.
    columns = "team_activity string, country_code string, weekday string, lead_hours double, label double"
    rows = [(f"a{i % 3}", f"c{i % 2}", str(i % 7 + 1), float(i % 50), float(i % 50 < 20)) for i in range(200)]
    model = models.fit_acceptance_model(spark.createDataFrame(rows, columns).mapInArrow(counted, columns))
    assert model.transform(spark.createDataFrame(rows, columns)).where("prediction = label").count() > 150
    assert seen.value == 200


def test_holt_forecast_tracks_a_linear_series():
    series = np.arange(10, 40, dtype=float)
    forecast = models.holt_forecaster(3, alpha=0.9, beta=0.9)(series)
    assert np.allclose(forecast, [40, 41, 42], atol=0.5)
    assert (models.holt_forecaster(2)(np.array([5.0, 0.0, 0.0, 0.0])) >= 0).all()


def test_withdrawal_risk_is_a_rate(spark, sf001):
    inp = Inputs(spark, sf001)
    rows = models.event_no_show_risk(inp.stg_event_rsvps, inp.stg_events, AS_OF).collect()
    assert rows
    for r in rows:
        assert 0 <= r["withdrawal_rate"] <= 1
        assert abs(r["expected_withdrawals"] - r["attending"] * r["withdrawal_rate"]) < 1e-9


def test_forecast_covers_every_country_and_week(spark, sf001):
    inp = Inputs(spark, sf001)
    forecast = models.weekly_rsvp_forecast(inp.stg_event_rsvps, inp.stg_events, inp.stg_teams, AS_OF)
    per_country = forecast.groupBy("country_code").agg(F.count(F.lit(1)).alias("n")).collect()
    assert per_country and all(r["n"] == 4 for r in per_country)
    assert forecast.where("forecast_answers < 0").count() == 0
