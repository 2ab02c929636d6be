"""Plan shape: filters reach the scan, the lookup is broadcast, no Python or Cartesian steps."""

import re

import pytest

from teamlens.plans.catalog import JOBS
from teamlens.streaming.jobs import settings
from teamlens.streaming.rsvps import route_rsvps, rows_per_key

PLAIN = [
    "daily_active_teams", "rsvp_summary", "attendance_rate_30_days", "new_vs_returning_members",
    "events_per_region", "audit_checks", "team_engagement_summary", "response_lead_time_stats",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_or_cartesian_steps(spark, sf001, name):
    text = plan(JOBS[name](spark, sf001))
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in text, step


def test_lookup_join_is_broadcast(spark, sf001):
    from teamlens.plans.inputs import Inputs

    text = plan(Inputs(spark, sf001).stg_teams)
    assert "BroadcastExchange" in text and "BroadcastHashJoin" in text


def test_trailing_window_reaches_parquet_scan(spark, sf001):
    text = plan(JOBS["attendance_rate_30_days"](spark, sf001))
    assert "PushedFilters: [IsNotNull(responded_at), GreaterThanOrEqual(responded_at" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(JOBS["daily_active_teams"](spark, sf001))
    # event_id is read only for the staging filter that requires it.
    assert (
        "ReadSchema: struct<event_id:string,team_id:string,event_start:timestamp,created_at:timestamp>"
        in text
    )


def test_hot_event_is_split_by_skew_join_handling(spark):
    from pyspark.sql import functions as F

    from teamlens.operators.staging import stage_event_rsvps

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up RSVPs: one event holds a third of all rows.
        ids = spark.range(60000)
        rsvps = ids.select(
            F.concat(F.lit("r"), F.col("id").cast("string")).alias("event_rsvp_id"),
            F.when(F.col("id") % 3 == 0, F.lit("hot"))
            .otherwise(F.concat(F.lit("e"), (F.col("id") % 997).cast("string"))).alias("event_id"),
            F.concat(F.lit("m"), (F.col("id") % 5003).cast("string")).alias("membership_id"),
            F.lit(1).alias("rsvp_status"),
            F.timestamp_seconds(F.lit(1700000000)).alias("responded_at"),
        )
        events = spark.range(997).select(F.concat(F.lit("e"), F.col("id").cast("string")).alias("event_id"))
        events = events.union(spark.createDataFrame([("hot",)], "event_id string"))
        members = spark.range(5003).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("membership_id"))
        staged = stage_event_rsvps(rsvps, events, members)
        assert len(staged.collect()) == 60000
        assert "SortMergeJoin(skew=true)" in plan(staged)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_sketches_of_small_events_are_small(spark, sf001):
    text = plan(JOBS["approx_distinct_invitees_per_event"](spark, sf001))
    assert "ObjectHashAggregate" in text and "approx_count_distinct" not in text


def test_answers_are_shuffled_by_their_id_once(spark, sf001):
    text = plan(JOBS["invitation_answer_speed"](spark, sf001))
    assert "hashpartitioning(event_rsvp_id#" in text
    assert not re.search(r"hashpartitioning\(event_rsvp_id#\w+, (event|team)_id#", text)


def test_streams_spread_a_busy_event_and_shuffle_only_rsvps(spark):
    """A stream's plan is not adaptive, so one event's RSVPs must be spread by the join itself."""
    raw = spark.range(200).selectExpr(
        "cast(id as string) as event_rsvp_id", "'busy' as event_id", "cast(id as string) as membership_id", "1 as rsvp_status", "cast(null as timestamp) as responded_at")
    with settings(spark, {
        "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }):
        events = rows_per_key(spark.createDataFrame([("busy",), ("busy",)], "event_id string"), "event_id", "_event_rows").persist()
        members = rows_per_key(raw.where("event_rsvp_id < '5'"), "membership_id", "_member_rows").persist()
        routed = route_rsvps(raw, events, members)
        counts = {(r["route"], r["reason"]): r["count"] for r in routed.groupBy("route", "reason").count().collect()}
        plan = re.sub(r"\n *\+- InMemoryRelation.*?(?=\n *:|\Z)", "", routed._jdf.queryExecution().executedPlan().toString(), flags=re.DOTALL)
        events.unpersist(), members.unpersist()
    known = sum(str(i) < "5" for i in range(200))
    assert counts == {("staged", None): 2 * known, ("quarantine", "unknown_membership"): 200 - known}
    shuffled_by = re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, (\w+)#", plan)
    assert sorted(shuffled_by) == [("event_id", "_part"), ("membership_id", "_part")]
