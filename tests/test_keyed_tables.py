"""Tables updated by key: what an update touches, repeats and restarts."""

import tempfile

import pytest

from teamlens.plans.incremental import merge_rsvp_batch
from teamlens.sources.keyed import KeyedTable
from teamlens.sources.store import TableStore


@pytest.fixture
def table(spark):
    table = KeyedTable(TableStore(spark, tempfile.mkdtemp(prefix="teamlens-keyed-")), "t", ["k", "day"])
    table.upsert(spark.range(500).selectExpr("id AS k", "IF(id % 5 = 0, NULL, 'mon') AS day", "'old' AS v"))
    return table


def files(table):
    return set(table.read().inputFiles())


def rows(spark, *changed):
    return spark.createDataFrame(list(changed), "k long, day string, v string")


def test_an_update_of_one_key_leaves_other_buckets_alone(spark, table):
    before = files(table)
    table.upsert(rows(spark, (5, None, "new"), (5, "tue", "added")), "batch-1")
    after = files(table)
    assert 0 < len(before - after) <= 2 and len(after) >= len(before) - 2 > 20
    got = {(r.k, r.day): r.v for r in table.read().collect()}
    assert len(got) == table.read().count() == 501
    assert got[5, None] == "new" and got[5, "tue"] == "added" and sum(v == "old" for v in got.values()) == 499
    table.upsert(rows(spark, (5, None, "again")), "batch-1")
    assert files(table) == after
    assert [r.v for r in table.matching(rows(spark, (5, None, ""), (999, "x", ""))).collect()] == ["new"]


def test_an_update_stopped_halfway_is_finished_by_the_next(spark, table, monkeypatch):
    monkeypatch.setattr(KeyedTable, "finish", lambda self: None)
    table.upsert(rows(spark, (7, "mon", "stored")), "stopped")
    monkeypatch.undo()
    reopened = KeyedTable(table.store, "t", ["k", "day"])
    assert reopened.has_batch("stopped") and reopened.read().where("v = 'stored'").count() == 0
    reopened.upsert(rows(spark, (8, "mon", "next")), "next")
    assert {r.k: r.v for r in reopened.read().where("v <> 'old'").collect()} == {7: "stored", 8: "next"}


def test_merged_rows_are_worked_out_once(spark):
    table = KeyedTable(TableStore(spark, tempfile.mkdtemp(prefix="teamlens-keyed-")), "answers", ["event_rsvp_id"])
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    def staged(first, last, time):
        ids = spark.range(first, last).selectExpr("CAST(id AS string) AS event_rsvp_id", "'e' AS event_id", "'m' AS membership_id", "1 AS rsvp_status", f"{time}L AS responded_at")
        return ids.mapInPandas(count, ids.schema)

    merge_rsvp_batch(table.store, "answers", staged(0, 100, 5))
    merge_rsvp_batch(table.store, "answers", staged(50, 150, 7))
    assert seen.value == 200
    merged = merge_rsvp_batch(table.store, "answers", staged(90, 110, 6))
    assert {int(r.event_rsvp_id): r.responded_at for r in merged.collect()} == {i: 5 if i < 50 else 7 for i in range(150)}
