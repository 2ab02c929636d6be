"""Erasure, data export and load comparison on small made-up tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from teamlens.operators.loads import changed_records
from teamlens.operators.staging import stage_event_rsvps, stage_events, stage_memberships
from teamlens.plans import privacy
from teamlens.schemas import EXTRA_SCHEMAS
from teamlens.sources.store import TableStore
from tests import fixtures

LINKS = [(1, "m1"), (1, "m1"), (2, "m2"), (3, "m2"), (4, "m3"), (1, None), (9, "m9")]
SENDS = [(1, "r01", None), (2, "r02", None), (3, None, None), (4, "r99", None), (5, "r06", None)]


@pytest.fixture
def tables(spark):
    return fixtures.frames(spark) | {
        "person_memberships": spark.createDataFrame(LINKS, EXTRA_SCHEMAS["person_memberships"]),
        "invitation_sends": spark.createDataFrame(SENDS, EXTRA_SCHEMAS["invitation_sends"]),
    }


@pytest.fixture
def store(spark, tables):
    """Stored tables with an earlier version each, and a folder that a stopped job left behind."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="teamlens-people-"))
    members = stage_memberships(tables["memberships"])
    staged = {"stg_memberships": members, "stg_event_rsvps": stage_event_rsvps(tables["event_rsvps"], stage_events(tables["team_events"]), members)}
    for name in ("person_memberships", "memberships", "event_rsvps", "invitation_sends"):
        store.write(name, tables[name])
    for name, df in (tables | staged).items():
        if name not in ("country_codes", "teams", "team_events"):
            store.write(name, df)
    tables["event_rsvps"].write.parquet(store.version_path("event_rsvps", "stopped"))
    return store


def people(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "person_id long")


def test_erased_people_are_in_no_version(spark, store, tables):
    removed = {r.table_name: (r.rows_removed, r.rows_left) for r in privacy.erase_people(store, people(spark, 1, 2)).collect()}
    assert removed == {"invitation_sends": (2, 3), "event_rsvps": (10, 4), "stg_event_rsvps": (7, 3), "memberships": (2, 5), "stg_memberships": (2, 2), "person_memberships": (4, 3)}
    for table in ("event_rsvps", "stg_event_rsvps", "memberships", "stg_memberships"):
        every_file = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(store.table_dir(table))
        assert every_file.where("membership_id IN ('m1', 'm2')").count() == 0 and every_file.count() == store.read(table).count()
    again = stage_event_rsvps(store.read("event_rsvps"), stage_events(tables["team_events"]), stage_memberships(store.read("memberships")))
    assert again.exceptAll(store.read("stg_event_rsvps")).count() == 0
    assert {r.rows_removed for r in privacy.erase_people(store, people(spark, 1, 2)).collect()} == {0}


def test_people_to_erase_are_worked_out_once(spark, store):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    asking = people(spark, 1, 2)
    assert sum(r.rows_removed for r in privacy.erase_people(store, asking.mapInPandas(count, asking.schema)).collect()) == 27
    assert seen.value == 2


def test_erasure_goes_on_after_a_stop(spark, store, monkeypatch):
    replace = TableStore.write_and_read

    def stop_at_memberships(self, name, df):
        if name == "memberships":
            raise KeyboardInterrupt
        return replace(self, name, df)

    monkeypatch.setattr(TableStore, "write_and_read", stop_at_memberships)
    with pytest.raises(KeyboardInterrupt):
        privacy.erase_people(store, people(spark, 1, 2))
    monkeypatch.undo()
    removed = {r.table_name: r.rows_removed for r in privacy.erase_people(store, people(spark, 1, 2)).collect()}
    assert removed == {"invitation_sends": 0, "event_rsvps": 0, "stg_event_rsvps": 0, "memberships": 2, "stg_memberships": 2, "person_memberships": 4}


def test_exported_data_leave_out_shared_memberships(spark, store, tables):
    rows = privacy.export_person_data(store, people(spark, 1, 2, 8), tables).collect()
    assert {r.person_id for r in rows} == {1}
    counts = {name: sum(r.table_name == name for r in rows) for name in ("memberships", "event_rsvps", "invitation_sends")}
    assert counts == {"memberships": 1, "event_rsvps": 7, "invitation_sends": 1}
    assert [tuple(r) for r in store.read("shared_memberships").collect()] == [(2, "m2")]
    folder = store.folder_of("person_data", store.current_version("person_data"))
    assert spark.read.parquet(f"{folder}/person_id=1").count() == len(rows)


def test_changed_records(spark):
    before = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", None), (None, 5), ("same", 1), ("same", 1)], "k string, v int")
    after = spark.createDataFrame([("a", 2), ("a", 2), ("d", 1), ("c", 0), (None, 5), (None, 5), ("same", 1), ("same", 1)], "k string, v int")
    assert sorted(map(tuple, changed_records(before, after, "k").fillna("-").collect())) == [
        ("-", "changed", 1, 2), ("a", "changed", 2, 2), ("b", "removed", 1, 0), ("c", "changed", 1, 1), ("d", "added", 0, 1)]
    assert changed_records(before, before.orderBy(F.desc("v")), "k").count() == 0
