"""Repaired raw tables, and record histories on small made-up loads."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from teamlens.plans import refresh, upkeep
from teamlens.sources.store import TableStore
from tests import fixtures


def test_repaired_tables_pass_a_full_refresh(spark, odd):
    out = tempfile.mkdtemp(prefix="teamlens-repaired-") + "/raw"
    first = {r.table_name: r for r in upkeep.repair_raw_tables(spark, odd, out).collect()}
    assert sum(r.rows_set_aside for r in first.values()) > 0 and sum(r.rows_merged for r in first.values()) > 0
    for table, row in first.items():
        aside = spark.read.parquet(f"{out}/set_aside/{table}.parquet")
        assert aside.count() == row.rows_set_aside and aside.where("reason IS NULL").count() == 0
    again = upkeep.repair_raw_tables(spark, out, out + "-again").collect()
    assert {(r.rows_repaired, r.rows_set_aside, r.rows_merged) for r in again} == {(0, 0, 0)}
    # The lookup itself is not repaired, so it takes a clean one.
    codes = spark.read.parquet(f"{out}/country_codes.parquet").where("name IS NOT NULL").dropDuplicates(["alpha_three"]).collect()
    clean = fixtures.write_folder(spark, out + "-clean", **{name: spark.read.parquet(f"{out}/{name}.parquet").collect() for name in first}, country_codes=codes)
    assert {r.status for r in refresh.refresh_all(spark, clean, dt.date(2024, 6, 30)).collect()} == {"pass"}


def test_texts_are_repaired_by_their_letters(spark):
    memberships = [("m1", "t1", " Admin​", None), ("m2", "t1", "MEMBER", None), ("m3", "t1", "admin, member", None), ("m4", None, "Member", None)]
    teams = [("t1", "a", "no", None), ("t2", "a", " NOR", None), ("t3", "a", "ZZ1", None), ("t1", "b", "GBR", fixtures.ts("2023-01-01 00:00:00"))]
    root = fixtures.write_folder(spark, tempfile.mkdtemp(prefix="teamlens-fixture-") + "/raw", memberships=memberships, teams=teams)
    out = root + "-repaired"
    report = {r[0]: tuple(r)[1:] for r in upkeep.repair_raw_tables(spark, root, out).collect()}
    assert report["memberships"] == (4, 3, 2, 0, 2) and report["teams"] == (4, 2, 1, 1, 2)
    assert {tuple(r) for r in spark.read.parquet(f"{out}/teams.parquet").select("team_id", "team_activity", "country_code").collect()} == {("t1", "b", "GBR"), ("t2", "a", "NOR")}
    assert {r.role_title for r in spark.read.parquet(f"{out}/memberships.parquet").collect()} == {"admin", "member"}


def test_history_of_records(spark, monkeypatch):
    history = upkeep.RecordHistory(TableStore(spark, tempfile.mkdtemp(prefix="teamlens-history-")), "t")
    days = [dt.date(2024, month, 1) for month in (1, 2, 3, 4)]
    loads = [[("a", 1), ("a", 2), ("b", 1), (None, 1)], [("a", 2), ("a", 1), ("a", 1), ("c", None)], [("a", 1), ("b", 1), ("c", None)], [("a", 1), ("c", None)]]
    for day, rows in zip(days, loads):
        load = spark.createDataFrame(rows, "k string, v int")
        if day == days[2]:
            # A run that stops between the two tables is made up by the next.
            write = TableStore.write
            with monkeypatch.context() as patch:
                patch.setattr(TableStore, "write", lambda self, name, *a, **b: write(self, name, *a, **b) if name == "t_past" else None)
                history.take_in(load, day)
        history.take_in(load, day)
    want = {("a", days[0], days[2], 2), ("a", days[2], None, 1), ("b", days[0], days[1], 1), ("b", days[2], days[3], 1), ("c", days[1], None, 1)}
    assert {tuple(r) for r in history.states().collect()} == want and history.states().count() == len(want)
    history.take_in(spark.createDataFrame(loads[-1], "k string, v int"), days[-1])
    assert {tuple(r) for r in history.states().collect()} == want
    assert {r.v for r in history.rows().where((F.col("k") == "a") & (F.col("valid_from") == days[0])).collect()} == {1, 2}


def test_a_load_is_worked_out_once(spark):
    history = upkeep.RecordHistory(TableStore(spark, tempfile.mkdtemp(prefix="teamlens-history-")), "t")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    for month, changed in ((1, 0), (2, 40)):
        load = spark.range(100).selectExpr("CAST(id AS string) AS k", f"IF(id < {changed}, 'new', 'old') AS v")
        history.take_in(load.mapInPandas(count, load.schema), dt.date(2024, month, 1))
    assert seen.value == 200
    assert history.states().count() == 140 and history.states().where("valid_to IS NULL").count() == 100
