"""Gated rebuilds, audits and views on the hand-checked data set."""

import tempfile

import pytest
from pyspark.sql import functions as F

from teamlens.config import store_root
from teamlens.plans import quality_jobs, refresh
from teamlens.sources.store import TableStore
from tests import fixtures


def folder(spark, **overrides):
    return fixtures.write_folder(spark, tempfile.mkdtemp(prefix="teamlens-fixture-") + "/raw", **overrides)


def stored(spark, root):
    return TableStore(spark, store_root(spark, root))


def report(df):
    return {r["node"]: (r["status"], r["rows_written"], r["failed_checks"]) for r in df.collect()}


def test_one_failing_check_skips_only_its_dependents(spark):
    root = folder(spark)
    audit = {(r[0], r[1]): r[2] for r in quality_jobs.audit_checks(spark, root, fixtures.AS_OF).collect()}
    assert len(audit) == 29
    assert {k: v for k, v in audit.items() if v} == {("stg_memberships", "accepted_values:role_title"): 1}
    nodes = report(refresh.refresh_all(spark, root, fixtures.AS_OF))
    assert len(nodes) == 14
    assert nodes["stg_memberships"] == ("fail", 4, 1)
    for skipped in ("stg_event_rsvps", "rsvp_summary", "attendance_rate_30_days", "new_vs_returning_members"):
        assert nodes[skipped] == ("skip", None, None)
    assert nodes["daily_active_teams"] == ("pass", 3, 0)
    assert nodes["events_per_region"] == ("pass", 2, 0)
    again = report(refresh.refresh_all(spark, root, fixtures.AS_OF))
    assert again == nodes


def test_all_green_build_and_selected_layer(spark):
    root = folder(spark, memberships=fixtures.memberships_rows(m4_role="member"))
    nodes = report(refresh.refresh_all(spark, root, fixtures.AS_OF))
    assert all(status == "pass" for status, _, _ in nodes.values())
    assert nodes["stg_event_rsvps"][1] == 10
    marts = report(refresh.refresh_selected(spark, root, "marts", fixtures.AS_OF))
    assert marts == {k: v for k, v in nodes.items() if k in marts} and len(marts) == 5


def test_views_follow_replaced_staging(spark):
    root = folder(spark, memberships=fixtures.memberships_rows(m4_role="member"))
    counts = {r[0]: r[1] for r in refresh.publish_marts_views(spark, root, fixtures.AS_OF).collect()}
    assert counts["events_per_region"] == 2
    before = spark.table("rsvp_summary").count()
    store = stored(spark, root)
    store.write("stg_event_rsvps", store.read("stg_event_rsvps").where(F.col("event_id") != "e3"))
    assert spark.table("rsvp_summary").count() == before - 3


def test_selected_metrics_do_not_use_tables_that_a_refresh_skipped(spark):
    root = folder(spark, memberships=fixtures.memberships_rows(m4_role="member"))
    refresh.refresh_all(spark, root, fixtures.AS_OF)
    # The role "coach" is not accepted, so RSVPs are not staged anew.
    fixtures.frames(spark)["memberships"].write.mode("overwrite").parquet(f"{root}/memberships.parquet")
    assert report(refresh.refresh_all(spark, root, fixtures.AS_OF))["stg_event_rsvps"][0] == "skip"
    marts = report(refresh.refresh_selected(spark, root, "marts", fixtures.AS_OF))
    assert {node for node, row in marts.items() if row[0] == "skip"} == {"rsvp_summary", "attendance_rate_30_days", "new_vs_returning_members"}
    assert report(refresh.refresh_selected(spark, root, "stg_event_rsvps", fixtures.AS_OF))["stg_event_rsvps"][0] == "pass"
    assert {row[0] for row in report(refresh.refresh_selected(spark, root, "marts", fixtures.AS_OF)).values()} == {"pass"}


def csv_folder(spark, root):
    """The tables of ``root`` as CSV files."""
    out = tempfile.mkdtemp(prefix="teamlens-csv-") + "/raw"
    for name in ("country_codes", "teams", "memberships", "team_events", "event_rsvps"):
        spark.read.parquet(f"{root}/{name}.parquet").coalesce(1).write.csv(f"{out}/{name}.csv", header=True, escape='"', timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return out


def test_refresh_from_csv_equals_refresh_from_parquet(spark):
    root = folder(spark, memberships=fixtures.memberships_rows(m4_role="member"), teams=[*fixtures.teams_rows(), ("t6", 'a "quoted"\nteam, ', "NOR", fixtures.ts("2023-01-01 00:00:00.000001"))])
    files = csv_folder(spark, root)
    assert report(refresh.refresh_from_csv(spark, files, fixtures.AS_OF)) == report(refresh.refresh_all(spark, root, fixtures.AS_OF))
    assert stored(spark, files).read("teams").exceptAll(spark.read.parquet(f"{root}/teams.parquet")).count() == 0
    other = spark.newSession()
    assert other.table("events_per_region").count() == 2
    assert len(refresh.open_metrics(other, files)) == 5 and other.table("rsvp_summary").count() > 0


def test_malformed_csv_leaves_stored_tables_alone(spark):
    files = csv_folder(spark, folder(spark))
    refresh.refresh_from_csv(spark, files, fixtures.AS_OF)
    versions = {name: stored(spark, files).versions(name) for name in ("country_codes", "event_rsvps", "stg_teams")}
    with open(f"{files}/event_rsvps.csv/part-more.csv", "w") as file:
        file.write("header\nr99,e1,m1,one,\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        refresh.refresh_from_csv(spark, files, fixtures.AS_OF)
    assert versions == {name: stored(spark, files).versions(name) for name in versions}


def test_schema_mismatch_fails_before_storing(spark):
    from teamlens.sources.raw import SchemaMismatch

    root = tempfile.mkdtemp(prefix="teamlens-bad-") + "/raw"
    fixtures.write_folder(spark, root)
    bad = root + "-bad"
    for name in ("country_codes", "teams", "memberships", "team_events"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{bad}/{name}.parquet")
    spark.read.parquet(f"{root}/event_rsvps.parquet").withColumn(
        "rsvp_status", F.col("rsvp_status").cast("string")).write.parquet(f"{bad}/event_rsvps.parquet")
    with pytest.raises(SchemaMismatch):
        refresh.load_raw_tables(spark, bad)


def test_ungated_build_and_one_relation_audit(spark):
    root = folder(spark)
    nodes = report(refresh.refresh_all(spark, root, fixtures.AS_OF, checks=False))
    assert all(status == "pass" for status, _, _ in nodes.values())
    assert nodes["stg_event_rsvps"][1] == 10
    rows = quality_jobs.audit_checks(spark, root, fixtures.AS_OF, only="stg_memberships").collect()
    assert {(r[1], r[2]) for r in rows} == {
        ("not_null:membership_id", 0), ("not_null:team_id", 0), ("unique:membership_id", 0),
        ("accepted_values:role_title", 1),
    }


def test_stored_raw_tables_read_back_unchanged(spark, odd):
    from teamlens.sources.raw import read_raw_table

    counts = {r[0]: r[1] for r in refresh.load_raw_tables(spark, odd).collect()}
    store = TableStore(spark, store_root(spark, odd))
    for name, n in counts.items():
        given, stored = read_raw_table(spark, odd, name), store.read(name)
        assert stored.count() == n == given.count()
        assert given.exceptAll(stored).count() == 0 and stored.exceptAll(given).count() == 0


def test_audit_sees_damage_in_a_stored_table(spark):
    root = folder(spark, memberships=fixtures.memberships_rows(m4_role="member"))
    refresh.refresh_all(spark, root, fixtures.AS_OF)
    assert quality_jobs.audit_checks(spark, root, fixtures.AS_OF).where("failures > 0").count() == 0
    store = TableStore(spark, store_root(spark, root))
    teams = store.read("stg_teams")
    store.write("stg_teams", teams.unionByName(teams.where("team_id = 't1'")))
    failed = quality_jobs.audit_checks(spark, root, fixtures.AS_OF).where("failures > 0").collect()
    assert [tuple(r) for r in failed] == [("stg_teams", "unique:team_id", 1)]
