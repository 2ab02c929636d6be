"""Gated rebuilds of the stored tables, views over them, and copies to a database.

Nodes form a fixed dependency graph: five raw tables, four staged tables and
five metrics.  A node is built, stored (raw and staged) or published as a view
(metrics), and then its checks run.  A node whose input failed or was skipped
is skipped; unrelated nodes still run.  Stored tables are replaced atomically
(see :class:`~teamlens.sources.store.TableStore`), so a rerun after a stop
gives the same tables and statuses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teamlens.config import apply_session_defaults, store_root
from teamlens.operators import staging
from teamlens.operators.tables import fingerprint, row_counts
from teamlens.plans.checks import checks_of, failure_counts, metric_tables
from teamlens.plans.inputs import Inputs, resolve_as_of
from teamlens.plans.views import publish_metric_views
from teamlens.schemas import METRICS, RAW_SCHEMAS, RAW_TABLES, STAGED_TABLES
from teamlens.sources.csv import read_csv
from teamlens.sources.jdbc import read_jdbc, write_jdbc
from teamlens.sources.raw import read_raw_table, read_raw_tables
from teamlens.sources.store import TableStore
from teamlens.sources.views import publish_stored

INPUTS: dict[str, tuple[str, ...]] = {
    **{name: () for name in RAW_TABLES},
    "stg_teams": ("teams", "country_codes"),
    "stg_memberships": ("memberships",),
    "stg_events": ("team_events",),
    "stg_event_rsvps": ("event_rsvps", "stg_events", "stg_memberships"),
    "daily_active_teams": ("stg_events",),
    "rsvp_summary": ("stg_event_rsvps",),
    "attendance_rate_30_days": ("stg_event_rsvps",),
    "new_vs_returning_members": ("stg_event_rsvps",),
    "events_per_region": ("stg_events", "stg_teams"),
}
ORDER = list(INPUTS)
# Name of the row-count entry measured alongside a node's checks.
ROW_COUNT = "_rows"
LAYERS = {"raw": list(RAW_TABLES), "staging": list(STAGED_TABLES), "marts": list(METRICS)}

# Stored table of the nodes that the last refresh skipped, with the versions they had then.
SKIPPED = "skipped_nodes"

REPORT_SCHEMA = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("failed_checks", T.IntegerType()),
])


class _Refresh:
    def __init__(self, spark: SparkSession, root: str, as_of: dt.date, checks: bool = True):
        apply_session_defaults(spark)
        self.checks = checks
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.store = TableStore(spark, store_root(spark, root))
        self.loaded: set[str] = set()

    def load_together(self, raw: dict[str, DataFrame]) -> None:
        """Store raw tables, none unless all of them can be read, for the run to take as they are."""
        self.store.write_together(raw)
        self.loaded = set(raw)

    def skipped_before(self) -> dict[str, str]:
        """Nodes skipped by the last refresh and not stored since: their tables belong to older inputs."""
        if not self.store.exists(SKIPPED):
            return {}
        rows = self.store.read(SKIPPED).collect()
        return {r["node"]: r["version"] for r in rows if self.store.current_version(r["node"]) == r["version"]}

    def record_skipped(self, before: dict[str, str], selected: list[str], status: dict[str, str]) -> None:
        now = {node: version for node, version in before.items() if node not in selected}
        for node in STAGED_TABLES:
            if status.get(node) == "skip" and self.store.exists(node):
                now[node] = self.store.current_version(node)
        if now != before:
            self.store.write(SKIPPED, self.spark.createDataFrame(list(now.items()), "node string, version string"))

    def stored(self, name: str) -> DataFrame:
        return self.store.read(name)

    def build(self, node: str) -> DataFrame:
        if node in self.loaded:
            df = self.stored(node)
        elif node in RAW_TABLES:
            df = self.store.write_and_read(node, read_raw_table(self.spark, self.root, node))
        elif node in STAGED_TABLES:
            df = self.store.write_and_read(node, self.stage(node))
            publish_stored(self.store, node)
        else:
            for name in INPUTS[node]:
                publish_stored(self.store, name)
            df = publish_metric_views(self.spark, self.as_of, [node])[node]
        return df

    def stage(self, node: str) -> DataFrame:
        s = self.stored
        if node == "stg_teams":
            return staging.stage_teams(s("teams"), s("country_codes"))
        if node == "stg_memberships":
            return staging.stage_memberships(s("memberships"))
        if node == "stg_events":
            return staging.stage_events(s("team_events"))
        return staging.stage_event_rsvps(s("event_rsvps"), s("stg_events"), s("stg_memberships"))

    def measure(self, node: str, df: DataFrame) -> tuple[int, int]:
        """Rows of the built node and the number of its checks returning rows, in one job."""
        count = df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
            F.lit(node).alias("relation"), F.lit(ROW_COUNT).alias("check_name"), "failures"
        )
        checks = checks_of(node) if self.checks else []
        if checks:
            tables = {node: df}
            if node == "rsvp_summary":
                tables["stg_event_rsvps"] = self.stored("stg_event_rsvps")
            count = count.unionByName(failure_counts(checks, tables))
        results = count.collect()
        rows = next(r["failures"] for r in results if r["check_name"] == ROW_COUNT)
        failed = sum(1 for r in results if r["check_name"] != ROW_COUNT and r["failures"] > 0)
        return rows, failed

    def run(self, selected: list[str]) -> DataFrame:
        status: dict[str, str] = {}
        report = []
        skipped = self.skipped_before()
        for node in ORDER:
            if node not in selected:
                continue
            blocked = any(
                status.get(i) != "pass" if i in selected else i in skipped or not self.store.exists(i)
                for i in INPUTS[node]
            )
            if blocked:
                status[node] = "skip"
                report.append((node, "skip", None, None))
                continue
            rows, failed = self.measure(node, self.build(node))
            status[node] = "fail" if failed else "pass"
            report.append((node, status[node], rows, failed))
        self.record_skipped(skipped, selected, status)
        return self.spark.createDataFrame(report, REPORT_SCHEMA)


def refresh_all(spark: SparkSession, root: str, as_of=None, checks: bool = True) -> DataFrame:
    """Load, stage and publish everything, checking each node; one status row per node.

    With ``checks=False`` nothing is gated: every node is built and passes.
    """
    return _Refresh(spark, root, resolve_as_of(spark, as_of), checks).run(ORDER)


def refresh_from_csv(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """:func:`refresh_all` on ``<root>/<table>.csv``, leaving metrics that other sessions can read by name.

    All five files are read and stored before anything is staged, so a malformed
    line fails the job and leaves the stored tables as they were.  Metrics that
    were not skipped are stored too and entered in the session's catalog; with a
    shared metastore every session finds them there, and :func:`open_metrics`
    finds them without one.
    """
    job = _Refresh(spark, root, resolve_as_of(spark, as_of))
    job.load_together({name: read_csv(spark, f"{root.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name]) for name in RAW_TABLES})
    report = job.run(ORDER)
    for row in report.collect():
        if row["node"] in METRICS and row["status"] != "skip":
            job.store.write(row["node"], spark.table(row["node"]))
            publish_stored(job.store, row["node"], lasting=True)
    return report


def open_metrics(spark: SparkSession, root: str) -> list[str]:
    """Publish in this session the metrics that :func:`refresh_from_csv` stored for ``root``; returns their names."""
    store = TableStore(spark, store_root(spark, root))
    found = [name for name in METRICS if store.exists(name)]
    for name in found:
        publish_stored(store, name)
    return found


def selection(only: str) -> list[str]:
    if only in LAYERS:
        return LAYERS[only]
    if only in INPUTS:
        return [only]
    raise ValueError(f"unknown node or layer {only!r}")


def refresh_selected(
    spark: SparkSession, root: str, only: str = "marts", as_of=None, checks: bool = True
) -> DataFrame:
    """Rebuild one node or layer from stored inputs and run only its checks.

    Unselected inputs are read as stored by an earlier refresh and count as
    passing.  A selected node is skipped if a stored input is missing, or left
    from before a refresh that skipped it.
    """
    return _Refresh(spark, root, resolve_as_of(spark, as_of), checks).run(selection(only))


def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the five raw inputs unchanged after checking every schema; rows per stored table."""
    apply_session_defaults(spark)
    raw = read_raw_tables(spark, root)
    store = TableStore(spark, store_root(spark, root))
    stored = {name: store.write_and_read(name, df) for name, df in raw.items()}
    return row_counts(stored, label="table_name")


def publish_marts_views(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Publish the five metrics as views over the stored staged tables; rows each view returns.

    Staged tables not yet stored for this folder are staged from its raw
    inputs and stored first.
    """
    job = _Refresh(spark, root, resolve_as_of(spark, as_of))
    for name in RAW_TABLES:
        if not job.store.exists(name):
            job.build(name)
    for name in STAGED_TABLES:
        if job.store.exists(name):
            publish_stored(job.store, name)
        else:
            job.build(name)
    views = publish_metric_views(spark, job.as_of)
    return row_counts(views, label="view_name")


# An embedded in-memory Derby database lives inside the Spark driver's JVM and
# opens no port.  It only suits local mode, where tasks run in that JVM too.
EMBEDDED_DERBY_URL = "jdbc:derby:memory:teamlens;create=true"
JDBC_URL_CONF = "spark.teamlens.jdbc.url"


def jdbc_url(spark: SparkSession, url: str | None) -> str:
    url = url or spark.conf.get(JDBC_URL_CONF, None)
    if url:
        return url
    if spark.sparkContext.master.startswith("local"):
        return EMBEDDED_DERBY_URL
    raise RuntimeError(f"set {JDBC_URL_CONF} to the database the tables are copied to")


EXPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_read", T.LongType()),
])


class CopyMismatch(RuntimeError):
    """A table read back from the database differs from what was written."""


def export_marts_jdbc(
    spark: SparkSession, root: str, as_of=None, url: str | None = None, properties: dict | None = None
) -> DataFrame:
    """Copy the staged tables and the five metrics to a database, read each back and verify it.

    Each table is staged once to the store, so the copy and its check read the
    same rows.  The check compares row counts and an order-free fingerprint
    of the rows, which needs no shuffle.
    """
    url = jdbc_url(spark, url)
    props = properties or {}
    inp = Inputs(spark, root)
    store = TableStore(spark, store_root(spark, root))
    staged = {name: store.write_and_read(name, inp.staged(name)) for name in STAGED_TABLES}
    tables = {**staged, **metric_tables(staged, resolve_as_of(spark, as_of))}
    report = []
    for name, df in tables.items():
        write_jdbc(df, url, name, props)
        back = read_jdbc(spark, url, name, props)
        written, read = fingerprint(df).first(), fingerprint(back.select(*df.columns)).first()
        if written["hash_sum"] != read["hash_sum"] or written["rows"] != read["rows"]:
            raise CopyMismatch(f"{name}: wrote {written['rows']} rows, read {read['rows']} differing rows")
        report.append((name, written["rows"], read["rows"]))
    return spark.createDataFrame(report, EXPORT_SCHEMA)
