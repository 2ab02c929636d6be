"""Streaming jobs: run a stream over the files in a source folder to completion.

Each job takes the raw folder holding the static tables (``root``), the folder
the streamed table's files arrive in (``source_dir``) and a work folder for its
outputs and checkpoints.  Rerunning with the same work folder resumes from the
checkpoint and processes only files not yet seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from teamlens.config import apply_session_defaults
from teamlens.plans.inputs import Inputs, resolve_as_of
from teamlens.sources.keyed import KeyedTable
from teamlens.schemas import ENTITY_TABLES
from teamlens.sources.store import TableStore
from teamlens.streaming import refresh
from teamlens.streaming import rsvps as s

# Keeps the state of joins without a time limit on the executors' disks.
DISK_STATE = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


@contextmanager
def _routed(spark: SparkSession, root: str, source_dir: str) -> Iterator[DataFrame]:
    """Raw RSVPs streamed from ``source_dir`` and routed against the staged parents of ``root``.

    The parents' per-key row counts are persisted while the stream runs, so
    micro-batches do not recompute them.
    """
    apply_session_defaults(spark)
    inp = Inputs(spark, root)
    events = s.rows_per_key(inp.stg_events, "event_id", "_event_rows").persist()
    members = s.rows_per_key(inp.stg_memberships, "membership_id", "_member_rows").persist()
    try:
        yield s.route_rsvps(s.read_stream(spark, source_dir, "event_rsvps"), events, members)
    finally:
        events.unpersist()
        members.unpersist()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with these settings, which streams started meanwhile keep."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _state_partitions(spark: SparkSession):
    """Start streams with one state partition per default task slot.

    A stream fixes its number of shuffle (and state) partitions at its first
    start and keeps it across restarts; the cluster's default parallelism
    suits the state store better than a batch-oriented setting.
    """
    return settings(spark, {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)})


def _wait(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run(spark: SparkSession, start) -> None:
    with _state_partitions(spark):
        query = start()
    _wait(query)


def stage_rsvp_stream(spark: SparkSession, root: str, source_dir: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stage streamed RSVPs; returns the stored staged rows and the stored quarantine."""
    out = f"{work_dir}/routed"
    with _routed(spark, root, source_dir) as routed:
        _run(spark, lambda: s.start_staging(routed, out, f"{work_dir}/_checkpoints/routed"))
    stored = spark.read.parquet(out)
    return s.staged_rows(stored), s.quarantined_rows(stored)


def maintain_rsvp_summary(spark: SparkSession, root: str, source_dir: str, work_dir: str) -> DataFrame:
    """Keep the RSVP summary current over streamed RSVPs; returns the maintained table."""
    table = KeyedTable(TableStore(spark, work_dir), "rsvp_summary", ["event_id", "rsvp_date"])
    with _routed(spark, root, source_dir) as routed:
        _run(spark, lambda: s.start_summary(s.staged_rows(routed), table, f"{work_dir}/_checkpoints/rsvp_summary"))
    return table.read()


def maintain_latest_answers(spark: SparkSession, root: str, source_dir: str, work_dir: str) -> DataFrame:
    """Keep each membership's current answer per event over streamed RSVPs."""
    table = KeyedTable(TableStore(spark, work_dir), "latest_rsvp_answers", ["event_id", "membership_id"])
    with _routed(spark, root, source_dir) as routed:
        _run(spark, lambda: s.start_latest_answers(s.staged_rows(routed), table, f"{work_dir}/_checkpoints/latest"))
    return table.read()


def maintain_daily_active_teams(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Keep distinct active teams per day over streamed raw events."""
    apply_session_defaults(spark)
    table = KeyedTable(TableStore(spark, work_dir), "daily_active_teams", ["event_date"])
    raw_events = s.read_stream(spark, source_dir, "team_events")
    _run(spark, lambda: s.start_daily_active_teams(raw_events, table, f"{work_dir}/_checkpoints/daily_active_teams"))
    return table.read()


def maintain_new_vs_returning(
    spark: SparkSession, root: str, source_dir: str, work_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Keep weekly new and returning participants over streamed RSVPs."""
    as_of = resolve_as_of(spark, as_of)
    store = TableStore(spark, work_dir)
    table = KeyedTable(store, "new_vs_returning_members", ["week_start_date"])
    members = KeyedTable(store, "member_weeks", ["membership_id"])
    with _routed(spark, root, source_dir) as routed:
        _run(spark, lambda: s.start_new_vs_returning(s.staged_rows(routed), table, members, f"{work_dir}/_checkpoints/new_vs_returning", as_of))
    return table.read()


def counts_with_watermark(
    spark: SparkSession, root: str, source_dir: str, work_dir: str, lateness: str = "3 days"
) -> DataFrame:
    """Daily status counts finalized after ``lateness``; rows arriving later are dropped."""
    out = f"{work_dir}/daily_counts"
    with _routed(spark, root, source_dir) as routed:
        _run(spark, lambda: s.start_counts_with_watermark(s.staged_rows(routed), out, f"{work_dir}/_checkpoints/daily_counts", lateness))
    return spark.read.parquet(out)


def quarantine_alerts(
    spark: SparkSession, root: str, source_dir: str, work_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Rejected rows by reason per micro-batch, with an alert above ``threshold`` rejected share."""
    store = TableStore(spark, work_dir)
    with _routed(spark, root, source_dir) as routed:
        _run(spark, lambda: s.start_quarantine_alerts(routed, store, "quarantine_alerts",
                                       f"{work_dir}/_checkpoints/quarantine_alerts", threshold))
    return store.read_all("quarantine_alerts")


def maintain_all_tables(
    spark: SparkSession, root: str, sources: dict[str, str], work_dir: str, as_of: dt.date | str | None = None
) -> refresh.StreamedTables:
    """Take what has arrived of all four entity tables into the staged tables and metrics of ``work_dir``.

    ``sources`` names the folder in which each entity table's files arrive;
    ``root`` holds the country lookup.  Use one ``as_of`` for all runs of a work folder.
    """
    inp = Inputs(spark, root)
    tables = refresh.StreamedTables(TableStore(spark, work_dir), resolve_as_of(spark, as_of))
    streams = {name: s.read_stream(spark, sources[name], name) for name in ENTITY_TABLES}
    with _state_partitions(spark), settings(spark, DISK_STATE):
        queries = refresh.start_refresh(streams, inp.country_codes, tables, f"{work_dir}/_checkpoints")
    for query in queries:
        _wait(query)
    return tables
