"""Jobs running the data-quality checks over the tables of a raw folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from teamlens.config import checkpoint_dir, store_root
from teamlens.operators import metrics, quality
from teamlens.operators.tables import union_all
from teamlens.plans.checks import CHECKS, failure_counts, metric_tables
from teamlens.plans.inputs import Inputs, resolve_as_of
from teamlens.plans.metric_jobs import attendance_rate_30_days as _rate
from teamlens.plans.metric_jobs import new_vs_returning_members as _weekly
from teamlens.schemas import STAGED_TABLES
from teamlens.sources.store import TableStore


def checked_tables(inp: Inputs, as_of: dt.date, stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every relation a check reads: two raw inputs, four staged tables, five metrics.

    Tables in ``stored`` are taken as they are instead of from the raw folder.
    """
    stored = stored or {}
    staged = {name: stored[name] if name in stored else inp.staged(name) for name in STAGED_TABLES}
    return {
        "country_codes": stored.get("country_codes", inp.country_codes),
        "memberships": stored.get("memberships", inp.memberships),
        **staged,
        **metric_tables(staged, as_of),
    }


def _uses(kind: str) -> dict[str, list]:
    grouped: dict[str, list] = {}
    for check in CHECKS:
        if check.kind == kind:
            grouped.setdefault(check.relation, []).append(check)
    return grouped


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL rows in each of the 13 columns declared not-null."""
    tables = checked_tables(Inputs(spark, root), resolve_as_of(spark, None))
    return union_all([
        quality.null_counts(tables[rel], [c.column for c in checks], rel)
        for rel, checks in _uses("not_null").items()
    ])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Each repeated non-NULL value, with its count, in the nine columns declared unique."""
    tables = checked_tables(Inputs(spark, root), resolve_as_of(spark, None))
    return union_all([
        quality.repeated_values(tables[rel], [c.column for c in checks], rel)
        for rel, checks in _uses("unique").items()
    ])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the allowed lists of staged RSVP status and staged membership role."""
    tables = checked_tables(Inputs(spark, root), resolve_as_of(spark, None))
    return union_all([
        quality.outside_values(tables[c.relation], c.column, c.values, c.relation)
        for checks in _uses("accepted_values").values()
        for c in checks
    ])


def check_attendance_rate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The attendance rate if it lies outside 0 to 100."""
    return quality.check_attendance_rate(_rate(spark, root, as_of))


def check_daily_active_teams(spark: SparkSession, root: str) -> DataFrame:
    """Daily-active-team rows with a NULL date or a NULL or negative count."""
    return quality.check_daily_active_teams(metrics.daily_active_teams(Inputs(spark, root).stg_events))


def check_events_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Events-per-country rows with a bad count or a malformed country code."""
    inp = Inputs(spark, root)
    return quality.check_events_per_region(metrics.events_per_region(inp.stg_events, inp.stg_teams))


def check_member_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Weekly new/returning rows with a NULL week or a NULL or negative count."""
    return quality.check_member_counts(_weekly(spark, root, as_of))


def reconcile_rsvp_summary(spark: SparkSession, root: str) -> DataFrame:
    """RSVP summary rows inconsistent with a recount of staged RSVPs."""
    rsvps = Inputs(spark, root).stg_event_rsvps
    return quality.reconcile_rsvp_summary(metrics.rsvp_summary(rsvps), rsvps)


def reconcile_rsvp_summary_reverse(spark: SparkSession, root: str) -> DataFrame:
    """Recounted event-days missing from the RSVP summary or totalling differently."""
    rsvps = Inputs(spark, root).stg_event_rsvps
    return quality.reconcile_rsvp_summary_reverse(metrics.rsvp_summary(rsvps), rsvps)


AUDIT_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def audit_checks(spark: SparkSession, root: str, as_of=None, only: str | None = None) -> DataFrame:
    """All 29 checks (or those of relation ``only``) over the current tables: failures per check.

    The tables that earlier jobs stored for this folder are checked as they
    stand, so damage done since shows.  A staged table not stored yet is staged
    once into a folder of this run, since staged RSVPs alone feed seven checks;
    the stored tables themselves stay as they are.  The report is 29 rows.
    """
    checks = [c for c in CHECKS if only is None or c.relation == only]
    if not checks:
        raise ValueError(f"no checks on relation {only!r}")
    inp = Inputs(spark, root)
    store = TableStore(spark, store_root(spark, root))
    own = TableStore(spark, f"{checkpoint_dir(spark).rstrip('/')}/audit-{uuid.uuid4().hex}")
    stored = {name: store.read(name) for name in ("country_codes", "memberships", *STAGED_TABLES) if store.exists(name)}
    for name in STAGED_TABLES:
        if name not in stored:
            stored[name] = own.write_and_read(name, inp.staged(name))
    report = failure_counts(checks, checked_tables(inp, resolve_as_of(spark, as_of), stored)).collect()
    return spark.createDataFrame(report, AUDIT_SCHEMA)
