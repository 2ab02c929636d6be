"""Jobs that build and store the staged layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamlens.config import store_root
from teamlens.operators import staging
from teamlens.operators.tables import row_counts
from teamlens.plans.inputs import Inputs
from teamlens.sources.store import TableStore


def _store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, store_root(spark, root))


def stage_teams(spark: SparkSession, root: str) -> DataFrame:
    """Clean teams and store ``stg_teams``, replacing it in full."""
    return _store(spark, root).write_and_read("stg_teams", Inputs(spark, root).stg_teams)


def stage_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Clean memberships and store ``stg_memberships``, replacing it in full."""
    return _store(spark, root).write_and_read("stg_memberships", Inputs(spark, root).stg_memberships)


def stage_memberships_strict(spark: SparkSession, root: str) -> DataFrame:
    """Memberships cleaned to the two intended roles only."""
    return Inputs(spark, root).stg_memberships_strict


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean events and store ``stg_events``, replacing it in full."""
    return _store(spark, root).write_and_read("stg_events", Inputs(spark, root).stg_events)


def stage_event_rsvps(spark: SparkSession, root: str) -> DataFrame:
    """Clean RSVPs against the staged parents and store ``stg_event_rsvps``."""
    return _store(spark, root).write_and_read("stg_event_rsvps", Inputs(spark, root).stg_event_rsvps)


def quarantine_rows(inp: Inputs) -> DataFrame:
    return staging.quarantine_rejected_rows(
        inp.teams,
        inp.country_codes,
        inp.memberships,
        inp.team_events,
        inp.event_rsvps,
        inp.stg_events,
        inp.stg_memberships,
    )


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row cleaning drops, with its first broken rule, stored as ``quarantine``."""
    return _store(spark, root).write_and_read("quarantine", quarantine_rows(Inputs(spark, root)))


def staging_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the four staged tables, repeats included."""
    inp = Inputs(spark, root)
    return row_counts({name: inp.staged(name) for name in
                       ("stg_teams", "stg_memberships", "stg_events", "stg_event_rsvps")})


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Staged memberships and events whose team is not a staged team."""
    inp = Inputs(spark, root)
    return staging.orphan_references(inp.stg_teams, inp.stg_memberships, inp.stg_events)
