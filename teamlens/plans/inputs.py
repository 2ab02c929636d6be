"""Raw inputs of one folder and the staged tables built from them."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from teamlens.config import apply_session_defaults
from teamlens.operators import staging
from teamlens.sources.raw import read_raw_table

# Session setting with the reporting date (ISO) of dated jobs; without it, and
# without an argument, they report as of today in UTC.
AS_OF_CONF = "spark.teamlens.as_of"


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of


class Inputs:
    """The five raw tables of ``root`` and lazily defined staged tables.

    A raw table is opened, and its schema checked, the first time a query
    uses it.  Staged tables are plans, not data: each use is optimized with
    the query that reads it, so filters and column pruning reach the raw
    scans.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_session_defaults(spark)
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def country_codes(self) -> DataFrame:
        return read_raw_table(self.spark, self.root, "country_codes")

    @cached_property
    def teams(self) -> DataFrame:
        return read_raw_table(self.spark, self.root, "teams")

    @cached_property
    def memberships(self) -> DataFrame:
        return read_raw_table(self.spark, self.root, "memberships")

    @cached_property
    def team_events(self) -> DataFrame:
        return read_raw_table(self.spark, self.root, "team_events")

    @cached_property
    def event_rsvps(self) -> DataFrame:
        return read_raw_table(self.spark, self.root, "event_rsvps")

    @cached_property
    def invitation_sends(self) -> DataFrame:
        return read_raw_table(self.spark, self.root, "invitation_sends")

    @cached_property
    def person_memberships(self) -> DataFrame:
        return read_raw_table(self.spark, self.root, "person_memberships")

    @cached_property
    def stg_teams(self) -> DataFrame:
        return staging.stage_teams(self.teams, self.country_codes)

    @cached_property
    def stg_memberships(self) -> DataFrame:
        return staging.stage_memberships(self.memberships)

    @cached_property
    def stg_memberships_strict(self) -> DataFrame:
        return staging.stage_memberships(self.memberships, strict_roles=True)

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stage_events(self.team_events)

    @cached_property
    def stg_event_rsvps(self) -> DataFrame:
        return self.staged_rsvps_of(self.event_rsvps)

    def staged_rsvps_of(self, raw_rsvps: DataFrame) -> DataFrame:
        """Stage any subset of raw RSVP rows against the staged parents."""
        return staging.stage_event_rsvps(raw_rsvps, self.stg_events, self.stg_memberships)

    def staged(self, name: str) -> DataFrame:
        return getattr(self, name)
