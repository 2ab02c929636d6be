"""The 29 declared data-quality checks and their failure counts.

``failures`` is the number of NULL rows for a not-null check, the number of
distinct offending values for uniqueness and accepted-values checks, and the
number of reported rows for a metric check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.operators import metrics, quality
from teamlens.operators.tables import union_all
from teamlens.operators.staging import INTENDED_ROLES, VALID_STATUSES


@dataclass(frozen=True)
class Check:
    relation: str
    kind: str  # not_null, unique, accepted_values or metric
    column: str | None = None
    values: tuple = ()
    metric_check: str | None = None

    @property
    def name(self) -> str:
        return self.metric_check if self.kind == "metric" else f"{self.kind}:{self.column}"


def _column_checks(relation: str, not_null=(), unique=(), accepted=()) -> list[Check]:
    out = [Check(relation, "not_null", c) for c in not_null]
    out += [Check(relation, "unique", c) for c in unique]
    out += [Check(relation, "accepted_values", c, tuple(v)) for c, v in accepted]
    return out


CHECKS: list[Check] = [
    *_column_checks(
        "country_codes",
        not_null=("name", "alpha_two", "alpha_three"),
        unique=("name", "alpha_two", "alpha_three", "country_code"),
    ),
    *_column_checks("memberships", not_null=("membership_id",), unique=("membership_id",)),
    *_column_checks(
        "stg_event_rsvps",
        not_null=("event_rsvp_id", "event_id", "membership_id"),
        unique=("event_rsvp_id",),
        accepted=(("rsvp_status", VALID_STATUSES),),
    ),
    *_column_checks("stg_teams", not_null=("team_id",), unique=("team_id",)),
    *_column_checks(
        "stg_memberships",
        not_null=("membership_id", "team_id"),
        unique=("membership_id",),
        accepted=(("role_title", INTENDED_ROLES),),
    ),
    *_column_checks(
        "stg_events", not_null=("event_id", "team_id", "event_start"), unique=("event_id",)
    ),
    Check("attendance_rate_30_days", "metric", metric_check="check_attendance_rate"),
    Check("daily_active_teams", "metric", metric_check="check_daily_active_teams"),
    Check("events_per_region", "metric", metric_check="check_events_per_region"),
    Check("new_vs_returning_members", "metric", metric_check="check_member_counts"),
    Check("rsvp_summary", "metric", metric_check="reconcile_rsvp_summary"),
]


def checks_of(relation: str) -> list[Check]:
    return [c for c in CHECKS if c.relation == relation]


def _metric_violations(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    metric = tables[check.relation]
    if check.metric_check == "reconcile_rsvp_summary":
        return quality.reconcile_rsvp_summary(metric, tables["stg_event_rsvps"])
    fn: Callable[[DataFrame], DataFrame] = getattr(quality, check.metric_check)
    return fn(metric)


def _report(relation: str, counts: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
    """Turn a one-row frame of counts into ``(relation, check_name, failures)`` rows."""
    pairs = F.array(
        *[F.struct(F.lit(check).alias("check_name"), F.col(col).alias("failures")) for col, check in names]
    )
    return counts.select(F.explode(pairs).alias("p")).select(
        F.lit(relation).alias("relation"), "p.check_name", F.col("p.failures").cast("long").alias("failures")
    )


def failure_counts(checks: list[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(relation, check_name, failures)`` for ``checks``, folding checks of one relation together."""
    parts: list[DataFrame] = []
    relations = sorted({c.relation for c in checks})
    for relation in relations:
        mine = [c for c in checks if c.relation == relation]
        df = tables[relation]
        nulls = [c for c in mine if c.kind == "not_null"]
        if nulls:
            counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(c.column) for c in nulls])
            parts.append(_report(relation, counts, [(c.column, c.name) for c in nulls]))
        uniques = [c for c in mine if c.kind == "unique"]
        if uniques:
            repeated = quality.repeated_values(df, [c.column for c in uniques], relation)
            counts = repeated.agg(
                *[F.count_if(F.col("column_name") == c.column).alias(c.column) for c in uniques]
            )
            parts.append(_report(relation, counts, [(c.column, c.name) for c in uniques]))
        for c in (c for c in mine if c.kind == "accepted_values"):
            counts = quality.outside_values(df, c.column, c.values, relation).agg(
                F.count(F.lit(1)).alias("n")
            )
            parts.append(_report(relation, counts, [("n", c.name)]))
        for c in (c for c in mine if c.kind == "metric"):
            counts = _metric_violations(c, tables).agg(F.count(F.lit(1)).alias("n"))
            parts.append(_report(relation, counts, [("n", c.name)]))
    return union_all(parts)


def metric_tables(staged: Mapping[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    return {
        "daily_active_teams": metrics.daily_active_teams(staged["stg_events"]),
        "rsvp_summary": metrics.rsvp_summary(staged["stg_event_rsvps"]),
        "attendance_rate_30_days": metrics.attendance_rate_30_days(staged["stg_event_rsvps"], as_of),
        "new_vs_returning_members": metrics.new_vs_returning_members(staged["stg_event_rsvps"], as_of),
        "events_per_region": metrics.events_per_region(staged["stg_events"], staged["stg_teams"]),
    }
