"""Cleaning of the four raw entity tables into staged tables.

No transform deduplicates, trims or changes case.  Integrity filters are inner
joins, so a repeated parent row multiplies its children; the uniqueness checks
report such repeats rather than hiding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.functions.time import epoch_seconds
from teamlens.operators.joins import broadcast_if_bounded

VALID_STATUSES = (0, 1, 2)
# The one role text the standard cleaning drops (besides NULL).
EXCLUDED_ROLE = "admin, member"
# The two roles a membership is meant to have.
INTENDED_ROLES = ("admin", "member")


def known_codes(country_codes: DataFrame) -> DataFrame:
    """Alpha-3 codes of the lookup, as ``country_code``, size-checked for broadcast."""
    return broadcast_if_bounded(country_codes.select(F.col("alpha_three").alias("country_code")))


def stage_teams(teams: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Teams with a key and a country code equal to some alpha-3 code of the lookup."""
    return (
        teams.where(F.col("team_id").isNotNull())
        .join(known_codes(country_codes), "country_code")
        .select(
            "team_id",
            "team_activity",
            "country_code",
            epoch_seconds(F.col("created_at")).alias("created_at"),
        )
    )


def stage_memberships(memberships: DataFrame, strict_roles: bool = False) -> DataFrame:
    """Memberships with both ids and a role; by default only one literal role is excluded.

    With ``strict_roles`` only the intended roles are kept, compared exactly.
    """
    role = F.col("role_title")
    role_ok = role.isin(*INTENDED_ROLES) if strict_roles else role != F.lit(EXCLUDED_ROLE)
    return memberships.where(
        F.col("membership_id").isNotNull() & F.col("team_id").isNotNull() & role_ok
    ).select(
        "membership_id",
        "team_id",
        "role_title",
        epoch_seconds(F.col("joined_at")).alias("joined_at"),
    )


def stage_events(events: DataFrame) -> DataFrame:
    """Events with event and team ids; times become epoch seconds, coordinates pass through."""
    return events.where(F.col("event_id").isNotNull() & F.col("team_id").isNotNull()).select(
        "event_id",
        "team_id",
        epoch_seconds(F.col("event_start")).alias("event_start"),
        epoch_seconds(F.col("event_end")).alias("event_end"),
        "latitude",
        "longitude",
        epoch_seconds(F.col("created_at")).alias("created_at"),
    )


def rsvp_row_valid() -> F.Column:
    return (
        F.col("event_rsvp_id").isNotNull()
        & F.col("event_id").isNotNull()
        & F.col("membership_id").isNotNull()
        & F.col("rsvp_status").isin(*VALID_STATUSES)
    )


def staged_rsvp_columns() -> list[F.Column]:
    return [
        *[F.col(name) for name in ("event_rsvp_id", "event_id", "membership_id", "rsvp_status")],
        epoch_seconds(F.col("responded_at")).alias("responded_at"),
    ]


def stage_event_rsvps(
    rsvps: DataFrame, stg_events: DataFrame, stg_memberships: DataFrame
) -> DataFrame:
    """RSVPs with three ids and a valid status whose event and membership were staged.

    The joins are against key-only projections of the staged parents.  Both
    are shuffle joins at scale; a hot event is split by adaptive skew-join
    handling.
    """
    return (
        rsvps.where(rsvp_row_valid())
        .join(stg_events.select("event_id"), "event_id")
        .join(stg_memberships.select("membership_id"), "membership_id")
        .select(*staged_rsvp_columns())
    )


def _flag_keys(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def rsvp_rejection_reason(
    rsvps: DataFrame, stg_events: DataFrame, stg_memberships: DataFrame
) -> DataFrame:
    """Every raw RSVP with ``reason``: NULL when staged, else the first rule it breaks.

    Parent keys are deduplicated before the outer joins, so no row multiplies.
    """
    ids_missing = (
        F.col("event_rsvp_id").isNull()
        | F.col("event_id").isNull()
        | F.col("membership_id").isNull()
    )
    flagged = rsvps.join(
        _flag_keys(stg_events, "event_id", "_event_known"), "event_id", "left"
    ).join(_flag_keys(stg_memberships, "membership_id", "_member_known"), "membership_id", "left")
    reason = (
        F.when(ids_missing, F.lit("null_key"))
        .when(~F.coalesce(F.col("rsvp_status").isin(*VALID_STATUSES), F.lit(False)), "bad_status")
        .when(F.col("_event_known").isNull(), "unknown_event")
        .when(F.col("_member_known").isNull(), "unknown_membership")
    )
    return flagged.withColumn("reason", reason).drop("_event_known", "_member_known")


def quarantine_rejected_rows(
    teams: DataFrame,
    country_codes: DataFrame,
    memberships: DataFrame,
    events: DataFrame,
    rsvps: DataFrame,
    stg_events: DataFrame,
    stg_memberships: DataFrame,
) -> DataFrame:
    """One row per raw row that cleaning drops: ``relation``, ``record_id``, ``reason``."""
    codes = known_codes(country_codes).distinct().withColumn("_known", F.lit(True))
    team_rows = teams.join(codes, "country_code", "left").select(
        F.lit("teams").alias("relation"),
        F.col("team_id").alias("record_id"),
        F.when(F.col("team_id").isNull(), "null_key")
        .when(F.col("_known").isNull(), "unknown_country")
        .alias("reason"),
    )
    role = F.col("role_title")
    membership_rows = memberships.select(
        F.lit("memberships").alias("relation"),
        F.col("membership_id").alias("record_id"),
        F.when(F.col("membership_id").isNull(), "null_key")
        .when(F.col("team_id").isNull(), "null_team")
        .when(role.isNull() | (role == F.lit(EXCLUDED_ROLE)), "excluded_role")
        .alias("reason"),
    )
    event_rows = events.select(
        F.lit("team_events").alias("relation"),
        F.col("event_id").alias("record_id"),
        F.when(F.col("event_id").isNull(), "null_key")
        .when(F.col("team_id").isNull(), "null_team")
        .alias("reason"),
    )
    rsvp_rows = rsvp_rejection_reason(rsvps, stg_events, stg_memberships).select(
        F.lit("event_rsvps").alias("relation"),
        F.col("event_rsvp_id").alias("record_id"),
        "reason",
    )
    return (
        team_rows.unionByName(membership_rows)
        .unionByName(event_rows)
        .unionByName(rsvp_rows)
        .where(F.col("reason").isNotNull())
    )


def orphan_references(
    stg_teams: DataFrame, stg_memberships: DataFrame, stg_events: DataFrame
) -> DataFrame:
    """Staged memberships and events whose team is no staged team, counted per team id.

    Rows are counted per team before the anti join, so the join sees one row
    per referenced team rather than every membership or event.
    """
    known = stg_teams.select("team_id").distinct()

    def orphans(df: DataFrame, relation: str) -> DataFrame:
        return (
            df.groupBy("team_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(known, "team_id", "left_anti")
            .select(F.lit(relation).alias("relation"), "team_id", "rows")
        )

    return orphans(stg_memberships, "stg_memberships").unionByName(orphans(stg_events, "stg_events"))
