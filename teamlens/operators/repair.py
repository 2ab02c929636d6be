"""Repair of raw entity tables, so that their staged tables pass every check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.operators.staging import INTENDED_ROLES, VALID_STATUSES

# When a row of each table was last known to be true; of repeated ids the latest row stays.
TIMES = {"teams": "created_at", "memberships": "joined_at", "team_events": "created_at", "event_rsvps": "responded_at"}
REFERENCES = {"teams": [], "memberships": ["team_id"], "team_events": ["team_id"], "event_rsvps": ["event_id", "membership_id"]}


def letters(text: Column) -> Column:
    """The letters of a text, with A to Z in lower case."""
    return F.translate(F.regexp_replace(text, r"\P{L}+", ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def repair_texts(df: DataFrame, table: str, country_codes: DataFrame) -> DataFrame:
    """Roles and country codes as they were meant, with ``repaired`` set where that changed the text."""
    if table == "memberships":
        repaired = F.when(letters(F.col("role_title")).isin(*INTENDED_ROLES), letters(F.col("role_title"))).otherwise(F.col("role_title"))
        return _replace(df, "role_title", repaired)
    if table == "teams":
        names = [country_codes.select(letters(F.col(code)).alias("written"), "alpha_three") for code in ("alpha_two", "alpha_three")]
        meant = names[0].unionByName(names[1]).where("written <> ''").groupBy("written").agg(F.min("alpha_three").alias("meant"))
        # Each distinct code is looked up once, so a country with most teams is no hot key.
        codes = df.select("country_code").distinct().join(meant, letters(F.col("country_code")) == F.col("written"))
        known = codes.select(F.col("country_code").alias("given"), "meant")
        return _replace(df.join(known, F.col("country_code") == F.col("given"), "left"), "country_code", F.coalesce("meant", "country_code")).drop("given", "meant")
    return df.withColumn("repaired", F.lit(False))


def _replace(df: DataFrame, column: str, value: Column) -> DataFrame:
    return df.withColumns({"repaired": ~value.eqNullSafe(F.col(column)), column: value})


def fault(df: DataFrame, table: str, country_codes: DataFrame) -> DataFrame:
    """Add ``fault``: why a repaired row cannot be used, or NULL."""
    key = df.columns[0]
    reason = F.when(F.col(key).isNull(), "no id")
    for reference in REFERENCES[table]:
        reason = reason.when(F.col(reference).isNull(), f"no {reference}")
    if table == "memberships":
        reason = reason.when(~F.coalesce(F.col("role_title").isin(*INTENDED_ROLES), F.lit(False)), "unknown role")
    if table == "team_events":
        reason = reason.when(F.col("event_start").isNull(), "no start")
    if table == "event_rsvps":
        reason = reason.when(~F.coalesce(F.col("rsvp_status").isin(*VALID_STATUSES), F.lit(False)), "unknown status")
    if table == "teams":
        codes = country_codes.select(F.col("alpha_three").alias("known_code")).distinct()
        return df.join(codes, F.col("country_code") == F.col("known_code"), "left").withColumn("fault", reason.when(F.col("known_code").isNull(), "unknown country")).drop("known_code")
    return df.withColumn("fault", reason)


def merge_repeated(df: DataFrame, table: str) -> DataFrame:
    """One row for each id, that with the latest time; a missing time is the earliest."""
    key, *others = df.columns
    latest = F.max(F.struct(F.col(TIMES[table]).alias("latest"), *others)).alias("row")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"row.{name}") for name in others])
