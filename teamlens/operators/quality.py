"""Data-quality checks.  Each returns the offending rows; an empty result passes.

Column checks over one relation are folded into one pass where possible: all
not-null counts of a relation are one aggregate, and all uniqueness checks of
a relation are one grouped aggregate over exploded ``(column, value)`` pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.functions.time import utc_date


def null_counts(df: DataFrame, columns: Sequence[str], relation: str) -> DataFrame:
    """``(relation, column_name, failures)``: NULL rows per column, from one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns]
    )
    return counts.select(F.explode(pairs).alias("p")).select(
        F.lit(relation).alias("relation"), "p.column_name", "p.failures"
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def as_text(column: Column) -> Column:
    return column.cast("string")


def repeated_values(df: DataFrame, columns: Sequence[str], relation: str) -> DataFrame:
    """``(relation, column_name, value, occurrences)`` for every non-NULL value seen twice or more.

    All columns share one shuffle: rows are exploded to ``(column, value)``
    pairs and counted with partial aggregation, so a frequent value is merged
    map-side instead of gathered into one task.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), as_text(F.col(c)).alias("value")) for c in columns]
    )
    return (
        df.select(F.explode(pairs).alias("p"))
        .select("p.column_name", "p.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(relation).alias("relation"), "column_name", "value", "occurrences")
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-NULL value of ``column`` with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def outside_values(df: DataFrame, column: str, values: Sequence, relation: str) -> DataFrame:
    """``(relation, column_name, value, occurrences)`` for non-NULL values outside ``values``."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*values))
        .groupBy(as_text(c).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            "value",
            "occurrences",
        )
    )


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value of ``column`` outside ``values`` with its count; NULL passes."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*values)).groupBy(column).agg(
        F.count(F.lit(1)).alias("count")
    )


def _null_or_negative(column: str) -> Column:
    c = F.col(column)
    return c.isNull() | (c < 0)


def check_attendance_rate(rates: DataFrame) -> DataFrame:
    """Rates below 0 or above 100; NULL and empty input pass."""
    r = F.col("overall_attendance_rate_percentage_last_30_days")
    return rates.where((r < 0) | (r > 100))


def check_daily_active_teams(daily: DataFrame) -> DataFrame:
    """Rows with a NULL date, or a NULL or negative count."""
    return daily.where(F.col("event_date").isNull() | _null_or_negative("distinct_active_teams"))


# Three capital letters, nothing else; Java's ``$`` would also accept a trailing newline.
COUNTRY_CODE_PATTERN = r"\A[A-Z]{3}\z"
# One character three times in a row, such as AAA.
TRIPLED_CHARACTER_PATTERN = r"(?s)(.)\1\1"


def check_events_per_region(per_country: DataFrame) -> DataFrame:
    """Rows with a NULL or negative count, or a code that is not three distinct-run capitals."""
    code = F.col("country_code")
    bad_code = (
        code.isNull()
        | ~code.rlike(COUNTRY_CODE_PATTERN)
        | code.rlike(TRIPLED_CHARACTER_PATTERN)
    )
    return per_country.where(_null_or_negative("events_hosted") | bad_code)


def check_member_counts(weekly: DataFrame) -> DataFrame:
    """Rows with a NULL week, or either count NULL or negative."""
    return weekly.where(
        F.col("week_start_date").isNull()
        | _null_or_negative("new_event_participants_this_week")
        | _null_or_negative("returning_event_participants_this_week")
    )


SUMMARY_KEYS = ["event_id", "rsvp_date"]
SUMMARY_COUNTS = ["accepted_rsvps", "declined_rsvps", "no_response_rsvps"]


def recount(stg_rsvps: DataFrame) -> DataFrame:
    """Timed staged RSVP rows per ``(event_id, rsvp_date)`` as ``expected_total``."""
    return (
        stg_rsvps.where(F.col("responded_at").isNotNull())
        .groupBy("event_id", utc_date(F.col("responded_at")).alias("rsvp_date"))
        .agg(F.count(F.lit(1)).alias("expected_total"))
    )


def _calculated_total() -> Column:
    return (F.col("accepted_rsvps") + F.col("declined_rsvps") + F.col("no_response_rsvps")).alias(
        "calculated_total"
    )


def reconcile_rsvp_summary(summary: DataFrame, stg_rsvps: DataFrame) -> DataFrame:
    """Summary rows inconsistent with a recount of staged RSVPs.

    Reports NULL keys, NULL or negative counts, keys without a recount and
    totals differing from it, with ``expected_total`` and ``calculated_total``
    added.  Recounted keys missing from the summary are not reported here.
    """
    totals = recount(stg_rsvps)
    joined = summary.join(totals, SUMMARY_KEYS, "left").select(
        *SUMMARY_KEYS, *SUMMARY_COUNTS, "expected_total", _calculated_total()
    )
    bad = (
        F.col("event_id").isNull()
        | F.col("rsvp_date").isNull()
        | _null_or_negative("accepted_rsvps")
        | _null_or_negative("declined_rsvps")
        | _null_or_negative("no_response_rsvps")
        | F.col("expected_total").isNull()
        | (F.col("calculated_total") != F.col("expected_total"))
    )
    return joined.where(bad)


def reconcile_rsvp_summary_reverse(summary: DataFrame, stg_rsvps: DataFrame) -> DataFrame:
    """Recounted event-days missing from the summary or totalling differently."""
    totals = recount(stg_rsvps)
    calculated = summary.select(*SUMMARY_KEYS, _calculated_total())
    return (
        totals.join(calculated, SUMMARY_KEYS, "left")
        .where(
            F.col("calculated_total").isNull()
            | (F.col("calculated_total") != F.col("expected_total"))
        )
        .select(*SUMMARY_KEYS, "expected_total", "calculated_total")
    )
