"""Which stored rows belong to a person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def memberships_of(person_memberships: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct ``person_id``, ``membership_id`` of ``people``, and whether someone else holds the membership too (``shared``)."""
    links = person_memberships.where(F.col("membership_id").isNotNull() & F.col("person_id").isNotNull())
    holders = links.groupBy("membership_id").agg((F.min("person_id") != F.max("person_id")).alias("shared"))
    asked = links.join(people.select("person_id").distinct(), "person_id", "left_semi").select("person_id", "membership_id").distinct()
    return asked.join(holders, "membership_id").select("person_id", "membership_id", "shared")


def person_rows(own: DataFrame, memberships: DataFrame, event_rsvps: DataFrame, invitation_sends: DataFrame) -> DataFrame:
    """Every distinct raw row about the people who hold the memberships in ``own`` (``person_id``, ``membership_id``).

    Each row has ``person_id``, ``table_name``, ``record_id``, ``related_id``,
    ``recorded_at`` and ``value``.  Rows with invalid values are included.
    """
    def rows(df: DataFrame, table: str, record: str, related: str, at: str, value) -> DataFrame:
        return df.distinct().select("person_id", F.lit(table).alias("table_name"), F.col(record).cast("string").alias("record_id"), F.col(related).alias("related_id"), F.col(at).alias("recorded_at"), value.cast("string").alias("value"))

    answers = event_rsvps.join(own, "membership_id")
    asked = answers.select("person_id", "event_rsvp_id").distinct()
    return (
        rows(memberships.join(own, "membership_id"), "memberships", "membership_id", "team_id", "joined_at", F.col("role_title"))
        .unionByName(rows(answers, "event_rsvps", "event_rsvp_id", "event_id", "responded_at", F.col("rsvp_status")))
        .unionByName(rows(invitation_sends.join(asked, "event_rsvp_id"), "invitation_sends", "send_id", "event_rsvp_id", "sent_at", F.lit(None)))
    )
