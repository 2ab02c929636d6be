"""How fast invitations are answered, how well accepted ones are kept, and where they clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.functions.numeric import exact_percentage
from teamlens.functions.time import SECONDS_PER_DAY, epoch_seconds, utc_date, week_start


def invitation_answer_speed(stg_rsvps: DataFrame, stg_events: DataFrame, sends: DataFrame) -> DataFrame:
    """Share of invitations answered within one and seven days of being sent, per hosting team and week.

    An invitation counts from its first message; reminders don't restart the
    clock, and invitations without a known time of sending are left out.
    Answers are shuffled once to meet the events, and once by their id, which
    serves both for finding the first per team and for meeting the messages.
    """
    answered = F.when(F.col("rsvp_status").isin(1, 2), F.col("responded_at"))
    answers = stg_rsvps.select("event_rsvp_id", "event_id", answered.alias("answered"))
    hosts = stg_events.select("event_id", "team_id").distinct()
    sent = sends.where("event_rsvp_id IS NOT NULL AND sent_at IS NOT NULL").groupBy("event_rsvp_id").agg(
        epoch_seconds(F.min("sent_at")).alias("sent")
    )
    invitations = (
        answers.join(hosts, "event_id")
        .select("event_rsvp_id", "team_id", "answered")
        .repartition("event_rsvp_id")
        .groupBy("event_rsvp_id", "team_id")
        .agg(F.min("answered").alias("answered"))
        .join(sent, "event_rsvp_id")
    )
    taken = F.col("answered") - F.col("sent")
    return (
        invitations.groupBy("team_id", week_start(utc_date(F.col("sent"))).alias("week_start_date"))
        .agg(
            F.count(F.lit(1)).alias("invitations"),
            F.count_if(taken <= SECONDS_PER_DAY).alias("in_1_day"),
            F.count_if(taken <= 7 * SECONDS_PER_DAY).alias("in_7_days"),
        )
        .select(
            "team_id",
            "week_start_date",
            "invitations",
            exact_percentage(F.col("in_1_day"), F.col("invitations")).alias("answered_1_day_pct"),
            exact_percentage(F.col("in_7_days"), F.col("invitations")).alias("answered_7_days_pct"),
        )
    )


def member_reliability(known_rsvps: DataFrame) -> DataFrame:
    """Per membership, its accepted invitations and how many it later withdrew.

    An acceptance is withdrawn if any other answer follows it; accepting again
    does not undo that.  Two times per invitation decide it, so no history is
    collected.
    """
    accepted = F.col("rsvp_status") == 1
    invitations = (
        known_rsvps.where(F.col("responded_at").isNotNull())
        .groupBy("event_id", "membership_id")
        .agg(
            F.min(F.when(accepted, F.col("responded_at"))).alias("first_accepted"),
            F.max(F.when(~accepted, F.col("responded_at"))).alias("last_other"),
        )
        .where(F.col("first_accepted").isNotNull())
    )
    return (
        invitations.groupBy("membership_id")
        .agg(
            F.count(F.lit(1)).alias("accepted_invitations"),
            F.count_if(F.col("last_other") > F.col("first_accepted")).alias("withdrawn_invitations"),
        )
        .withColumn("withdrawal_rate", F.col("withdrawn_invitations") / F.col("accepted_invitations"))
    )


# Widths in days of the spans by which events are matched.  An event uses the
# narrowest that is no shorter than itself, and so lies in two of them at most.
SPAN_DAYS = (1, 100, 10_000, 1_000_000)


def _span(width: F.Column, seconds: F.Column) -> F.Column:
    return F.floor(seconds / (width.cast("long") * SECONDS_PER_DAY))


def double_booked_people(latest: DataFrame, stg_events: DataFrame, person_memberships: DataFrame) -> DataFrame:
    """Pairs of overlapping events that one person attends, across all the person's teams.

    Two events overlap if one of them is running when the other starts.  Each
    start is looked up in spans of every width, each event in the one or two
    spans that hold it, so an event with a far-off end makes no more rows than
    an evening's.
    """
    people = person_memberships.where("membership_id IS NOT NULL").select("person_id", "membership_id").distinct()
    accepted = latest.where("rsvp_status = 1").join(people, "membership_id").select("person_id", "event_id").distinct()
    times = stg_events.where("event_end > event_start").select("event_id", "event_start", "event_end").distinct()
    attended = accepted.join(times, "event_id")
    widths = [F.lit(days) for days in SPAN_DAYS]
    length = F.col("event_end") - F.col("event_start")
    width = F.coalesce(*[F.when(length <= days * SECONDS_PER_DAY, days) for days in SPAN_DAYS], widths[-1])
    running = attended.withColumn("width", width).withColumn(
        "span", F.explode(F.sequence(_span(F.col("width"), F.col("event_start")), _span(F.col("width"), F.col("event_end") - 1)))
    )
    spans = [F.struct(days.alias("width"), _span(days, F.col("event_start")).alias("span")) for days in widths]
    starting = attended.select("*", F.inline(F.array(*spans)))
    both = running.alias("a").join(
        starting.alias("b"),
        (F.col("a.person_id") == F.col("b.person_id"))
        & (F.col("a.width") == F.col("b.width"))
        & (F.col("a.span") == F.col("b.span"))
        & (F.col("a.event_id") != F.col("b.event_id"))
        & (F.col("a.event_start") <= F.col("b.event_start"))
        & (F.col("b.event_start") < F.col("a.event_end")),
    )
    return both.groupBy(
        "a.person_id",
        F.least("a.event_id", "b.event_id").alias("first_event_id"),
        F.greatest("a.event_id", "b.event_id").alias("second_event_id"),
    ).agg(F.max(F.least("a.event_end", "b.event_end") - F.col("b.event_start")).alias("overlap_seconds"))
