"""How long before an event's start invitees answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of the approximate quantiles: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def _starts(stg_events: DataFrame) -> DataFrame:
    return (
        stg_events.where(F.col("event_start").isNotNull())
        .select("event_id", "event_start")
        .distinct()
    )


def _lead_hours(answered: str) -> F.Column:
    return (F.col("event_start") - F.col(answered)) / F.lit(3600.0)


def middle_answers(answers: DataFrame) -> DataFrame:
    """Per event: ``responses``, its ``first`` and ``last`` answer, and the two in the middle, ``lower`` and ``upper``.

    ``answers`` has ``event_id``, ``responded_at`` and ``weight``, the rows of that
    second.  Counts per hour tell which hour holds a middle answer, and only the
    seconds of that hour are ordered, so no task holds all answer times of a
    large event.  With an odd number of answers both middle ones are the same.
    """
    hour = F.floor(F.col("responded_at") / 3600).alias("hour")
    event = Window.partitionBy("event_id")
    hours = answers.groupBy("event_id", hour).agg(
        F.sum("weight").alias("rows"), F.min("responded_at").alias("first"), F.max("responded_at").alias("last")
    )
    upto, total = F.sum("rows").over(event.orderBy("hour")), F.sum("rows").over(event)
    ranked = hours.select(
        "event_id", "hour", (upto - F.col("rows")).alias("before"), upto.alias("upto"), total.alias("responses"),
        F.min("first").over(event).alias("first"), F.max("last").over(event).alias("last"),
        F.expr("(sum(rows) OVER (PARTITION BY event_id) + 1) DIV 2").alias("lower_rank"),
        F.expr("sum(rows) OVER (PARTITION BY event_id) DIV 2 + 1").alias("upper_rank"),
    ).where("before < upper_rank AND upto >= lower_rank")
    seconds = answers.select("*", hour).join(ranked.drop("upto"), ["event_id", "hour"])
    passed = F.col("before") + F.sum("weight").over(Window.partitionBy("event_id", "hour").orderBy("responded_at"))

    def at(rank: str) -> F.Column:
        return F.min(F.when(F.col("passed") >= F.col(rank), F.col("responded_at")))

    return seconds.withColumn("passed", passed).groupBy("event_id", "responses", "first", "last").agg(
        at("lower_rank").alias("lower"), at("upper_rank").alias("upper")
    )


def response_lead_time_stats(stg_rsvps: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Per (event, start): answers, and min, exact median and max lead time in hours.

    The later an answer, the shorter its lead, so the answers in the middle by
    time have the leads in the middle, whichever start the event has.
    """
    answers = (
        stg_rsvps.where(F.col("responded_at").isNotNull())
        .groupBy("event_id", "responded_at")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return middle_answers(answers).join(_starts(stg_events), "event_id").select(
        "event_id",
        "event_start",
        "responses",
        _lead_hours("last").alias("min_lead_hours"),
        ((_lead_hours("lower") + _lead_hours("upper")) / 2).alias("median_lead_hours"),
        _lead_hours("first").alias("max_lead_hours"),
    )


def approx_response_lead_time_quantiles(
    stg_rsvps: DataFrame, stg_events: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per (event, start): answers and approximate median and 90th percentile lead time.

    A lead time falls as the answer time grows, so quantiles of the negated
    answer times give those of the lead times.  They are taken per event before
    the starts are joined, from fixed-size sketches merged across partial
    aggregates, so no task reads all answers of a hot event.
    """
    q = F.percentile_approx(-F.col("responded_at"), [0.5, 0.9], accuracy)
    per_event = (
        stg_rsvps.where(F.col("responded_at").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("responses"), q.alias("q"))
    )
    return per_event.join(_starts(stg_events), "event_id").select(
        "event_id",
        "event_start",
        "responses",
        ((F.col("event_start") + F.col("q")[0]) / F.lit(3600.0)).alias("p50_lead_hours"),
        ((F.col("event_start") + F.col("q")[1]) / F.lit(3600.0)).alias("p90_lead_hours"),
    )
