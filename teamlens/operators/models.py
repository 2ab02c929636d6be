"""Learned scores: invitation acceptance, weekly answer forecasts and withdrawal risk."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamlens.functions.time import day_start_seconds, monday_of, utc_date, week_start
from teamlens.operators.answers import latest_rsvp_answers


def team_profile(stg_teams: DataFrame) -> DataFrame:
    """One activity and country per team id (the greatest, when staged rows disagree)."""
    return stg_teams.groupBy("team_id").agg(
        F.max("team_activity").alias("team_activity"), F.max("country_code").alias("country_code")
    )


def event_hosts(stg_events: DataFrame) -> DataFrame:
    return stg_events.where(F.col("event_start").isNotNull()).select(
        "event_id", "team_id", "event_start"
    ).distinct()


def invitation_features(answers: DataFrame, stg_events: DataFrame, stg_teams: DataFrame) -> DataFrame:
    """Answers with the host team's activity and country, the event's weekday and ``lead_hours``.

    ``answers`` needs ``event_id``, ``membership_id`` and ``reference_time``
    (epoch seconds the lead is measured from).  Events meet their teams first, so
    the answers are shuffled for one join only.
    """
    hosts = event_hosts(stg_events).join(team_profile(stg_teams), "team_id", "left")
    return (
        answers.join(hosts, "event_id")
        .withColumn("lead_hours", (F.col("event_start") - F.col("reference_time")) / F.lit(3600.0))
        .withColumn("weekday", F.dayofweek(utc_date(F.col("event_start"))).cast("string"))
        .fillna({"team_activity": "(none)", "country_code": "(none)"})
    )


CATEGORICAL = ["team_activity", "country_code", "weekday"]


def acceptance_pipeline() -> Pipeline:
    indexes = [f"{c}_index" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=indexes, handleInvalid="keep")
    encoder = OneHotEncoder(
        inputCols=indexes,
        outputCols=[f"{c}_vector" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vector" for c in CATEGORICAL] + ["lead_hours"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def answered_examples(
    stg_rsvps: DataFrame, stg_events: DataFrame, stg_teams: DataFrame, as_of: dt.date
) -> DataFrame:
    """Current answers given by ``as_of``: accepted (label 1) or declined (label 0)."""
    end = day_start_seconds(as_of, 1)
    latest = latest_rsvp_answers(
        stg_rsvps.where(F.col("responded_at").isNotNull() & (F.col("responded_at") < F.lit(end)))
    )
    decided = latest.where(F.col("rsvp_status").isin(1, 2)).select(
        "event_id",
        "membership_id",
        F.col("responded_at").alias("reference_time"),
        (F.col("rsvp_status") == 1).cast("double").alias("label"),
    )
    return invitation_features(decided, stg_events, stg_teams)


def fit_acceptance_model(examples: DataFrame) -> PipelineModel:
    """The model fitted to ``examples``, which are worked out once and kept while its stages go through them."""
    kept = examples.select(*CATEGORICAL, "lead_hours", "label").persist()
    try:
        return acceptance_pipeline().fit(kept)
    finally:
        kept.unpersist()


def known_answers(stg_rsvps: DataFrame, end: int) -> DataFrame:
    """RSVPs as they stood before ``end``: an answer given later counts as none yet."""
    later = F.coalesce(F.col("responded_at") >= F.lit(end), F.lit(False))
    return stg_rsvps.withColumns({
        "rsvp_status": F.when(later, F.lit(0)).otherwise(F.col("rsvp_status")),
        "responded_at": F.when(~later, F.col("responded_at")),
    })


def open_invitations(
    stg_rsvps: DataFrame, stg_events: DataFrame, stg_teams: DataFrame, as_of: dt.date
) -> DataFrame:
    """Invitations unanswered at the end of ``as_of`` for later events, with lead from then."""
    end = day_start_seconds(as_of, 1)
    latest = latest_rsvp_answers(known_answers(stg_rsvps, end))
    pending = latest.where(F.col("rsvp_status") == 0).select(
        "event_id", "membership_id", F.lit(end).cast("long").alias("reference_time")
    )
    return invitation_features(pending, stg_events, stg_teams).where(F.col("event_start") >= F.lit(end))


def rsvp_acceptance_scores(
    stg_rsvps: DataFrame, stg_events: DataFrame, stg_teams: DataFrame, as_of: dt.date
) -> DataFrame:
    """Probability that each open invitation will be accepted, from a model fit on past answers."""
    model = fit_acceptance_model(answered_examples(stg_rsvps, stg_events, stg_teams, as_of))
    scored = model.transform(open_invitations(stg_rsvps, stg_events, stg_teams, as_of))
    return scored.select(
        "event_id",
        "membership_id",
        "team_id",
        "event_start",
        "lead_hours",
        vector_to_array("probability")[1].alias("acceptance_probability"),
    )


# Smoothing weights of the level and the trend of the weekly forecast.
LEVEL_SMOOTHING = 0.5
TREND_SMOOTHING = 0.2


def holt_forecaster(horizon: int, alpha: float = LEVEL_SMOOTHING, beta: float = TREND_SMOOTHING):
    """Holt's linear exponential smoothing of a weekly series, ``horizon`` weeks ahead, never negative.

    Returned as a closure over plain values so that it ships to Python
    workers without this package installed there.
    """

    def forecast(counts: np.ndarray) -> np.ndarray:
        level, trend = float(counts[0]), 0.0
        for value in counts[1:]:
            previous = level
            level = alpha * float(value) + (1 - alpha) * (level + trend)
            trend = beta * (level - previous) + (1 - beta) * trend
        return np.maximum(level + np.arange(1, horizon + 1) * trend, 0.0)

    return forecast


def weekly_answers_per_country(
    stg_rsvps: DataFrame, stg_events: DataFrame, stg_teams: DataFrame, last_week: dt.date
) -> DataFrame:
    """Answered RSVP rows per host team country and Monday week, through ``last_week``.

    Rows are counted per (event, week) before meeting the hosts and their
    countries, so the joins carry aggregates.
    """
    per_event_week = (
        stg_rsvps.where(F.col("responded_at").isNotNull())
        .select("event_id", week_start(utc_date(F.col("responded_at"))).alias("week_start_date"))
        .where(F.col("week_start_date") <= F.lit(last_week))
        .groupBy("event_id", "week_start_date")
        .agg(F.count(F.lit(1)).alias("answers"))
    )
    hosts = stg_events.select("event_id", "team_id").distinct()
    countries = stg_teams.select("team_id", "country_code").distinct()
    return (
        per_event_week.join(hosts, "event_id")
        .join(countries, "team_id")
        .groupBy("country_code", "week_start_date")
        .agg(F.sum("answers").cast("long").alias("answers"))
    )


def weekly_rsvp_forecast(
    stg_rsvps: DataFrame,
    stg_events: DataFrame,
    stg_teams: DataFrame,
    as_of: dt.date,
    horizon: int = 4,
) -> DataFrame:
    """Forecast answers per country for the ``horizon`` weeks after the last one complete by ``as_of``.

    Each country's history is one row per week (bounded by the time span), so
    the per-country smoothing runs as a grouped pandas function.
    """
    last_week = monday_of(as_of + dt.timedelta(days=1)) - dt.timedelta(days=7)
    weekly = weekly_answers_per_country(stg_rsvps, stg_events, stg_teams, last_week)
    smooth = holt_forecaster(horizon)

    def forecast(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start_date")
        weeks = pd.date_range(pdf["week_start_date"].min(), last_week, freq="7D")
        series = (
            pdf.set_index(pd.to_datetime(pdf["week_start_date"]))["answers"]
            .reindex(weeks, fill_value=0)
            .to_numpy()
        )
        values = smooth(series)
        return pd.DataFrame({
            "country_code": pdf["country_code"].iloc[0],
            "week_start_date": [last_week + dt.timedelta(days=7 * (i + 1)) for i in range(horizon)],
            "weeks_ahead": np.arange(1, horizon + 1, dtype="int32"),
            "forecast_answers": values,
            "history_weeks": np.int32(len(series)),
        })

    return weekly.groupBy("country_code").applyInPandas(
        forecast,
        "country_code string, week_start_date date, weeks_ahead int, forecast_answers double, "
        "history_weeks int",
    )


# Weight, in accepted answers, of the overall withdrawal rate in each team's rate.
PRIOR_WEIGHT = 20.0


def answer_changes(stg_rsvps: DataFrame, before: int) -> DataFrame:
    """Accepting answers given before ``before``, flagged when a later answer replaced them.

    Versions are distinct ``(responded_at, rsvp_status)`` per event and
    membership; a window per pair holds only that pair's few answers.
    """
    versions = (
        stg_rsvps.where(F.col("responded_at").isNotNull() & (F.col("responded_at") < F.lit(before)))
        .select("event_id", "membership_id", "responded_at", "rsvp_status")
        .distinct()
    )
    w = Window.partitionBy("event_id", "membership_id").orderBy("responded_at", "rsvp_status")
    return (
        versions.withColumn("next_status", F.lead("rsvp_status").over(w))
        .where(F.col("rsvp_status") == 1)
        .select(
            "event_id",
            (F.col("next_status").isNotNull() & (F.col("next_status") != 1)).alias("withdrawn"),
        )
    )


def event_no_show_risk(
    stg_rsvps: DataFrame, stg_events: DataFrame, as_of: dt.date, days_ahead: int = 28
) -> DataFrame:
    """Expected withdrawals of accepted invitees for events starting in the ``days_ahead`` after ``as_of``.

    A team's withdrawal rate is the share of accepting answers later replaced
    by another answer, in past events, shrunk toward the overall rate, which
    enters the plan as a scalar subquery.
    """
    end = day_start_seconds(as_of, 1)
    past = stg_events.where(F.col("event_start") < F.lit(end))
    hosts = past.select("event_id", "team_id").distinct()
    past_answers = stg_rsvps.join(hosts.select("event_id").distinct(), "event_id", "left_semi")
    per_event = answer_changes(past_answers, end).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("accepts"), F.count_if("withdrawn").alias("withdrawals")
    )
    per_team = per_event.join(hosts, "event_id").groupBy("team_id").agg(
        F.sum("accepts").alias("accepts"), F.sum("withdrawals").alias("withdrawals")
    )
    overall_rate = per_event.agg(
        F.coalesce(F.sum("withdrawals") / F.greatest(F.sum("accepts"), F.lit(1)), F.lit(0.0))
    ).scalar()
    rates = per_team.select(
        "team_id",
        (
            (F.col("withdrawals") + F.lit(PRIOR_WEIGHT) * overall_rate)
            / (F.col("accepts") + F.lit(PRIOR_WEIGHT))
        ).alias("withdrawal_rate"),
    )
    start = F.col("event_start")
    upcoming = stg_events.where(
        (start >= F.lit(end)) & (start < F.lit(day_start_seconds(as_of, 1 + days_ahead)))
    ).select("event_id", "team_id", "event_start").distinct()
    attending = (
        latest_rsvp_answers(known_answers(stg_rsvps, end).join(upcoming.select("event_id").distinct(), "event_id", "left_semi"))
        .groupBy("event_id")
        .agg(F.count_if(F.col("rsvp_status") == 1).alias("attending"))
    )
    return (
        upcoming.join(attending, "event_id")
        .where(F.col("attending") > 0)
        .join(rates, "team_id", "left")
        .select(
            "event_id",
            "event_start",
            "team_id",
            "attending",
            F.coalesce(F.col("withdrawal_rate"), overall_rate).alias("withdrawal_rate"),
        )
        .withColumn("expected_withdrawals", F.col("attending") * F.col("withdrawal_rate"))
    )
