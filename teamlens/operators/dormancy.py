"""Chance that an active team stops hosting events, learned from earlier dates."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.functions.time import day_start_seconds

PERIOD = 90 * 86400
# Earlier cut-off dates to learn from, a period apart, and the periods before each that count.
PAST_CUTOFFS = 8
HISTORY = 4
FEATURES = ["recent", "last_month", "before", "earlier", "planned", "planned_soon", "quiet_days"]


def hosting_at_cutoffs(stg_events: DataFrame, end: int) -> DataFrame:
    """Per team and cut-off (``end`` and earlier ones): what was known of its events then, and whether it went quiet.

    An event is known before it starts only if it was created before the cut-off.
    Every event counts towards the few cut-offs near it, so one grouping with
    partial aggregation serves all of them.  Only teams with an event in the
    period before a cut-off have a row.
    """
    events = stg_events.where(F.col("event_start").isNotNull()).select("team_id", "event_id", "event_start", "created_at").distinct()
    cutoffs = F.array(*[F.lit(end - k * PERIOD).cast("long") for k in range(PAST_CUTOFFS + 1)])
    start = F.col("event_start")
    near = F.filter(cutoffs, lambda c: (start >= c - HISTORY * PERIOD) & (start < c + PERIOD))
    seen = events.select("*", F.explode(near).alias("cutoff")).withColumn("days", (F.col("cutoff") - start) / 86400)
    known_ahead = F.coalesce(F.col("created_at") < F.col("cutoff"), F.lit(False))

    def number(condition: Column) -> Column:
        return F.log1p(F.count_if(condition).cast("double"))

    ago, ahead = F.col("days") > 0, F.col("days") <= 0
    recent = ago & (F.col("days") <= 90)
    return seen.groupBy("team_id", "cutoff").agg(
        F.count_distinct(F.when(recent, F.col("event_id"))).alias("recent_events"),
        number(recent).alias("recent"),
        number(ago & (F.col("days") <= 30)).alias("last_month"),
        number((F.col("days") > 90) & (F.col("days") <= 180)).alias("before"),
        number(F.col("days") > 180).alias("earlier"),
        number(ahead & known_ahead).alias("planned"),
        number(ahead & known_ahead & (F.col("days") > -30)).alias("planned_soon"),
        F.coalesce(F.min(F.when(ago, F.col("days"))), F.lit(0.0)).alias("quiet_days"),
        (F.count_if(ahead) == 0).cast("double").alias("went_quiet"),
    ).where(F.col("recent_events") > 0)


def team_dormancy_risk(stg_teams: DataFrame, stg_events: DataFrame, as_of: dt.date) -> DataFrame:
    """Teams that hosted in the 90 days up to ``as_of``, with the chance that they host nothing in the next 90.

    Logistic regression on the same figures at earlier dates, whose next 90 days
    are over; its chances are calibrated.  Without any earlier date to learn
    from, every chance is one half.
    """
    end = day_start_seconds(as_of, 1)
    known = stg_events.where((F.col("event_start") < F.lit(end)) | (F.col("created_at") < F.lit(end)))
    teams = hosting_at_cutoffs(known, end).join(stg_teams.select("team_id").distinct(), "team_id", "left_semi").persist()
    past = teams.where(F.col("cutoff") < F.lit(end))
    current = teams.where(F.col("cutoff") == F.lit(end))
    if past.isEmpty():
        return current.select("team_id", "recent_events", F.lit(0.5).alias("dormancy_risk"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="went_quiet", regParam=0.001),
    ]).fit(past)
    return model.transform(current).select("team_id", "recent_events", vector_to_array("probability")[1].alias("dormancy_risk"))
