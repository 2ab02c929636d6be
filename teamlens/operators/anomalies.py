"""Rows that are suspicious rather than invalid: inconsistent times, impossible places, copies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamlens.operators.tables import union_all


def event_time_anomalies(stg_events: DataFrame) -> DataFrame:
    """Staged events with no start, an end before the start, or a creation after the start."""
    start, end, created = F.col("event_start"), F.col("event_end"), F.col("created_at")
    anomaly = (
        F.when(start.isNull(), "missing_start")
        .when(end.isNotNull() & (end < start), "end_before_start")
        .when(created.isNotNull() & (created > start), "created_after_start")
    )
    return (
        stg_events.select("event_id", "team_id", "event_start", "event_end", "created_at",
                          anomaly.alias("anomaly"))
        .where(F.col("anomaly").isNotNull())
    )


def _off_range(c: F.Column, bound: float) -> F.Column:
    return c.isNotNull() & (F.isnan(c) | (c < -bound) | (c > bound))


def coordinate_anomalies(stg_events: DataFrame) -> DataFrame:
    """Staged events with half a location, or a latitude or longitude out of range or NaN."""
    lat, lon = F.col("latitude"), F.col("longitude")
    half_missing = lat.isNull() != lon.isNull()
    return stg_events.where(half_missing | _off_range(lat, 90.0) | _off_range(lon, 180.0)).select(
        "event_id", "team_id", "latitude", "longitude"
    )


def duplicate_rows(df: DataFrame, relation: str) -> DataFrame:
    """Rows repeated identically (NULL equal to NULL), with their number of copies."""
    first = df.columns[0]
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(relation).alias("relation"), F.col(first).cast("string").alias("record_id"), "copies")
    )


def duplicate_raw_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_rows(df, name) for name, df in tables.items()])


def conflicting_rsvp_answers(rsvps: DataFrame) -> DataFrame:
    """Raw RSVP ids occurring with more than one distinct content; exact repeats alone do not count."""
    contents = ["event_id", "membership_id", "rsvp_status", "responded_at"]
    return (
        rsvps.where(F.col("event_rsvp_id").isNotNull())
        .groupBy("event_rsvp_id", *contents)
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("event_rsvp_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").cast("long").alias("rows"))
        .where(F.col("versions") > 1)
    )
