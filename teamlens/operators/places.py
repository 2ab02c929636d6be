"""Events by the subdivision of a country that holds their location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def _cells(low: Column, high: Column) -> Column:
    """Whole degrees from ``low`` to ``high``."""
    return F.sequence(F.floor(low).cast("int"), F.floor(high).cast("int"))


def is_inside(longitude: Column, latitude: Column, outline: Column) -> Column:
    """Whether a ray eastwards from the point crosses the closed outline an odd number of times."""
    edges = F.zip_with(outline, F.concat(F.slice(outline, F.lit(2), F.size(outline)), F.slice(outline, 1, 1)), lambda start, end: F.struct(start.alias("start"), end.alias("end")))

    def crossed(edge: Column) -> Column:
        x1, y1, x2, y2 = edge["start"]["longitude"], edge["start"]["latitude"], edge["end"]["longitude"], edge["end"]["latitude"]
        # Only an edge from below the point's latitude to above it, or back, is divided by its height.
        return F.when((y1 > latitude) != (y2 > latitude), longitude < x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)).otherwise(False)

    return F.size(F.filter(edges, crossed)) % 2 == 1


def locate(places: DataFrame, outlines: DataFrame) -> DataFrame:
    """The ``subdivision_id`` of each of the distinct ``places`` (``longitude``, ``latitude``) that an outline holds.

    ``outlines`` has ``subdivision_id`` and ``outline``, an array of points with
    ``longitude`` and ``latitude``, of any number and shape.  Places meet only
    outlines that reach into their own degree of both.  Where outlines overlap,
    the first id counts.
    """
    east, north = F.col("outline.longitude"), F.col("outline.latitude")
    reached = outlines.select("subdivision_id", "outline", F.explode(_cells(F.array_min(east), F.array_max(east))).alias("x")).select(
        "*", F.explode(_cells(F.array_min(north), F.array_max(north))).alias("y")
    )
    near = places.withColumns({"x": F.floor("longitude").cast("int"), "y": F.floor("latitude").cast("int")}).join(reached, ["x", "y"])
    inside = near.where(is_inside(F.col("longitude"), F.col("latitude"), F.col("outline")))
    return inside.groupBy("longitude", "latitude").agg(F.min("subdivision_id").alias("subdivision_id"))


def events_per_subdivision(stg_events: DataFrame, stg_teams: DataFrame, outlines: DataFrame) -> DataFrame:
    """Events hosted per country of the hosting team and subdivision of the location.

    Events are counted per team and place before they meet teams or outlines.
    Every pair of staged event and team rows counts, so the figures of a country
    add up to its events.  An impossible or missing location, or one outside all
    outlines, is ``unknown``.
    """
    # The range also leaves out NaN, which Spark sorts above every number.
    valid = F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    counted = stg_events.select("team_id", *[F.when(valid, F.col(name)).alias(name) for name in ("longitude", "latitude")]).groupBy("team_id", "longitude", "latitude").agg(F.count(F.lit(1)).alias("events"))
    found = locate(counted.where("longitude IS NOT NULL").select("longitude", "latitude").distinct(), outlines)
    placed = counted.join(found, ["longitude", "latitude"], "left").withColumn("subdivision_id", F.coalesce("subdivision_id", F.lit(UNKNOWN)))
    hosted = placed.groupBy("team_id", "subdivision_id").agg(F.sum("events").alias("events"))
    return hosted.join(stg_teams.select("team_id", "country_code"), "team_id").groupBy("country_code", "subdivision_id").agg(F.sum("events").alias("events_hosted"))
