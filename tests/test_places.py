"""Places in outlines of odd shapes, against a plain ray count."""

import random

from teamlens.operators.places import events_per_subdivision, locate
from teamlens.operators.staging import stage_events, stage_teams
from tests import fixtures

# A star with dents, a narrow strip over many degrees, and a square that overlaps the star.
OUTLINES = {
    "b-star": [(0, 0), (4, 1), (8, 0), (6, 4), (8, 8), (4, 6), (0, 8), (2, 4)],
    "c-strip": [(-170, -80), (170, -79), (170, -78.5)],
    "a-square": [(3, 3), (5, 3), (5, 5), (3, 5)],
}
SCHEMA = "subdivision_id string, outline array<struct<longitude:double,latitude:double>>"


def outlines(spark):
    return spark.createDataFrame([(name, [(float(x), float(y)) for x, y in points]) for name, points in OUTLINES.items()], SCHEMA)


def holder(x, y):
    for name, points in sorted(OUTLINES.items()):
        edges = zip(points, points[1:] + points[:1])
        if sum((y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for (x1, y1), (x2, y2) in edges) % 2:
            return name


def test_places_are_found_in_any_shape(spark):
    picked = random.Random(2)
    places = [(picked.uniform(-1, 9), picked.uniform(-1, 9)) for _ in range(500)] + [(picked.uniform(-180, 180), picked.uniform(-81, -78)) for _ in range(300)]
    found = {(r.longitude, r.latitude): r.subdivision_id for r in locate(spark.createDataFrame(places, "longitude double, latitude double"), outlines(spark)).collect()}
    want = {place: holder(*place) for place in places if holder(*place)}
    assert found == want and set(want.values()) == set(OUTLINES)


def test_events_without_a_place_are_unknown(spark):
    tables = fixtures.frames(spark)
    events, teams = stage_events(tables["team_events"]), stage_teams(tables["teams"], tables["country_codes"])
    assert {tuple(r) for r in events_per_subdivision(events, teams, outlines(spark)).collect()} == {("NOR", "unknown", 2), ("GBR", "unknown", 1)}
