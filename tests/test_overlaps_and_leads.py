"""Overlapping events and answer times, against plain Python on made-up rows."""

import random
from statistics import median

from teamlens.operators.invitations import double_booked_people
from teamlens.operators.leadtime import response_lead_time_stats

DAY = 86_400


def test_overlaps_of_short_and_endless_events(spark):
    rng = random.Random(5)
    lengths = [1, 3_600, DAY, 3 * DAY, 150 * DAY, 20_000 * DAY, 3_000_000 * DAY]
    events = [(f"e{i:02d}", start := rng.randrange(-5 * DAY, 400 * DAY), start + rng.choice(lengths)) for i in range(40)]
    events += [("e00", events[1][1], events[1][2]), ("same", 0, DAY), ("next", DAY, 2 * DAY), ("none", 5, 5), ("open", 5, None)]
    attends = {(i % 3, event) for i, (event, _, _) in enumerate(events)} | {(7, "same"), (7, "next")}
    latest = spark.createDataFrame([(event, f"m{person}", 1) for person, event in attends], "event_id string, membership_id string, rsvp_status int")
    people = spark.createDataFrame([(person, f"m{person}") for person in (0, 1, 2, 7, 7)], "person_id long, membership_id string")
    expected = {}
    for a, a_start, a_end in events:
        for b, b_start, b_end in events:
            shared = min(a_end or 0, b_end or 0) - max(a_start, b_start)
            if a < b and shared > 0:
                for person in {p for p, e in attends if e == a} & {p for p, e in attends if e == b}:
                    expected[person, a, b] = max(shared, expected.get((person, a, b), 0))
    times = spark.createDataFrame(events, "event_id string, event_start long, event_end long")
    got = double_booked_people(latest, times, people).collect()
    assert {tuple(row[:3]): row[3] for row in got} == expected and len(got) == len(expected) > 50


def test_median_of_odd_even_repeated_and_spread_answers(spark):
    rng = random.Random(6)
    answers = {f"e{n}": [rng.randrange(-9_000, rng.choice([9_000, 900_000])) for _ in range(n)] for n in range(1, 30)}
    answers["tied"] = [100] * 5 + [7_300] * 5
    rows = [("r", event, "m", 1, at) for event, times in answers.items() for at in times] + [("r", "e1", "m", 0, None)]
    rsvps = spark.createDataFrame(rows, "event_rsvp_id string, event_id string, membership_id string, rsvp_status int, responded_at long")
    starts = spark.createDataFrame([(event, start) for event in answers for start in (0, 7_200, 7_200)], "event_id string, event_start long")
    got = response_lead_time_stats(rsvps, starts).collect()
    assert len(got) == 2 * len(answers)
    for row in got:
        leads = [(row.event_start - at) / 3600 for at in answers[row.event_id]]
        want = (len(leads), min(leads), median(leads), max(leads))
        assert all(abs(a - b) < 1e-9 for a, b in zip(row[2:], want)), (row, want)
