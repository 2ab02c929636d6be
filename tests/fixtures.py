"""A small hand-checked data set: teams, memberships, events and RSVPs (all made up for the tests).

Reporting date 2024-03-13, a Wednesday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from teamlens.schemas import RAW_SCHEMAS

AS_OF = dt.date(2024, 3, 13)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)


def country_codes_rows():
    return [
        ("Norway", "NO", "NOR", 578, "ISO 3166-2:NO", "Europe", "Northern Europe", None, 150, 154, None),
        ("United Kingdom", "GB", "GBR", 826, "ISO 3166-2:GB", "Europe", "Northern Europe", None, 150, 154, None),
        ("Namibia", "NA", "NAM", 516, "ISO 3166-2:NA", "Africa", "Sub-Saharan Africa", "Southern Africa", 2, 202, 18),
    ]


def teams_rows():
    return [
        ("t1", "football", "NOR", ts("2023-01-01 00:00:00")),
        ("t2", "cricket", "GBR", None),
        ("t3", "rugby", "NAM", ts("2023-01-03 00:00:00")),
        ("t4", "chess", "XXX", ts("2023-01-04 00:00:00")),
        ("t5", "tennis", "nor", ts("2023-01-05 00:00:00")),
        (None, "golf", "NOR", ts("2023-01-06 00:00:00")),
    ]


def memberships_rows(m4_role: str = "coach"):
    return [
        ("m1", "t1", "admin", ts("2023-02-01 00:00:00")),
        ("m2", "t1", "member", ts("2023-02-02 00:00:00")),
        ("m3", "t2", "member", None),
        ("m4", "t2", m4_role, ts("2023-02-04 00:00:00")),
        ("m5", "t1", None, ts("2023-02-05 00:00:00")),
        ("m6", None, "member", ts("2023-02-06 00:00:00")),
        ("m7", "t1", "admin, member", ts("2023-02-07 00:00:00")),
    ]


def events_rows():
    return [
        ("e1", "t1", ts("2024-02-15 18:00:00"), ts("2024-02-15 19:00:00"), 59.91, 10.75, ts("2024-02-01 09:00:00")),
        ("e2", "t1", ts("2024-02-15 20:00:00"), None, None, None, ts("2024-02-15 08:00:00")),
        ("e3", "t2", ts("2024-03-20 10:00:00"), ts("2024-03-20 12:00:00"), 51.51, -0.13, ts("2024-02-14 23:59:59.5")),
        ("e4", "t4", ts("2024-03-20 12:00:00"), ts("2024-03-20 11:00:00"), None, None, None),
        ("e5", None, ts("2024-02-16 10:00:00"), None, None, None, ts("2024-02-02 00:00:00")),
        (None, "t1", ts("2024-02-17 10:00:00"), None, None, None, ts("2024-02-03 00:00:00")),
    ]


def rsvps_rows():
    return [
        ("r01", "e1", "m1", 1, ts("2024-02-11 23:59:59.4")),
        ("r02", "e1", "m2", 1, ts("2024-02-11 23:59:59.5")),
        ("r03", "e1", "m1", 2, ts("2024-02-12 10:00:00")),
        ("r04", "e2", "m1", 0, ts("2024-02-15 09:00:00")),
        ("r05", "e2", "m2", 0, None),
        ("r06", "e3", "m3", 1, ts("2024-03-04 12:00:00")),
        ("r07", "e3", "m4", 2, ts("2024-03-13 23:59:59")),
        ("r08", "e4", "m2", 1, ts("2024-03-14 00:00:00")),
        ("r09", "e3", "m1", 1, ts("2024-03-18 08:00:00")),
        ("r10", "e3", "m3", 2, ts("2024-03-04 13:00:00")),
        ("r11", "e1", "m1", 3, ts("2024-02-13 00:00:00")),
        ("r12", "e5", "m1", 1, ts("2024-02-13 00:00:00")),
        ("r13", "e1", "m5", 1, ts("2024-02-13 00:00:00")),
        (None, "e1", "m1", 1, ts("2024-02-13 00:00:00")),
    ]


def frames(spark: SparkSession, **overrides) -> dict[str, DataFrame]:
    rows = {
        "country_codes": country_codes_rows(),
        "teams": teams_rows(),
        "memberships": memberships_rows(),
        "team_events": events_rows(),
        "event_rsvps": rsvps_rows(),
    }
    rows.update(overrides)
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}


def write_folder(spark: SparkSession, folder: str, **overrides) -> str:
    for name, df in frames(spark, **overrides).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
