"""Requests of people about their own data: erasing it and handing it over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teamlens.operators.people import memberships_of, person_rows
from teamlens.sources.store import TableStore

ERASED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_removed", T.LongType()),
    T.StructField("rows_left", T.LongType()),
])


def erase_people(store: TableStore, people: DataFrame) -> DataFrame:
    """Remove ``people`` (``person_id``) from the stored raw and staged tables; rows removed and left per table.

    Removed are their links to memberships, the memberships themselves with all
    answers, and the messages that asked for those answers.  A membership goes
    even if someone else holds it too.  Rows with missing ids stay.

    Each table is replaced, then its earlier versions are emptied, since they
    hold the same people.  A table is only replaced after those whose rows are
    found through it, so a run after a stop still finds what is left to remove.
    Tables that other jobs derived from these must be built again.
    """
    asking = people.select("person_id").distinct().persist()
    members = memberships_of(store.read("person_memberships"), asking).select("membership_id").distinct().persist()
    answers = store.read("event_rsvps").join(members, "membership_id", "left_semi").select("event_rsvp_id").distinct().persist()
    steps = [
        ("invitation_sends", "event_rsvp_id", answers),
        ("event_rsvps", "membership_id", members),
        ("stg_event_rsvps", "membership_id", members),
        ("memberships", "membership_id", members),
        ("stg_memberships", "membership_id", members),
        ("person_memberships", "person_id", asking),
    ]
    report = []
    try:
        # Once counted, their sizes are known, so few ids are sent to the tables instead of shuffling these.
        for ids in (asking, members, answers):
            ids.count()
        for table, key, gone in steps:
            rows = store.read(table)
            total = rows.count()
            left = store.write_and_read(table, rows.join(gone, key, "left_anti").select(*rows.columns)).count()
            store.empty_superseded(table)
            report.append((table, total - left, left))
    finally:
        for ids in (asking, members, answers):
            ids.unpersist()
    return store.spark.createDataFrame(report, ERASED_SCHEMA)


def export_person_data(store: TableStore, people: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Store and return all rows of ``tables`` about ``people`` (``person_id``), leaving out what others share.

    ``person_data`` holds each person's rows in a folder of its own, to be handed
    over singly.  ``shared_memberships`` lists the memberships left out because
    someone else holds them too.
    """
    held = memberships_of(tables["person_memberships"], people)
    store.write("shared_memberships", held.where("shared").select("person_id", "membership_id"))
    own = held.where("NOT shared").select("person_id", "membership_id")
    rows = person_rows(own, tables["memberships"], tables["event_rsvps"], tables["invitation_sends"])
    store.write("person_data", rows.repartition("person_id"), partition_by=["person_id"])
    return store.read("person_data").select(*[F.col(field).cast(kind).alias(field) for field, kind in rows.dtypes])
