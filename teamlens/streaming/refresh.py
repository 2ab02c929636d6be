"""All staged tables and metrics kept current while the four entity tables stream in.

Parents and children may arrive in any order, and take effect when the last of
them has arrived.  Each combination of rows does so once, so repeated rows have the
effect that they have in a full refresh.  RSVPs, by far the most rows, wait in a
stored table; events wait for their teams in the state of a stream-to-stream join.
Metrics are stored as counts to which every batch adds its own.

Every table update carries the number of its batch and is made once, so a restart
from the checkpoints neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from teamlens.functions.numeric import exact_percentage
from teamlens.functions.time import monday_of
from teamlens.operators import metrics, staging
from teamlens.operators.tables import union_all
from teamlens.plans.checks import metric_tables
from teamlens.schemas import METRICS, STAGED_SCHEMAS, STAGED_TABLES
from teamlens.sources.keyed import KeyedTable
from teamlens.sources.store import TableStore
from teamlens.streaming.rsvps import start_daily_active_teams

# Parts over which the children of one parent are spread in a join's state, so
# that a large event or a busy team does not fill a single task.
SPREAD = 8


def join_arriving(children: DataFrame, parents: DataFrame, key: str, child_id: str) -> DataFrame:
    """Inner join of two streams on ``key``, each parent's children spread by ``child_id``."""
    spread = children.withColumn("_part", F.pmod(F.xxhash64(child_id), F.lit(SPREAD)).cast("int"))
    copies = parents.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return spread.join(copies, [key, "_part"]).drop("_part")


def arrivals(rsvps: DataFrame, stg_events: DataFrame, stg_memberships: DataFrame) -> DataFrame:
    """Valid RSVPs and the ids of staged events and memberships as one stream, told apart by ``kind``."""
    valid = rsvps.where(staging.rsvp_row_valid()).select(*staging.staged_rsvp_columns(), F.lit("rsvp").alias("kind"))
    events = stg_events.select("event_id", F.lit("event").alias("kind"))
    members = stg_memberships.select("membership_id", F.lit("membership").alias("kind"))
    return valid.unionByName(events, allowMissingColumns=True).unionByName(members, allowMissingColumns=True)


def newly_complete(arrived: DataFrame, batch_id: int) -> DataFrame | None:
    """RSVPs whose event and membership are both known since this batch, if there are any such candidates.

    ``arrived`` holds :func:`arrivals` by ``batch``.  Later batches are left out, so
    a repeated batch gives the same rows.
    """
    new, old = F.col("batch") == batch_id, F.col("batch") < batch_id

    def of(kind: str, when: Column, *columns: str) -> DataFrame:
        return arrived.where((F.col("kind") == kind) & when).select(*columns)

    columns = STAGED_SCHEMAS["stg_event_rsvps"].names
    parts = [
        [of("rsvp", rsvp, *columns), of("event", event, "event_id"), of("membership", member, "membership_id")]
        for rsvp, event, member in ((new, new | old, new | old), (old, new, new | old), (old, old, new))
    ]
    complete = [
        rsvps.join(events, "event_id").join(members, "membership_id").select(*columns)
        for rsvps, events, members in parts
        if not (rsvps.isEmpty() or events.isEmpty() or members.isEmpty())
    ]
    return union_all(complete) if complete else None


def week_counts(member_weeks: DataFrame, sign: int) -> DataFrame:
    """What memberships with these sets of answering weeks add to each week, or take from it."""
    weeks = member_weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week_start_date"))
    new = F.when(F.col("week_start_date") == F.col("first_week"), sign).otherwise(0)
    return weeks.select("week_start_date", new.cast("long").alias("new_members"), F.lit(sign).cast("long").alias("active_members"))


class StreamedTables:
    """The nine tables that :func:`start_refresh` maintains in ``store``, and the counts behind them."""

    def __init__(self, store: TableStore, as_of: dt.date):
        self.store, self.spark, self.as_of = store, store.spark, as_of
        self.summary = KeyedTable(store, "rsvp_summary", ["event_id", "rsvp_date"])
        self.members = KeyedTable(store, "member_weeks", ["membership_id"])
        # One row for each day, week or country.
        self.days = KeyedTable(store, "answers_per_day", ["rsvp_date"], buckets=1)
        self.weeks = KeyedTable(store, "answering_members_per_week", ["week_start_date"], buckets=1)
        self.active = KeyedTable(store, "daily_active_teams", ["event_date"], buckets=1)
        self.regions = KeyedTable(store, "events_per_region", ["country_code"], buckets=1)

    def append(self, name: str, rows: DataFrame, batch_id: int, *parts: str) -> DataFrame:
        """Add a batch's rows to a table and return the table; a repeated batch replaces its own rows."""
        numbered, path = rows.withColumn("batch", F.lit(batch_id)), self.store.table_dir(name)
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", *parts).parquet(path)
        return self.spark.read.schema(numbered.schema).parquet(path)

    def add_arrived(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch of :func:`arrivals`, and stage the RSVPs that it completes."""
        staged = newly_complete(self.append("arrived", rows, batch_id, "kind"), batch_id)
        if staged is not None:
            self.add_rsvps(staged, batch_id)

    def add_rsvps(self, staged: DataFrame, batch_id: int) -> None:
        """Store newly staged RSVPs and add them to the three metrics they change."""
        name = f"{batch_id:012d}"
        staged = self.append("stg_event_rsvps", staged, batch_id).where(F.col("batch") == batch_id).drop("batch")
        counts = metrics.rsvp_summary(staged).persist()
        self.summary.add(counts, name)
        self.days.add(counts.drop("event_id"), name)
        counts.unpersist()
        self._add_weeks(staged, name)

    def _add_weeks(self, staged: DataFrame, name: str) -> None:
        """Add a batch to the members' weeks, and to the weekly counts what that changes.

        The counts come first: they need the weeks as they were before the batch,
        while adding weeks a second time changes nothing.
        """
        weeks = metrics.member_weeks(staged).where(F.col("week_start_date") <= F.lit(monday_of(self.as_of)))
        added = weeks.groupBy("membership_id").agg(F.collect_set("week_start_date").alias("weeks"))
        self.members.finish()
        if self.members.exists():
            old = self.members.matching(added)
            both = old.unionByName(added).select("membership_id", F.explode("weeks").alias("week"))
            grown = both.groupBy("membership_id").agg(F.collect_set("week").alias("weeks")).persist()
            change = week_counts(grown, 1).unionByName(week_counts(old, -1))
        else:
            grown = added.persist()
            change = week_counts(grown, 1)
        self.weeks.add(change, name)
        self.members.upsert(grown, name)
        grown.unpersist()

    def add_hosted(self, hosted: DataFrame, batch_id: int) -> None:
        """Add events whose team has become known to the events of their countries."""
        self.regions.add(hosted.select("country_code", F.lit(1).cast("long").alias("events_hosted")), f"{batch_id:012d}")

    def read(self, name: str) -> DataFrame:
        """A table as it is now; a metric without counts so far comes from the staged tables."""
        if name in STAGED_TABLES:
            schema = STAGED_SCHEMAS[name]
            if not self.store.folders(name):
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(self.store.table_dir(name)).drop("batch")
        source = {
            "rsvp_summary": self.summary, "daily_active_teams": self.active, "events_per_region": self.regions,
            "attendance_rate_30_days": self.days, "new_vs_returning_members": self.weeks,
        }[name]
        if not source.exists():
            return metric_tables({staged: self.read(staged) for staged in STAGED_TABLES}, self.as_of)[name]
        if name == "attendance_rate_30_days":
            return rate_of_days(source.read(), self.as_of)
        if name == "new_vs_returning_members":
            return metrics.fill_weeks(source.read(), monday_of(self.as_of))
        return source.read()


def rate_of_days(days: DataFrame, as_of: dt.date) -> DataFrame:
    """The 31-day attendance rate from the status counts of each day."""
    first = as_of - dt.timedelta(days=metrics.TRAILING_DAYS - 1)
    answered = F.col("accepted_rsvps") + F.col("declined_rsvps") + F.col("no_response_rsvps")
    totals = days.where(F.col("rsvp_date").between(F.lit(first), F.lit(as_of))).agg(F.sum("accepted_rsvps").alias("accepted"), F.sum(answered).alias("answered"))
    return totals.where("answered > 0").select(exact_percentage(F.col("accepted"), F.col("answered")).alias("overall_attendance_rate_percentage_last_30_days"))


def start_refresh(streams: dict[str, DataFrame], country_codes: DataFrame, tables: StreamedTables, checkpoints: str, **trigger) -> list[StreamingQuery]:
    """Start the queries that maintain ``tables`` from a stream of each raw entity table.

    ``trigger`` is that of Spark's stream writer, by default ``availableNow=True``:
    take in what has arrived and stop.
    """
    teams = staging.stage_teams(streams["teams"], country_codes)
    members, events = staging.stage_memberships(streams["memberships"]), staging.stage_events(streams["team_events"])
    hosts = teams.select("team_id", "country_code")

    def start(name: str, rows: DataFrame, write) -> StreamingQuery:
        writer = rows.writeStream.queryName(name).foreachBatch(write).option("checkpointLocation", f"{checkpoints}/{name}")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def append(name: str):
        return lambda rows, batch_id: tables.append(name, rows, batch_id)

    return [
        start("stg_teams", teams, append("stg_teams")),
        start("stg_memberships", members, append("stg_memberships")),
        start("stg_events", events, append("stg_events")),
        start("stg_event_rsvps", arrivals(streams["event_rsvps"], events, members), tables.add_arrived),
        start("events_per_region", join_arriving(events.select("team_id", "event_id"), hosts, "team_id", "event_id"), tables.add_hosted),
        start_daily_active_teams(streams["team_events"], tables.active, f"{checkpoints}/daily_active_teams", **trigger),
    ]


def table_totals(tables: StreamedTables) -> DataFrame:
    """For each maintained table its rows, and for metrics that count something the sum of all counts."""
    report = []
    for name in (*STAGED_TABLES, *METRICS):
        table = tables.read(name)
        total = F.lit(None)
        if name in METRICS and name != "attendance_rate_30_days":
            counts = [F.coalesce(F.sum(column), F.lit(0)) for column, kind in table.dtypes if kind == "bigint"]
            total = sum(counts[1:], counts[0])
        report.append(table.agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("total")).select(F.lit(name).alias("table_name"), "*"))
    return union_all(report)
