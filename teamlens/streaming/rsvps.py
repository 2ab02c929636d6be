"""Streaming staging, quarantine and maintained RSVP and activity tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from teamlens.functions.time import epoch_seconds, monday_of, utc_date, week_start
from teamlens.operators import metrics
from teamlens.operators.answers import latest_rsvp_answers
from teamlens.operators.staging import VALID_STATUSES, stage_events
from teamlens.schemas import RAW_SCHEMAS
from teamlens.sources.keyed import KeyedTable
from teamlens.sources.store import TableStore

STAGED_RSVP_COLUMNS = ["event_rsvp_id", "event_id", "membership_id", "rsvp_status", "responded_at"]

# Parts over which the RSVPs of one event or membership are spread while they are
# joined: streams don't split a busy key's rows by themselves.
SPREAD = 4

# Session setting with the number of files that a micro-batch takes in, by default one.
FILES_CONF = "spark.teamlens.files_per_batch"


def read_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw table arriving as Parquet files in ``source_dir``, oldest file first."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", spark.conf.get(FILES_CONF, "1"))
        .parquet(source_dir)
    )


def rows_per_key(parents: DataFrame, key: str, count: str) -> DataFrame:
    """Number of rows of each key, repeated for each part over which the key's RSVPs are spread.

    The rows lie as a stream's joins need them, so once persisted they are not shuffled for every batch.
    """
    copies = parents.select(key, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    placed = copies.repartition(parents.sparkSession.sparkContext.defaultParallelism, key, "_part")
    return placed.groupBy(key, "_part").agg(F.count(F.lit(1)).alias(count))


def route_rsvps(raw: DataFrame, events: DataFrame, members: DataFrame) -> DataFrame:
    """Each raw RSVP with its staging outcome, in one pass over the stream.

    Staged rows (``route = 'staged'``) appear once per pair of matching staged
    event and membership rows, as batch staging's inner joins give them;
    rejected rows (``route = 'quarantine'``) appear once with the first rule
    they break.  The static sides ``events`` and ``members`` hold ``_event_rows`` and
    ``_member_rows`` from :func:`rows_per_key`; the RSVPs of one event or membership
    are spread over several tasks.
    """
    part = F.pmod(F.xxhash64("event_rsvp_id", "event_id", "membership_id"), F.lit(SPREAD)).cast("int")
    joined = raw.withColumn("_part", part).join(events, ["event_id", "_part"], "left").join(members, ["membership_id", "_part"], "left")
    ids_missing = (
        F.col("event_rsvp_id").isNull() | F.col("event_id").isNull() | F.col("membership_id").isNull()
    )
    reason = (
        F.when(ids_missing, F.lit("null_key"))
        .when(~F.coalesce(F.col("rsvp_status").isin(*VALID_STATUSES), F.lit(False)), "bad_status")
        .when(F.col("_event_rows").isNull(), "unknown_event")
        .when(F.col("_member_rows").isNull(), "unknown_membership")
    )
    copies = F.when(reason.isNull(), F.col("_event_rows") * F.col("_member_rows")).otherwise(F.lit(1))
    return joined.select(
        "event_rsvp_id",
        "event_id",
        "membership_id",
        "rsvp_status",
        epoch_seconds(F.col("responded_at")).alias("responded_at"),
        reason.alias("reason"),
        F.when(reason.isNull(), "staged").otherwise("quarantine").alias("route"),
        F.explode(F.sequence(F.lit(1).cast("long"), copies.cast("long"))).alias("_copy"),
    ).drop("_copy")


def staged_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == "staged").select(*STAGED_RSVP_COLUMNS)


def quarantined_rows(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == "quarantine").select(
        F.lit("event_rsvps").alias("relation"), F.col("event_rsvp_id").alias("record_id"), "reason"
    )


def start_staging(routed: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append staged and quarantined rows to one Parquet table partitioned by ``route``.

    The file sink's commit log makes the output exactly once: a restart
    neither loses nor repeats rows.
    """
    return (
        routed.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _upsert_sink(table: KeyedTable, columns: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select(*columns), f"{batch_id:012d}")

    return write


def _start_maintained(updates: DataFrame, sink, checkpoint: str) -> StreamingQuery:
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def summary_updates(staged: DataFrame) -> DataFrame:
    """Running per-event, per-day status counts; late rows update their own day."""
    return metrics.rsvp_summary(staged)


def start_summary(staged: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` equal to the RSVP summary of everything streamed so far.

    Counts live in the stream's state store; each batch upserts the changed
    event-days with their absolute counts, so replaying a batch is a no-op.
    """
    return _start_maintained(
        summary_updates(staged),
        _upsert_sink(table, metrics.SUMMARY_COLUMNS),
        checkpoint,
    )


def latest_answer_updates(staged: DataFrame) -> DataFrame:
    """Current answer per (event, membership): a running maximum, so arrival order does not matter."""
    return latest_rsvp_answers(staged)


LATEST_COLUMNS = ["event_id", "membership_id", "event_rsvp_id", "rsvp_status", "responded_at"]


def start_latest_answers(staged: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Upsert each changed (event, membership) answer into ``table``."""
    return _start_maintained(
        latest_answer_updates(staged),
        _upsert_sink(table, LATEST_COLUMNS),
        checkpoint,
    )


def new_active_teams(raw_events: DataFrame) -> DataFrame:
    """Each UTC day and team that started or created an event then, once, when first seen.

    The state is one row for each day and team, and none of them grows.
    """
    return metrics.event_activity_days(stage_events(raw_events)).select("event_date", "team_id").dropDuplicates(["event_date", "team_id"])


def start_daily_active_teams(raw_events: DataFrame, table: KeyedTable, checkpoint: str, **trigger) -> StreamingQuery:
    """Add the teams first seen in each batch to their days' counts, once per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.select("event_date", F.lit(1).cast("long").alias("distinct_active_teams")), f"{batch_id:012d}")

    return (
        new_active_teams(raw_events)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


MEMBER_WEEK_COLUMNS = ["membership_id", "first_week", "weeks"]


def member_week_updates(staged: DataFrame) -> DataFrame:
    """Per membership: first answering week and the set of answering weeks, grown as RSVPs arrive."""
    weeks = staged.where(F.col("responded_at").isNotNull()).select(
        "membership_id", week_start(utc_date(F.col("responded_at"))).alias("week")
    )
    return weeks.groupBy("membership_id").agg(
        F.min("week").alias("first_week"), F.collect_set("week").alias("weeks")
    )


def weekly_from_member_weeks(member_weeks: DataFrame, as_of: dt.date) -> DataFrame:
    """New and returning memberships per week, empty weeks filled, from per-membership week sets."""
    last_week = monday_of(as_of)
    weekly = (
        member_weeks.select("first_week", F.explode("weeks").alias("week_start_date"))
        .where(F.col("week_start_date") <= F.lit(last_week))
        .groupBy("week_start_date")
        .agg(
            F.count_if(F.col("week_start_date") == F.col("first_week")).alias("new_members"),
            F.count(F.lit(1)).alias("active_members"),
        )
    )
    return metrics.fill_weeks(weekly, last_week)


def start_new_vs_returning(
    staged: DataFrame, table: KeyedTable, members: KeyedTable, checkpoint: str, as_of: dt.date
) -> StreamingQuery:
    """Keep per-membership week sets in ``members``, and after each batch replace the weeks of ``table`` that differ.

    A late first answer lowers the membership's first week, which moves it
    from returning to new in that earlier week.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        members.upsert(batch.select(*MEMBER_WEEK_COLUMNS), f"{batch_id:012d}")
        weekly = weekly_from_member_weeks(members.read(), as_of)
        table.upsert(weekly.exceptAll(table.read()) if table.exists() else weekly)

    return _start_maintained(member_week_updates(staged), write, checkpoint)


def start_counts_with_watermark(
    staged: DataFrame, out_dir: str, checkpoint: str, lateness: str = "3 days"
) -> StreamingQuery:
    """Daily status counts, each day written once the watermark passes it.

    The watermark trails the latest response time seen by ``lateness``; rows
    older than that arrive too late and are dropped, and a day is final once
    emitted.
    """
    timed = staged.where(F.col("responded_at").isNotNull()).withColumn(
        "responded_ts", F.timestamp_seconds("responded_at")
    )
    s = F.col("rsvp_status")
    counts = (
        timed.withWatermark("responded_ts", lateness)
        .groupBy(F.window("responded_ts", "1 day"))
        .agg(
            F.count_if(s == 1).alias("accepted_rsvps"),
            F.count_if(s == 2).alias("declined_rsvps"),
            F.count_if(s == 0).alias("no_response_rsvps"),
        )
        .select(utc_date(F.unix_seconds(F.col("window.start"))).alias("rsvp_date"), "accepted_rsvps",
                "declined_rsvps", "no_response_rsvps")
    )
    return (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_quarantine_alerts(
    routed: DataFrame, store: TableStore, table: str, checkpoint: str, threshold: float = 0.05
) -> StreamingQuery:
    """Per micro-batch: rejected rows by reason, and an alert when the rejected share passes ``threshold``.

    A batch's counts per route and reason are a handful of rows, so the batch
    total is a window over them.  Each batch adds one version to ``table``;
    a replayed batch finds its version committed and adds nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id:012d}"
        if store.has_version(table, version):
            return
        counts = batch.groupBy("route", "reason").agg(F.count(F.lit(1)).alias("rows"))
        everything = Window.partitionBy()
        rejected_rows = F.sum(F.when(F.col("route") == "quarantine", F.col("rows")).otherwise(0))
        share = (rejected_rows.over(everything) / F.sum("rows").over(everything)).alias("rejected_share")
        report = counts.select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            "route",
            "reason",
            F.col("rows").alias("rejected"),
            F.sum("rows").over(everything).alias("batch_rows"),
            share,
        ).where(F.col("route") == "quarantine").select(
            "batch_id",
            "reason",
            "rejected",
            "batch_rows",
            "rejected_share",
            (F.col("rejected_share") > F.lit(threshold)).alias("alert"),
        )
        store.write(table, report, version=version)

    return (
        routed.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
