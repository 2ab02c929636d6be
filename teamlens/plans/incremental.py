"""Incremental maintenance of stored RSVP tables from batches of new and late rows.

Only the buckets that hold a batch's keys are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamlens.operators import answers, metrics
from teamlens.plans.inputs import Inputs
from teamlens.sources.keyed import KeyedTable
from teamlens.sources.store import TableStore


def merge_rsvp_batch(store: TableStore, table: str, staged_batch: DataFrame) -> DataFrame:
    """Merge staged RSVPs into stored ``table`` by RSVP id, the latest answer winning.

    The merge takes a maximum per id, so applying a batch again, or batches
    in another order, gives the same table: a restart that reapplies a batch
    changes nothing.
    """
    stored = KeyedTable(store, table, ["event_rsvp_id"])
    stored.merge(staged_batch.select(*answers.RSVP_COLUMNS), answers.latest_by_rsvp_id)
    return stored.read()


def store_rsvp_summary(spark: SparkSession, root: str, store: TableStore, table: str,
                       raw_rsvps: DataFrame) -> DataFrame:
    """Store the RSVP summary of ``raw_rsvps`` staged against the parents in ``root``, once."""
    staged = Inputs(spark, root).staged_rsvps_of(raw_rsvps)
    stored = KeyedTable(store, table, ["event_id", "rsvp_date"])
    stored.upsert(metrics.rsvp_summary(staged), "first load")
    return stored.read()


def add_rsvp_batch(spark: SparkSession, root: str, store: TableStore, table: str,
                   raw_batch: DataFrame, batch_id: str) -> DataFrame:
    """Add a batch of raw RSVPs to the stored summary, once per ``batch_id``.

    Only event-days the batch touches are recomputed.  Their new counts are
    stored under the batch id before they replace the old ones, so a restart
    neither loses nor repeats the batch.
    """
    stored = KeyedTable(store, table, ["event_id", "rsvp_date"])
    stored.finish()
    if not stored.has_batch(batch_id):
        added = metrics.rsvp_summary(Inputs(spark, root).staged_rsvps_of(raw_batch))
        stored.upsert(answers.add_summaries(stored.matching(added), added), batch_id)
    return stored.read()
