"""Jobs that keep raw tables usable: repairing them, and keeping what each full load replaces."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teamlens.config import apply_session_defaults, store_root
from teamlens.operators import repair
from teamlens.schemas import ENTITY_TABLES
from teamlens.sources.raw import read_raw_table, table_path
from teamlens.sources.store import TableStore

REPAIR_SCHEMA = "table_name string, rows_read long, rows_repaired long, rows_set_aside long, rows_merged long, rows_left long"


def repair_raw_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a repaired copy of the raw tables to the new folder ``out``; what was done to each entity table.

    ``out`` has the form of a raw folder, so every job can read it.  Rows that
    can't be repaired are in ``<out>/set_aside/<table>.parquet`` with the reason.
    Without ``out``, a new folder below the job's stored tables is used.  The raw
    tables stay as they are.
    """
    apply_session_defaults(spark)
    out = out or f"{store_root(spark, root)}/repaired-{uuid.uuid4().hex[:12]}"
    codes = read_raw_table(spark, root, "country_codes")
    codes.write.parquet(table_path(out, "country_codes"))
    report = []
    for table in ENTITY_TABLES:
        raw = read_raw_table(spark, root, table)
        rows = repair.fault(repair.repair_texts(raw, table, codes), table, codes)
        read, repaired, aside = rows.agg(F.count(F.lit(1)), F.count_if("repaired"), F.count("fault")).first()
        rows.where(F.col("fault").isNotNull()).select(*raw.columns, F.col("fault").alias("reason")).write.parquet(table_path(f"{out}/set_aside", table))
        repair.merge_repeated(rows.where(F.col("fault").isNull()).select(*raw.columns), table).write.parquet(table_path(out, table))
        left = read_raw_table(spark, out, table).count()
        report.append((table, read, repaired, aside, read - aside - left, left))
    return spark.createDataFrame(report, REPAIR_SCHEMA)


class RecordHistory:
    """Every state that the records of a table have had in its full loads.

    A state is the set of distinct rows with one id.  Its rows are stored with
    the dates of the first load that had it and of the load that ended it.
    Current states are one stored table, replaced by each load; past ones are
    another, to which each load adds.
    """

    def __init__(self, store: TableStore, table: str):
        self.store, self.current, self.past = store, f"{table}_current", f"{table}_past"

    def take_in(self, load: DataFrame, date: dt.date) -> None:
        """Add a load, later than those before.  Taking in the latest one again changes nothing.

        The first column holds the ids; rows without one are left out.  States
        that ended are stored first, under the load's date, so a run after a stop
        neither loses nor repeats them.
        """
        day = date.isoformat()
        if self.store.has_tag(self.current, day):
            return
        key, *_ = columns = load.columns
        new = load.where(F.col(key).isNotNull())
        if not self.store.exists(self.current):
            self.store.write(self.current, new.distinct().withColumn("valid_from", F.lit(date)), tag=day)
            return
        old = self.store.read(self.current).withColumn("loaded", F.lit(False))
        both = old.unionByName(new.withColumns({"valid_from": F.lit(None).cast("date"), "loaded": F.lit(True)}))
        # Sent to their record's task once, rows meet their equals and then the record's other rows there.
        rows = both.repartition(key).groupBy(*columns).agg(F.max("valid_from").alias("valid_from"), F.max("loaded").alias("loaded"))
        lasts = F.min(F.col("loaded") & F.col("valid_from").isNotNull()).over(Window.partitionBy(key))
        rows = rows.withColumn("lasts", lasts).persist()
        try:
            if not self.store.has_tag(self.past, day):
                ended = rows.where("valid_from IS NOT NULL AND NOT lasts")
                self.store.write(self.past, ended.select(*columns, "valid_from", F.lit(date).alias("valid_to")), tag=day)
            begun = F.when(F.col("lasts"), F.col("valid_from")).otherwise(F.lit(date)).alias("valid_from")
            self.store.write(self.current, rows.where("loaded").select(*columns, begun), tag=day)
        finally:
            rows.unpersist()

    def rows(self) -> DataFrame:
        """The rows of all states, with ``valid_from`` and ``valid_to`` (NULL while a state lasts)."""
        current = self.store.read(self.current).withColumn("valid_to", F.lit(None).cast("date"))
        past = self.store.read_all(self.past)
        return current if past is None else current.unionByName(past)

    def states(self) -> DataFrame:
        """``record_id``, ``valid_from``, ``valid_to`` and ``state_rows`` of every state."""
        rows = self.rows()
        return rows.groupBy(F.col(rows.columns[0]).alias("record_id"), "valid_from", "valid_to").agg(F.count(F.lit(1)).alias("state_rows"))
