"""Stored tables updated by key, rewriting only the parts that a batch touches.

Rows are spread over buckets by a hash of their keys, each a partition folder::

    <root>/<table>/of-<buckets>/bucket=<n>/part-*.parquet

An update first stores the touched buckets as they will be, then overwrites them
with Spark's dynamic partition overwrite.  If it stops in between, the next use
of the table for an update overwrites them again, so no bucket stays half done.
Readers may see some buckets before others change, and must read the table again
after an update, which removes the files of its buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamlens.sources.store import TableStore

BUCKETS_CONF = "spark.teamlens.buckets"
DEFAULT_BUCKETS = 32
BUCKET = "bucket"


class KeyedTable:
    """Table ``name`` of ``store`` with at most one row for each value of ``keys``.

    The setting ``spark.teamlens.buckets`` gives the number of buckets of new
    tables: about the size of the table in units of what one update may rewrite.
    Small tables may set their own number.
    """

    def __init__(self, store: TableStore, name: str, keys: list[str], buckets: int | None = None):
        self.store, self.spark, self.name, self.keys = store, store.spark, name, keys
        self.changes, self.applied = f"{name}__changes", f"{name}__applied"
        existing = [folder for folder in store.folders(name) if folder.startswith("of-")]
        self.buckets = int(existing[0][3:]) if existing else buckets or int(self.spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))
        self.path = f"{store.table_dir(name)}/of-{self.buckets}"

    def exists(self) -> bool:
        return self.store.exists(self.changes)

    def _rows(self) -> DataFrame:
        schema = self.store.read(self.changes).schema
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self._rows().drop(BUCKET)

    def has_batch(self, batch: str) -> bool:
        """Whether the update named ``batch`` was stored; if so it is, or will be, in the table once."""
        return self.store.has_tag(self.changes, batch)

    def _same_keys(self, left: DataFrame, right: DataFrame) -> Column:
        same = F.lit(True)
        for key in self.keys:
            same &= left[key].eqNullSafe(right[key])
        return same

    def matching(self, rows: DataFrame) -> DataFrame:
        """The table's rows whose keys occur in ``rows``, read from their buckets only."""
        wanted = self._in_buckets(rows.select(*self.keys).distinct())
        current = self._rows().where(F.col(BUCKET).isin(self._touched(wanted)))
        return current.join(wanted, self._same_keys(current, wanted), "left_semi").drop(BUCKET)

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def _touched(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(BUCKET).distinct().collect()]

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Replace the rows whose keys occur in ``rows`` and add the others; a ``batch`` stored before changes nothing."""
        def replaced(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.join(new, self._same_keys(old, new), "left_anti").unionByName(new)

        self._update(rows, replaced, batch)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: str | None = None) -> None:
        """Put ``rows`` and the stored rows together by ``combine``; a ``batch`` stored before changes nothing.

        ``combine`` makes one row of all rows with the same keys, and must leave a
        row that is alone with its keys as it is.  It goes through stored and new
        rows at once, so they are shuffled once.
        """
        def combined(old: DataFrame, new: DataFrame) -> DataFrame:
            return self._in_buckets(combine(old.unionByName(new).drop(BUCKET)))

        self._update(combine(rows), combined, batch)

    def _update(self, rows: DataFrame, put_together: Callable[[DataFrame, DataFrame], DataFrame], batch: str | None) -> None:
        self.finish()
        if batch and self.has_batch(batch):
            return
        new = self._in_buckets(rows).persist()
        try:
            merged = new
            if self.exists():
                merged = put_together(self._rows().where(F.col(BUCKET).isin(self._touched(new))), new)
            self.store.write(self.changes, merged, tag=batch)
        finally:
            new.unpersist()
        self.finish()

    def add(self, counts: DataFrame, batch: str) -> None:
        """Add the columns that are no keys to those of the stored rows; a ``batch`` stored before changes nothing."""
        sums = [F.sum(column).alias(column) for column in counts.columns if column not in self.keys]
        self.merge(counts, lambda rows: rows.groupBy(*self.keys).agg(*sums), batch)

    def finish(self) -> None:
        """Overwrite the buckets of the last stored update, unless that was done."""
        version = self.store.current_version(self.changes)
        if version is None or self.store.has_version(self.applied, version):
            return
        parts = self.store.read(self.changes, version).hint("rebalance", BUCKET)
        parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path)
        self.store.mark(self.applied, version)
