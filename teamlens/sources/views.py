"""Named views over stored tables, resolved whenever they are read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from teamlens.sources.store import TableStore


def publish_stored(store: TableStore, table: str, lasting: bool = False) -> DataFrame:
    """Expose a stored table to SQL under its name; every read sees the version current then.

    The view ends with the session.  A ``lasting`` one is kept in the session's
    catalog, where other sessions find it too, for as long as that catalog lasts.
    """
    spark = store.spark
    kind = "VIEW" if lasting else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {table} AS {store.current_sql(table)}")
    return spark.table(table)
