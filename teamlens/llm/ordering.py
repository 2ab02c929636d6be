"""Positions of rows within their groups, without a group passing through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teamlens.llm.storage import stored

# Spark's row ids hold the partition above this bit and the row's place in it below.
PARTITION_BIT = 33


def number_rows(df: DataFrame, by: list[str], then: list[str]) -> DataFrame:
    """Add ``rank``, from 0 within each group of ``by`` in the order of ``then``, and ``total``, the group's rows.

    Nulls come first and text is compared by its bytes.  Rows equal in all those
    columns are numbered in any order.  The rows are dealt out by range, so a
    large group spreads over many tasks; each part then counts on from those
    before it.  ``df`` must not have columns named ``rank``, ``total`` or ``at``.
    """
    keys = [*by, *then]
    ordered = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("at", PARTITION_BIT)
    groups = [F.col(name).alias(f"group_{i}") for i, name in enumerate(by)]
    names = [f"group_{i}" for i in range(len(by))]
    parts = ordered.groupBy(*groups, part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    group = Window.partitionBy(*names)
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*names, "part", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(group).alias("total"))
    same = part == F.col("part")
    for name, given in zip(names, by):
        same &= F.col(name).eqNullSafe(ordered[given])
    return ordered.join(offsets, same).select(*df.columns, (F.col("at") - F.col("first") + F.col("before")).alias("rank"), "total")
