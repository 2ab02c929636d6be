"""Differences between two full loads of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hashes(columns: list[str], count: int = 2) -> list[Column]:
    """Independent 64-bit hashes of a row, in which NULL differs from every value."""
    parts = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    return [F.xxhash64(F.lit(seed), *parts).cast("decimal(20,0)") for seed in range(count)]


def changed_records(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Records that one load has and the other lacks, or has with other rows.

    A record is all rows with one value of ``key``, NULL included.  Its rows are
    compared as a bag: by their number and the sums of two row hashes, which do
    not depend on order.  Both loads are added up in a single grouping, partly
    before the shuffle, so a record with many rows is no bottleneck.
    """
    columns = before.columns
    sums = [hashed.alias(f"hash_{i}") for i, hashed in enumerate(row_hashes(columns))]
    sides = [df.select(F.col(key).alias("record_id"), F.lit(side).alias("side"), *sums) for df, side in ((before, -1), (after, 1))]
    grouped = sides[0].unionByName(sides[1]).groupBy("record_id").agg(
        F.count_if(F.col("side") == -1).alias("rows_before"),
        F.count_if(F.col("side") == 1).alias("rows_after"),
        *[F.sum(F.col(name) * F.col("side")).alias(name) for name in ("hash_0", "hash_1")],
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    differs = (F.col("rows_before") != F.col("rows_after")) | (F.col("hash_0") != 0) | (F.col("hash_1") != 0)
    return grouped.where(differs).select("record_id", change.alias("change"), "rows_before", "rows_after")
