"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, by Catalyst's size estimate in bytes, shipped whole to every executor.
BROADCAST_BYTE_LIMIT = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` from file sizes and statistics; runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_bounded(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only when its estimated size is at most ``max_bytes``.

    A larger side is returned unhinted and joins by shuffle; adaptive
    execution may still broadcast it if its measured size turns out small.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
