"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from teamlens.config import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path, not yet in use, below the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "table") -> DataFrame:
    """``df`` written once as Parquet and read again.

    Later steps read the files, so they neither repeat the work above nor
    depend on the executors that did it.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
