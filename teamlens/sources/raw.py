"""Raw inputs stored as Parquet, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from teamlens.schemas import EXTRA_SCHEMAS, RAW_SCHEMAS, RAW_TABLES


class SchemaMismatch(ValueError):
    """An input lacks a declared column or holds one of another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Select the declared columns in declared order, failing on a missing or mistyped one."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input ``<root>/<name>.parquet`` and enforce its declared schema.

    Only the footer is read here; column pruning and filters of later
    operators reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(root, name))
    return check_schema(df, (RAW_SCHEMAS | EXTRA_SCHEMAS)[name], name)


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All five raw inputs, each schema checked before any is used."""
    return {name: read_raw_table(spark, root, name) for name in RAW_TABLES}
