"""CSV inputs.

Empty fields and the text ``null`` become NULL in every column; ``NA`` stays text.
A quoted ``"null"`` counts as the text ``null`` too.  A malformed line fails the
read instead of being skipped, whichever columns are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teamlens.schemas import RAW_SCHEMAS

OPTIONS = {"quote": '"', "escape": '"', "mode": "FAILFAST", "nullValue": "null", "emptyValue": "null", "timeZone": "UTC"}


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records (``record``) of headed CSV files, each whole even if quotes in it enclose line breaks.

    Files are read in splits, so one large file occupies many tasks.  A line with
    an odd number of quotes begins or ends a record of several lines; counting
    such lines goes on from split to split by one row for each split.  Only the
    lines of those records are then grouped.
    """
    split = Window.partitionBy("file", "split").orderBy("at")
    file = Window.partitionBy("file")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"),
        (quotes % 2).alias("odd"),
    )
    earlier = F.sum("odd_lines").over(file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    unclosed = F.raise_error(F.concat(F.lit("a quote is never closed in "), F.col("file")))
    before = (
        lines.groupBy("file", "split")
        .agg(F.sum("odd").alias("odd_lines"))
        .select("file", "split", F.when(F.sum("odd_lines").over(file) % 2 == 1, unclosed.cast("long")).otherwise(F.coalesce(earlier, F.lit(0))).alias("before"))
    )
    counted = lines.join(before, ["file", "split"]).withColumns({
        "odd_so_far": F.col("before") + F.sum("odd").over(split.rowsBetween(Window.unboundedPreceding, 0)),
        "header": (F.col("split") == 0) & (F.row_number().over(split) == 1),
    }).where(~F.col("header"))
    alone = (F.col("odd") == 0) & (F.col("odd_so_far") % 2 == 0)
    joined = (
        counted.where(~alone)
        .groupBy("file", F.floor((F.col("odd_so_far") + 1) / 2))
        .agg(F.array_join(F.array_sort(F.collect_list(F.struct("split", "at", "value")))["value"], "\n").alias("value"))
    )
    whole = counted.where(alone).select("value").unionByName(joined.select("value"))
    return whole.select(F.regexp_replace("value", "\r$", "").alias("record")).where(F.col("record") != "")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed UTF-8 CSV files with double-quote quoting.

    With a schema, columns bind by position and the header line is skipped
    without being compared; without one, names come from the header and types
    are inferred.  Times are UTC.  Text stays as written, outer white space included.
    """
    if schema is None:
        schema = spark.read.options(header=True, inferSchema=True, multiLine=True, **OPTIONS).csv(path).schema
    ddl = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
    parsed = csv_records(spark, path).select(F.from_csv("record", ddl, OPTIONS).alias("row"))
    # A record is never missing; asking makes Spark parse it even for a mere count.
    return parsed.where(F.col("row").isNotNull()).select("row.*")


def read_country_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 11-column country lookup from CSV, bound to the declared schema by position."""
    return read_csv(spark, path, RAW_SCHEMAS["country_codes"])
