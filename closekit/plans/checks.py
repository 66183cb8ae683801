"""Validation of a close's inputs before it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


KINDS = ("package", "scope")


def month_file_counts(files: DataFrame, months: int = 12) -> DataFrame:
    """Per kind ('package', 'scope') and month 1..months: distinct files and whether there is exactly one.

    ``files`` holds distinct (source_file, kind, month); names without a
    month are not counted. Months with no file appear with files = 0.
    """
    grid = files.sparkSession.range(1, months + 1, numPartitions=1).select(
        F.explode(F.array(F.lit("package"), F.lit("scope"))).alias("kind"),
        F.col("id").cast("int").alias("month"),
    )
    counted = (
        files.where(F.col("month").isNotNull())
        .groupBy("kind", "month")
        .agg(F.count_distinct("source_file").alias("files"))
    )
    return (
        grid.join(counted, ["kind", "month"], "left")
        .select("kind", "month", F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"))
        .withColumn("ok", F.col("files") == 1)
    )


def assert_month_files(files: DataFrame, months: int, kinds: tuple[str, ...] = KINDS) -> None:
    """Raise when a month in 1..months lacks a file of one of the kinds, or has two."""
    bad = month_file_counts(files, months).where("NOT ok").where(F.col("kind").isin(*kinds)).orderBy("kind", "month").collect()
    if bad:
        detail = ", ".join(f"{r['kind']} month {r['month']}: {r['files']} files" for r in bad)
        raise ValueError(f"month files are not one per month: {detail}")
