"""A stored ledger in which whole files are replaced when a company sends them again.

The store holds the lines in batches and, per version, a list that says in which
batch each file's valid lines are. Replacing files adds a batch and a new list;
lines of other files are neither read nor written. A run that stops before its
list is written leaves the version before it in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.operators.dimensions import checked_broadcast


def _add_batch(lines: DataFrame, store: str) -> str:
    batch = uuid.uuid4().hex
    lines.write.parquet(f"{store}/lines/batch={batch}")
    return batch


def create_store(lines: DataFrame, store: str) -> None:
    """Store `lines`, which have a source_file, in the new folder `store`."""
    batch = _add_batch(lines, store)
    stored = lines.sparkSession.read.parquet(f"{store}/lines/batch={batch}")
    stored.select("source_file").distinct().withColumn("batch", F.lit(batch)).write.parquet(f"{store}/files/version=0")


def _files(spark: SparkSession, store: str) -> tuple[int, DataFrame]:
    """The current version and its list of files: source_file, batch."""
    files = spark.read.parquet(f"{store}/files")
    version = files.agg(F.max("version")).first()[0] or 0
    return version, files.where(F.col("version") == version).select("source_file", "batch")


def stored_lines(spark: SparkSession, store: str, files: DataFrame | None = None) -> DataFrame:
    """The valid lines of the store, or of the `files` (source_file) asked for."""
    _, current = _files(spark, store)
    if files is not None:
        current = current.join(files.select("source_file").distinct(), "source_file", "left_semi")
    lines = spark.read.option("basePath", f"{store}/lines").parquet(f"{store}/lines")
    return lines.join(checked_broadcast(current), ["source_file", "batch"], "left_semi").drop("batch")


def replace_files(spark: SparkSession, store: str, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Replace all stored lines of `files` (source_file) by `lines`, and return the lines that this adds or removes.

    A file without any line is emptied. One row per distinct line whose number of
    copies changes: the line, copies_before and copies_after. Lines are equal if
    all their columns are, null being equal to null. Sending the same again changes nothing.
    """
    files = files.select("source_file").distinct()
    version, current = _files(spark, store)
    before = stored_lines(spark, store, files)
    batch = _add_batch(lines.join(checked_broadcast(files), "source_file", "left_semi").select(before.columns), store)
    after = spark.read.parquet(f"{store}/lines/batch={batch}")

    others = current.join(files, "source_file", "left_anti")
    listed = others.unionByName(files.withColumn("batch", F.lit(batch)))
    listed.write.parquet(f"{store}/files/version={version + 1}")

    both = before.withColumn("is_new", F.lit(0)).unionByName(after.withColumn("is_new", F.lit(1)))
    copies = both.groupBy(*before.columns).agg(F.sum(1 - F.col("is_new")).alias("copies_before"), F.sum("is_new").alias("copies_after"))
    return copies.where("copies_before <> copies_after")
