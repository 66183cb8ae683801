"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closekit.workspace import new_run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back.

    The table cuts the lineage, so a lost executor costs a read rather than a
    recomputation, and its size on disk lets Spark choose join strategies.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def extended(schema: StructType, fields: str) -> StructType:
    """`schema` with more fields, written as DDL."""
    return StructType(schema.fields + StructType.fromDDL(fields).fields)
