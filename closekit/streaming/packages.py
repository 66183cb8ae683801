"""Monthly movements from package files arriving as a stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from closekit.plans.close import DEFAULT_YEAR, dimensions_fit
from closekit.plans.incremental import close_month, finished_months
from closekit.schemas import PACKAGE_TEXT_COLUMNS
from closekit.sources import tables as src


def package_file_schema(amount_type: T.DataType = T.DecimalType(24, 6)) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in PACKAGE_TEXT_COLUMNS]
        + [T.StructField("p_amount", amount_type)]
    )


def read_package_stream(
    spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int = 1
) -> DataFrame:
    """Package files (Parquet) of ``folder`` matching the glob ``pattern`` as a stream of scanned lines."""
    raw = (
        spark.readStream.schema(package_file_schema())
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", folder)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )
    return src.scan_packages(raw)


def movements_stream(
    packages_stream: DataFrame,
    scopes: DataFrame,
    labels: DataFrame,
    state: str,
    output: str,
    checkpoint: str,
    last_month: int = 12,
    year: int = DEFAULT_YEAR,
    zeroed_period: date | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Close each month whose files arrive, in month order, from the kept previous YTD.

    All lines that arrived are kept by batch. A file that comes late for a
    month already closed joins the month's other lines, and that month and
    the later ones are closed again. A batch replayed after a restart
    replaces its own lines, so nothing counts twice.
    """
    small = dimensions_fit(scopes, labels)

    def close_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{state}/arrived/batch={batch_id}")
        now = spark.read.parquet(f"{state}/arrived/batch={batch_id}").select("month").distinct()
        months = [r["month"] for r in now.where(f"month BETWEEN 1 AND {last_month}").collect()]
        if not months:
            return
        arrived = spark.read.schema(batch.schema).parquet(f"{state}/arrived")
        done = finished_months(spark, state)
        for month in range(min(months), max([*months, *done]) + 1):
            if month not in months and month not in done:
                raise ValueError(f"package month {max(months)} arrived before month {month}")
            if month > 1 and month - 1 not in finished_months(spark, state):
                raise ValueError(f"package month {month} arrived before month {month - 1} was closed")
            close_month(spark, arrived, scopes, labels, month, state, output, year, zeroed_period, small)

    writer = packages_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(close_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
