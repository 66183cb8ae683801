"""Streaming ledger enrichment and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closekit.functions.amounts import MONEY_SQL
from closekit.operators.ledger import with_parsed_values
from closekit.plans import close
from closekit.schemas import LEDGER_COLUMNS, LEDGER_HEADERS, OPTIONAL_LEDGER_COLUMNS, ledger_text_schema
from closekit.sources import tables as src
from closekit.sources.csv_files import csv_lines
from closekit.sources.workbooks import list_files


def read_ledger_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    file_format: str = "parquet",
    files_per_batch: int = 1,
) -> DataFrame:
    """Ledger files of ``folder`` matching the glob ``pattern`` as a stream.

    Each micro-batch takes ``files_per_batch`` new files. A single file is
    named by a pattern such as ``{ledger.parquet}``. CSV files are ledger
    exports: every value is text, and each file's header says which column it belongs to.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("basePath", folder)
    path = f"{folder.rstrip('/')}/{pattern}"
    if file_format == "csv":
        files = reader.schema("path string, modificationTime timestamp, length long, content binary")
        required = [c for c in LEDGER_COLUMNS if c not in OPTIONAL_LEDGER_COLUMNS]
        return src.scan_ledger(csv_lines(files.format("binaryFile").load(path), LEDGER_HEADERS, required))
    return src.scan_ledger(reader.schema(ledger_text_schema()).format(file_format).load(path))


def enrich_stream(
    ledger_stream: DataFrame,
    account_map: DataFrame,
    scopes: DataFrame,
    labels: DataFrame,
    output: str,
    quarantine_output: str,
    checkpoint: str,
    max_months: int = 12,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the enrichment and quarantine queries; the file sinks commit each batch once."""
    enriched = close.enrich_ledger(ledger_stream, account_map, scopes, labels, max_months)
    bad = close.ledger_quarantine(ledger_stream)
    queries = []
    for df, out, name in ((enriched, output, "enriched"), (bad, quarantine_output, "quarantine")):
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(out))
    return queries


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Lines and amount per (company, posting month) of the lines whose date and local amount are readable."""
    lines = with_parsed_values(ledger, ["amount_local"]).where("pe IS NOT NULL AND amount_local_value IS NOT NULL")
    return lines.groupBy(F.col("company_code").alias("ru"), "month").agg(
        F.expr("count(*) AS lines"), F.expr(f"CAST(sum(amount_local_value) AS {MONEY_SQL}) AS amount")
    )


def totals_stream(ledger_stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running lines and amount per (company, posting month) of readable lines.

    A streaming aggregation, whose state the checkpoint keeps: no file counts
    twice and none is lost across a restart. Each micro-batch writes all
    totals so far as one version of the output, and a replayed one writes its
    own again. The state has as many partitions as ``spark.sql.shuffle.partitions``
    says when the query first starts.
    """
    totals = ledger_totals(ledger_stream)

    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/version={batch_id}")

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_version)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_running_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest running totals written by ``totals_stream``."""
    listed = list_files(spark, output, "*.parquet").selectExpr(
        "max(CAST(regexp_extract(path, 'version=([0-9]+)/', 1) AS BIGINT)) AS version"
    )
    latest = listed.first()["version"]
    if latest is None:
        return spark.createDataFrame([], f"ru string, month int, lines bigint, amount {MONEY_SQL}")
    return spark.read.parquet(f"{output}/version={latest}")
