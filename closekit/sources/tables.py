"""Scans of the close's tables into the canonical typed layout.

The tables keep one row per line of the original files and the file's name
in ``source_file``; the month of a package or scope file is read from that
name, so all months live in one DataFrame and no job loops over months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closekit.functions.amounts import MONEY_SQL
from closekit.functions.codes import empty_to_null_sql, month_from_filename_sql
from closekit.schemas import LEDGER_COLUMNS, PACKAGE_TEXT_COLUMNS, SCOPE_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_packages(raw: DataFrame) -> DataFrame:
    """Package lines with their month; '' and 'NA' read as null; amounts as exact decimals."""
    text = [
        c if c == "source_file" else f"{empty_to_null_sql(c)} AS {c}" for c in PACKAGE_TEXT_COLUMNS
    ]
    return raw.selectExpr(
        f"{month_from_filename_sql('source_file')} AS month",
        *text,
        f"CAST(p_amount AS {MONEY_SQL}) AS p_amount",
    )


def scan_scopes(raw: DataFrame) -> DataFrame:
    """Scope workbook lines with their month; sheet order kept in ``row_no``."""
    return raw.selectExpr(f"{month_from_filename_sql('source_file')} AS month", *SCOPE_COLUMNS)


def scan_account_map(raw: DataFrame) -> DataFrame:
    """Local GL account to consolidation account, one row per mapping (repeats kept)."""
    return raw.selectExpr("sap_local AS gl_account", "sap_cons AS ac")


def scan_ledger(raw: DataFrame) -> DataFrame:
    """Ledger lines with every value as text, bound by column name, and the file name.

    A column the source lacks reads as null.
    """
    present = set(raw.columns)
    return raw.selectExpr(
        *[
            f"CAST({c} AS STRING) AS {c}" if c in present else f"CAST(NULL AS STRING) AS {c}"
            for c in [*LEDGER_COLUMNS, "source_file"]
        ]
    )


def source_months(packages_raw: DataFrame, scopes_raw: DataFrame) -> DataFrame:
    """Distinct file names of each kind ('package', 'scope') with the month their name carries."""
    def names(df: DataFrame, kind: str) -> DataFrame:
        return df.select("source_file").distinct().selectExpr(
            "source_file", f"'{kind}' AS kind", f"{month_from_filename_sql('source_file')} AS month"
        )

    return names(packages_raw, "package").unionByName(names(scopes_raw, "scope"))
