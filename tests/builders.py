"""Small input tables built inside tests.

All values are invented for the tests; codes and amounts only look like a
group's close.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from closekit.schemas import LEDGER_COLUMNS, PACKAGE_TEXT_COLUMNS, SCOPE_COLUMNS

PACKAGE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PACKAGE_TEXT_COLUMNS]
    + [T.StructField("p_amount", T.DecimalType(24, 6))]
)
SCOPE_SCHEMA = T.StructType([
    T.StructField(c, {"row_no": T.LongType(), "conso_pct": T.DoubleType(), "ownership_pct": T.DoubleType(),
                      "financial_pct": T.DoubleType()}.get(c, T.StringType()))
    for c in SCOPE_COLUMNS
])
LEDGER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in [*LEDGER_COLUMNS, "source_file"]])
LABEL_SCHEMA = "scope_name string, label string"
MAP_SCHEMA = "sap_local string, sap_cons string, description string"


def _rows(schema: T.StructType, rows: list[dict]) -> list[tuple]:
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and isinstance(f.dataType, T.DecimalType):
                v = Decimal(str(v))
            vals.append(v)
        out.append(tuple(vals))
    return out


def packages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Package lines; a row's ``month`` key sets its file name ``pkg 0{m}M.csv``."""
    full = []
    for r in rows:
        r = dict(r)
        if "month" in r:
            r["source_file"] = f"pkg 0{r.pop('month')}M.csv"
        r.setdefault("d_ca", "ACTUAL")
        r.setdefault("d_dp", "YTD")
        r.setdefault("d_pe", "2020-12-31")
        full.append(r)
    return spark.createDataFrame(_rows(PACKAGE_SCHEMA, full), PACKAGE_SCHEMA)


def scopes(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Scope lines; a row's ``month`` key sets its file name ``scope {m}M.xlsx``."""
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        if "month" in r:
            r["source_file"] = f"scope {r.pop('month')}M.xlsx"
        r.setdefault("row_no", i + 1)
        full.append(r)
    return spark.createDataFrame(_rows(SCOPE_SCHEMA, full), SCOPE_SCHEMA)


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("source_file", "gl_test.csv")
        r.setdefault("document_number", f"{1000000000 + i}")
        r.setdefault("item", f"{i + 1:03d}")
        full.append(r)
    return spark.createDataFrame(_rows(LEDGER_SCHEMA, full), LEDGER_SCHEMA)


def labels(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(pairs, LABEL_SCHEMA)


def account_map(spark: SparkSession, pairs: list[tuple[str, str | None]]) -> DataFrame:
    return spark.createDataFrame([(a, b, None) for a, b in pairs], MAP_SCHEMA)


def _column_letters(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rest = divmod(index - 1, 26)
        letters = chr(65 + rest) + letters
    return letters
