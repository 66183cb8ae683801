"""Text code cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closekit.schemas import THIRD_PARTY

# The month number of a file: the digits right after the last space, followed
# by 'M' ("pkg 03M.csv", "pkg 010M.csv", "scope 7M.xlsx").
MONTH_IN_NAME = " ([0-9]+)M[^ ]*$"


def empty_to_null_sql(c: str) -> str:
    """Text that is exactly '' or 'NA' becomes null; any other text stays as given."""
    return f"CASE WHEN {c} IN ('', 'NA') THEN NULL ELSE {c} END"


def month_from_filename_sql(c: str) -> str:
    """Month 1..12 written in a file name, leading zeros ignored; null when absent or out of range."""
    n = f"try_cast(nullif(regexp_extract({c}, '{MONTH_IN_NAME}', 1), '') AS INT)"
    return f"CASE WHEN {n} BETWEEN 1 AND 12 THEN {n} END"


def clean_partner_code_sql(c: str) -> str:
    """Undo float rendering of a partner code by removing every '.0', left to right."""
    return f"replace({c}, '.0', '')"


def default_partner_sql(partner: str) -> str:
    """Every 'nan' replaced by the third-party code; a null partner is the third party."""
    return f"coalesce(replace({partner}, 'nan', '{THIRD_PARTY}'), '{THIRD_PARTY}')"


def month_from_filename(c: str) -> Column:
    return F.expr(month_from_filename_sql(c))


def clean_partner_code(c: str) -> Column:
    return F.expr(clean_partner_code_sql(c))


def default_partner(c: str) -> Column:
    return F.expr(default_partner_sql(c))
