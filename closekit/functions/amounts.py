"""Ledger amounts written as text with thousands commas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SQL = "DECIMAL(38, 6)"

# A plain decimal number once commas are gone: optional sign, digits, at most one point; outer spaces don't count.
DECIMAL_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *\\z"


def _number_text(c: str) -> str:
    return f"replace({c}, ',', '')"


def parse_amount_sql(c: str) -> str:
    """Amount text as an exact decimal; commas are thousands marks; unreadable text gives null."""
    t = _number_text(c)
    return f"CASE WHEN {t} RLIKE '{DECIMAL_NUMBER}' THEN try_cast({t} AS {MONEY_SQL}) END"


def is_bad_amount_sql(c: str) -> str:
    """A non-null amount that is not a decimal number once commas and outer spaces are gone."""
    return f"({c} IS NOT NULL AND NOT coalesce({_number_text(c)} RLIKE '{DECIMAL_NUMBER}', false))"


def round_cents_sql(c: str) -> str:
    """Round to cents, ties to the even cent, on the exact decimal value."""
    return f"CAST(bround({c}, 2) AS {MONEY_SQL})"


def parse_amount(c: str) -> Column:
    return F.expr(parse_amount_sql(c))


def is_bad_amount(c: str) -> Column:
    return F.expr(is_bad_amount_sql(c))


def round_cents(c: str) -> Column:
    return F.expr(round_cents_sql(c))
