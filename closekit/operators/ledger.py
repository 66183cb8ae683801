"""Operators on general-ledger line items.

All of them are narrow (no shuffle); the account-map and scope joins
broadcast the small dimension, so the ledger, the largest table, is read
once and never shuffled by the enrichment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from closekit.functions.amounts import is_bad_amount_sql, parse_amount_sql
from closekit.functions.codes import clean_partner_code_sql, default_partner_sql
from closekit.functions.dates import is_bad_posting_date_sql, parse_posting_date_sql, parse_slash_date_sql
from closekit.schemas import (
    LEDGER_AMOUNTS,
    LEDGER_AUDIT_ID,
    LEDGER_COLUMNS,
    OPTIONAL_LEDGER_COLUMNS,
    RESULT_FLOW,
)

CHECKED_COLUMNS = ["posting_date", *LEDGER_AMOUNTS]


def conform_ledger(df: DataFrame) -> DataFrame:
    """The 32 ledger columns as text (plus ``source_file`` when present).

    Optional columns turn null, or absent, into ''. A missing required
    column is an error.
    """
    missing = [c for c in LEDGER_COLUMNS if c not in df.columns and c not in OPTIONAL_LEDGER_COLUMNS]
    if missing:
        raise ValueError(f"ledger lacks required columns: {missing}")
    exprs = []
    for c in LEDGER_COLUMNS:
        if c not in df.columns:
            exprs.append(f"'' AS {c}")
        elif c in OPTIONAL_LEDGER_COLUMNS:
            exprs.append(f"coalesce(CAST({c} AS STRING), '') AS {c}")
        else:
            exprs.append(f"CAST({c} AS STRING) AS {c}")
    return df.selectExpr(*exprs, *(["source_file"] if "source_file" in df.columns else []))


def bad_value_sql(column: str) -> str:
    return is_bad_posting_date_sql(column) if column == "posting_date" else is_bad_amount_sql(column)


def any_bad_value_sql() -> str:
    """True when the posting date or one of the amounts cannot be read."""
    return "(" + " OR ".join(bad_value_sql(c) for c in CHECKED_COLUMNS) + ")"


def with_parsed_values(df: DataFrame, amounts: Sequence[str] = LEDGER_AMOUNTS) -> DataFrame:
    """Add ``pe`` (posting date), the parsed ``amounts`` (all three by default), ``bad`` and ``month`` (of ``pe``).

    The parse runs once per line: the parsed values come out of a generator,
    and Catalyst does not copy a generator's output expressions into the
    filters and joins that use them, as it would for plain projections.
    Nor does it leave out those that nothing uses, so name the amounts where one is enough.
    ``bad`` marks a non-null date or named amount that cannot be read.
    """
    fields = ", ".join(
        [f"'pe', {parse_posting_date_sql('posting_date')}"]
        + [f"'{c}_value', {parse_amount_sql(c)}" for c in amounts]
    )
    parsed = df.selectExpr("*", f"inline(array(named_struct({fields})))")
    bad_amounts = [f"({c}_value IS NULL AND {is_bad_amount_sql(c)})" for c in amounts]
    bad = " OR ".join(["(posting_date IS NOT NULL AND pe IS NULL)", *bad_amounts])
    return parsed.selectExpr("*", f"({bad}) AS bad", "month(pe) AS month")


def with_entry_date(df: DataFrame) -> DataFrame:
    """Add ``entry``: the entry date read as yyyy/M/d (null if unreadable), parsed once per line."""
    return df.selectExpr("*", f"inline(array(named_struct('entry', {parse_slash_date_sql('entry_date')})))")


def bad_values(df: DataFrame) -> DataFrame:
    """One row per unreadable value: source_file, document_number, item, column, value."""
    checks = ", ".join(
        f"named_struct('column', '{c}', 'value', {c}, 'is_bad', {bad_value_sql(c)})" for c in CHECKED_COLUMNS
    )
    return (
        df.selectExpr("source_file", "document_number", "item", f"inline(array({checks}))")
        .where("is_bad")
        .drop("is_bad")
    )


def quarantine(df: DataFrame) -> DataFrame:
    """Lines that cannot be read, with their file name and the first unreadable column as reason."""
    reason = "coalesce(" + ", ".join(
        f"CASE WHEN {bad_value_sql(c)} THEN 'unreadable {c}' END" for c in CHECKED_COLUMNS
    ) + ")"
    return df.where(any_bad_value_sql()).selectExpr("*", f"{reason} AS reason")


def filter_month_cutoff(df: DataFrame, max_months: int, date_col: str = "pe") -> DataFrame:
    """Keep lines posted in months 1..max_months of any year; null dates drop."""
    return df.where(f"month({date_col}) BETWEEN 1 AND {max_months}")


def project_ledger(df: DataFrame) -> DataFrame:
    """Close layout of parsed ledger lines: ru, t1, pe, p_amount with the fixed audit id and flow."""
    return df.selectExpr(
        "source_file", "document_number", "item", "company_code AS ru", "trading_partner AS t1",
        "pe", "amount_local_value AS p_amount", "gl_account", "order_no",
        f"'{LEDGER_AUDIT_ID}' AS au", f"'{RESULT_FLOW}' AS fl",
    )


def with_partner(df: DataFrame) -> DataFrame:
    """Add ``partner`` (float rendering undone) and ``t1`` (the third party by default)."""
    return df.selectExpr("*", f"{clean_partner_code_sql('trading_partner')} AS partner").selectExpr(
        "*", f"{default_partner_sql('partner')} AS t1"
    )
