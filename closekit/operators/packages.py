"""Filters and projections of YTD package lines.

Input is a scanned package frame (see ``closekit.sources.scan_packages``):
``month``, the ``d_*`` text columns and ``p_amount``. Null handling is
explicit: a null account, flow or unit never passes a prefix filter, and a
null partner is the blank-partner total, which the third-party filter keeps.
All operators are narrow: no shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL
from closekit.functions.dates import period_start_sql
from closekit.schemas import (
    ACCOUNT_CLASSES,
    EXCLUDED_ACCOUNT,
    EXCLUDED_FLOW_FAMILIES,
    GROUP_UNIT_PREFIX,
    NEGATED_CLASSES,
    PACKAGE_DIMENSIONS,
    RESULT_FLOW,
    RESULT_SOURCE_FLOW,
    THIRD_PARTY,
)


def starts_with_any_sql(c: str, prefixes) -> str:
    """True when c starts with one of the prefixes (case sensitive); false for null."""
    tests = " OR ".join(f"startswith({c}, '{p}')" for p in prefixes)
    return f"coalesce({tests}, false)"


def total_row_sql(dimensions=PACKAGE_DIMENSIONS) -> str:
    return " AND ".join(f"{d} IS NULL" for d in dimensions) if dimensions else "true"


def account_class_sql(classes=ACCOUNT_CLASSES) -> str:
    return starts_with_any_sql("d_ac", classes)


def reported_flow_sql(excluded=EXCLUDED_FLOW_FAMILIES) -> str:
    return f"(coalesce(startswith(d_fl, 'F'), false) AND NOT {starts_with_any_sql('d_fl', excluded)})"


def not_third_party_sql(third_party=THIRD_PARTY) -> str:
    return f"NOT (d_t1 <=> '{third_party}')"


def account_flow_allowed_sql() -> str:
    """Not one of the excluded account and flow combinations; null parts are excluded."""
    excluded = (
        f"(d_ac = '{EXCLUDED_ACCOUNT}' AND d_fl = '{RESULT_FLOW}')"
        f" OR (NOT startswith(d_ac, 'R') AND d_fl = '{RESULT_SOURCE_FLOW}')"
        f" OR (startswith(d_ac, 'R') AND d_fl <> '{RESULT_SOURCE_FLOW}')"
    )
    return f"NOT coalesce({excluded}, true)"


def group_unit_sql(prefix=GROUP_UNIT_PREFIX) -> str:
    return f"coalesce(startswith(d_ru, '{prefix}'), false)"


def filter_total_rows(df: DataFrame, dimensions=PACKAGE_DIMENSIONS) -> DataFrame:
    """Keep consolidation totals: rows with none of the analysis dimensions set."""
    return df.where(total_row_sql(dimensions))


def filter_account_class(df: DataFrame, classes=ACCOUNT_CLASSES) -> DataFrame:
    """Keep asset, liability and result accounts (d_ac starting with A, P or R)."""
    return df.where(account_class_sql(classes))


def filter_flows(df: DataFrame, excluded=EXCLUDED_FLOW_FAMILIES) -> DataFrame:
    """Keep reported flows: codes starting with F, except the excluded families."""
    return df.where(reported_flow_sql(excluded))


def drop_reported_third_party(df: DataFrame, third_party=THIRD_PARTY) -> DataFrame:
    """Drop lines reported on the third-party partner; blank-partner totals stay."""
    return df.where(not_third_party_sql(third_party))


def filter_account_flow_rules(df: DataFrame) -> DataFrame:
    """Drop P8800000 with F10, non-result accounts with F99 and result accounts off F99."""
    return df.where(account_flow_allowed_sql())


def filter_unit_prefix(df: DataFrame, prefix=GROUP_UNIT_PREFIX) -> DataFrame:
    """Keep group reporting units, whose codes start with the prefix."""
    return df.where(group_unit_sql(prefix))


def drop_zero_amounts(df: DataFrame, amount: str = "p_amount") -> DataFrame:
    """Drop rows whose amount is exactly zero; null amounts stay."""
    return df.where(f"NOT ({amount} <=> 0)")


def normalize_signs(df: DataFrame, classes=NEGATED_CLASSES) -> DataFrame:
    """Negate amounts of liability and result accounts."""
    flip = starts_with_any_sql("d_ac", classes)
    return df.withColumn("p_amount", F.expr(f"CASE WHEN {flip} THEN -p_amount ELSE p_amount END"))


def recode_result_flow(df: DataFrame) -> DataFrame:
    """Result accounts report on the single result flow F10."""
    is_result = starts_with_any_sql("d_ac", ["R"])
    return df.withColumn("d_fl", F.expr(f"CASE WHEN {is_result} THEN '{RESULT_FLOW}' ELSE d_fl END"))


def project_package(df: DataFrame) -> DataFrame:
    """Close layout: month, ru, ac, fl, au, t1 and the amount; no aggregation."""
    return df.selectExpr(
        "month", "d_ru AS ru", "d_ac AS ac", "d_fl AS fl", "d_au AS au", "d_t1 AS t1",
        f"CAST(p_amount AS {MONEY_SQL}) AS p_amount",
    )


def zero_opening_period(df: DataFrame, year: int, zeroed_period: date | None) -> DataFrame:
    """Stamp ``pe`` (first day of the month in the year) and zero the opening period's amounts."""
    pe = period_start_sql(year, "month")
    if zeroed_period is None:
        return df.withColumn("pe", F.expr(pe))
    zero = f"{pe} = DATE'{zeroed_period.isoformat()}'"
    return df.withColumns({
        "p_amount": F.expr(f"CAST(CASE WHEN {zero} THEN 0 ELSE p_amount END AS {MONEY_SQL})"),
        "pe": F.expr(pe),
    })


def package_total_filter_sql() -> str:
    """All row filters of the close on scanned package lines, as one predicate."""
    return " AND ".join([
        total_row_sql(), account_class_sql(), reported_flow_sql(), not_third_party_sql(),
        group_unit_sql(), account_flow_allowed_sql(),
    ])


def pushable_total_filter(raw: DataFrame) -> DataFrame:
    """The prefix rules of the close stated on the raw package columns, before empty tokens are read.

    Neither '' nor 'NA' starts with a kept prefix, so a raw line failing one
    of these can never pass the close's filters. Stated on the file's own
    columns, they reach the Parquet scan as pushed filters and let it skip
    row groups; the full filters still run after the scan.
    """
    classes = " OR ".join(f"startswith(d_ac, '{c}')" for c in ACCOUNT_CLASSES)
    return raw.where(
        f"startswith(d_ru, '{GROUP_UNIT_PREFIX}') AND startswith(d_fl, 'F') AND ({classes})"
    )


def select_package_totals(df: DataFrame) -> DataFrame:
    """Apply every row filter of the close (one predicate, evaluated in one pass)."""
    return df.where(package_total_filter_sql())
