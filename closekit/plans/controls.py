"""Audit and control tables of the close.

They count what the close reads, keeps, fans out and drops, so a reviewer
can tie the outputs to the inputs. Every table is one or a few aggregations
with map-side partial aggregation; distinct counts use Spark's built-in
distinct aggregation, and lookups against the small dimensions broadcast
them after a bounded size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL
from closekit.operators.dimensions import checked_broadcast


def _sum(expr: str, name: str) -> F.Column:
    return F.expr(f"CAST(sum({expr}) AS {MONEY_SQL}) AS {name}")


def control_totals_packages(scanned: DataFrame, clean: DataFrame, scoped: DataFrame) -> DataFrame:
    """Per month read: rows read, rows and amount after cleaning, rows after the scope join."""
    zero = f"CAST(0 AS {MONEY_SQL})"
    counts = (
        scanned.selectExpr("month", "1 AS r", "0 AS c", f"{zero} AS a", "0 AS s")
        .unionByName(clean.selectExpr("month", "0 AS r", "1 AS c",
                                      f"CAST(coalesce(p_amount, 0) AS {MONEY_SQL}) AS a", "0 AS s"))
        .unionByName(scoped.selectExpr("month", "0 AS r", "0 AS c", f"{zero} AS a", "1 AS s"))
    )
    return (
        counts.groupBy("month")
        .agg(F.expr("CAST(sum(r) AS BIGINT) AS rows_read"), F.expr("CAST(sum(c) AS BIGINT) AS rows_clean"),
             _sum("a", "amount_clean"), F.expr("CAST(sum(s) AS BIGINT) AS rows_scoped"))
        .where("rows_read > 0")
    )


def mapping_counts(account_map: DataFrame) -> DataFrame:
    """Number of account-map rows per local account."""
    return account_map.groupBy("gl_account").agg(F.expr("count(*) AS mappings"))


def control_totals_ledger(parsed: DataFrame, account_map: DataFrame) -> DataFrame:
    """Per posting month of readable lines: lines, companies, orders, amount, rows after the account map."""
    fan = checked_broadcast(mapping_counts(account_map).selectExpr("gl_account AS _gl", "mappings"))
    lines = parsed.where("pe IS NOT NULL AND amount_local_value IS NOT NULL")
    return (
        lines.join(fan, F.expr("gl_account = _gl"), "left")
        .groupBy(F.expr("trunc(pe, 'MM') AS period"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(DISTINCT company_code) AS companies"),
            F.expr("count(DISTINCT order_no) AS orders"),
            _sum("amount_local_value", "amount"),
            F.expr("CAST(sum(coalesce(mappings, 1)) AS BIGINT) AS rows_mapped"),
        )
    )


def unmapped_ledger_accounts(parsed: DataFrame, account_map: DataFrame) -> DataFrame:
    """Local accounts of readable lines with no mapping to a consolidation account."""
    mapped = checked_broadcast(
        account_map.where("ac IS NOT NULL").selectExpr("gl_account AS _gl").distinct()
    )
    return (
        parsed.where("pe IS NOT NULL AND amount_local_value IS NOT NULL")
        .join(mapped, F.expr("gl_account = _gl"), "left_anti")
        .groupBy("gl_account")
        .agg(F.expr("count(*) AS lines"), F.expr("count(DISTINCT company_code) AS companies"),
             _sum("amount_local_value", "amount"))
    )


def duplicate_account_mappings(account_map_raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Local accounts mapped more than once, with their targets and the ledger lines they multiply."""
    dups = (
        account_map_raw.groupBy("sap_local")
        .agg(F.expr("count(*) AS mappings"), F.expr("count(DISTINCT sap_cons) AS targets"))
        .where("mappings >= 2")
    )
    small = checked_broadcast(dups.select(F.col("sap_local").alias("_acct")))
    lines = (
        ledger.select("gl_account")
        .join(small, F.expr("gl_account = _acct"))
        .groupBy("gl_account")
        .agg(F.expr("count(*) AS ledger_lines"))
    )
    return (
        dups.join(lines, F.expr("sap_local = gl_account"), "left")
        .selectExpr("sap_local", "mappings", "targets", "coalesce(ledger_lines, 0) AS ledger_lines")
    )


def dropped_rows_audit(parsed: DataFrame, enriched: DataFrame, clean: DataFrame, year: int) -> DataFrame:
    """Rows the close drops or leaves unreconciled, by reason (0 when none)."""
    def reasons(df: DataFrame, counts: dict[str, str]) -> DataFrame:
        totals = df.agg(*[F.expr(f"CAST(count_if({c}) AS BIGINT) AS {r}") for r, c in counts.items()])
        stack = ", ".join(f"'{r}', {r}" for r in counts)
        return totals.selectExpr(f"stack({len(counts)}, {stack}) AS (reason, rows)")

    return (
        reasons(parsed, {
            "ledger_null_date": "posting_date IS NULL",
            "ledger_unreadable": "bad",
            "ledger_other_year": f"pe IS NOT NULL AND year(pe) <> {year}",
        })
        .unionByName(reasons(enriched, {"ledger_unmapped": "ac IS NULL"}))
        .unionByName(reasons(clean, {"package_null_audit": "au IS NULL"}))
    )


def missing_scope_units(clean: DataFrame, parsed: DataFrame, scopes: DataFrame) -> DataFrame:
    """Units reporting (packages) or posting (ledger) in a month with no scope row that month."""
    listed = checked_broadcast(
        scopes.selectExpr("month AS _month", "unit_code AS _unit").distinct()
    )
    package = clean.groupBy("month", F.col("ru").alias("unit")).agg(F.expr("count(*) AS rows"))
    ledger = (
        parsed.where("pe IS NOT NULL")
        .groupBy(F.expr("month(pe) AS month"), F.col("company_code").alias("unit"))
        .agg(F.expr("count(*) AS rows"))
    )
    sides = package.selectExpr("month", "unit", "'package' AS side", "rows").unionByName(
        ledger.selectExpr("month", "unit", "'ledger' AS side", "rows")
    )
    return sides.join(listed, F.expr("month = _month AND unit = _unit"), "left_anti").select(
        "month", "unit", "side", "rows"
    )


def control_totals(packages_totals: DataFrame, ledger_totals: DataFrame, year: int) -> DataFrame:
    """Package and ledger control totals side by side per period (first day of the month).

    Package months are periods of the reporting year; ledger periods are
    posting months of any year. A period present on one side only has nulls
    for the other side's figures.
    """
    pk = packages_totals.selectExpr(
        f"make_date({year}, month, 1) AS period", "rows_read", "rows_clean", "amount_clean", "rows_scoped"
    )
    gl = ledger_totals.selectExpr(
        "period AS _period", "lines AS ledger_lines", "companies AS ledger_companies",
        "orders AS ledger_orders", "amount AS ledger_amount", "rows_mapped AS ledger_rows_mapped",
    )
    return pk.join(gl, F.expr("period = _period"), "full").selectExpr(
        "coalesce(period, _period) AS period", "rows_read", "rows_clean", "amount_clean", "rows_scoped",
        "ledger_lines", "ledger_companies", "ledger_orders", "ledger_amount", "ledger_rows_mapped",
    )


def package_ledger_coverage(clean: DataFrame, parsed: DataFrame, year: int) -> DataFrame:
    """Per month of the year, units with package rows but no ledger lines, or the other way round.

    Package side: cleaned package rows of the month. Ledger side: lines with
    a readable posting date in that month of the reporting year. Both sides
    are counted per (month, unit) first, so the full join compares one row
    per unit and month.
    """
    package = (
        clean.where("month IS NOT NULL AND ru IS NOT NULL")
        .groupBy("month", F.col("ru").alias("unit"))
        .agg(F.expr("count(*) AS package_rows"))
    )
    ledger = (
        parsed.where(f"year(pe) = {year}")
        .groupBy(F.expr("month(pe) AS l_month"), F.col("company_code").alias("l_unit"))
        .agg(F.expr("count(*) AS ledger_lines"))
    )
    return (
        package.join(ledger, F.expr("month = l_month AND unit = l_unit"), "full")
        .where("package_rows IS NULL OR ledger_lines IS NULL")
        .selectExpr(
            "coalesce(month, l_month) AS month", "coalesce(unit, l_unit) AS unit",
            "coalesce(package_rows, 0) AS package_rows", "coalesce(ledger_lines, 0) AS ledger_lines",
        )
    )
