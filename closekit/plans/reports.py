"""Review tables derived from the close's movements and ledger.

All are aggregations that shuffle once on their group key after map-side
partial aggregation; none collects rows to the driver. Where a ranking is
needed (``top_differences``) Spark inserts a per-partition group limit
before the shuffle, so only the candidates of each partition move.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL
from closekit.operators.dimensions import checked_broadcast, dedup_scope_first, label_of
from closekit.operators.ledger import with_entry_date
from closekit.operators.movements import ytd_balances
from closekit.schemas import CLOSE_KEY, LEDGER_COLUMNS, THIRD_PARTY
from closekit.workspace import new_run_folder

DIFFERENCE_KEY = [*CLOSE_KEY, "pe"]


def _sum(expr: str, name: str) -> F.Column:
    return F.expr(f"CAST(sum({expr}) AS {MONEY_SQL}) AS {name}")


def movements_by_scope_class(movements: DataFrame) -> DataFrame:
    """Movement total and row count per period, scope label and account class (first letter)."""
    return (
        movements.selectExpr("pe", "scope", "substring(ac, 1, 1) AS class", "p_amount")
        .groupBy("pe", "scope", "class")
        .agg(_sum("p_amount", "movement"), F.expr("count(*) AS keys"))
    )


def quarterly_movements(movements: DataFrame) -> DataFrame:
    """Movements summed per close key and calendar quarter of the period."""
    return (
        movements.selectExpr(*CLOSE_KEY, "quarter(pe) AS quarter", "p_amount")
        .groupBy(*CLOSE_KEY, "quarter")
        .agg(_sum("p_amount", "p_amount"))
    )


def partner_balances(clean: DataFrame) -> DataFrame:
    """YTD per (month, unit, account, partner), kind 'third_party' for S9999 else 'intercompany'."""
    return (
        clean.groupBy("month", "ru", "ac", "t1")
        .agg(_sum("coalesce(p_amount, 0)", "ytd"))
        .selectExpr(
            "month", "ru", "ac", "t1", "ytd",
            f"CASE WHEN t1 = '{THIRD_PARTY}' THEN 'third_party' ELSE 'intercompany' END AS kind",
        )
    )


def ledger_by_partner_method(enriched: DataFrame) -> DataFrame:
    """Line count and amount per posting month, unit and partner consolidation method."""
    return (
        enriched.selectExpr("trunc(pe, 'MM') AS period", "ru", "t1_method", "p_amount")
        .groupBy("period", "ru", "t1_method")
        .agg(F.expr("count(*) AS lines"), _sum("p_amount", "amount"))
    )


def month_grain(enriched: DataFrame) -> DataFrame:
    """Enriched lines with ``pe`` moved to the first day of its month."""
    return enriched.withColumn("pe", F.expr("trunc(pe, 'MM')"))


def reconciliation_summary(movements: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per unit and month: package movement, mapped and unmapped ledger totals, difference."""
    zero = f"CAST(0 AS {MONEY_SQL})"
    pk = movements.selectExpr("ru", "trunc(pe, 'MM') AS period", "p_amount AS package",
                              f"{zero} AS ledger", f"{zero} AS unmapped")
    gl = enriched.selectExpr(
        "ru", "trunc(pe, 'MM') AS period", f"{zero} AS package",
        f"CASE WHEN ac IS NOT NULL THEN coalesce(p_amount, 0) ELSE 0 END AS ledger",
        f"CASE WHEN ac IS NULL THEN coalesce(p_amount, 0) ELSE 0 END AS unmapped",
    )
    return (
        pk.unionByName(gl)
        .groupBy("ru", "period")
        .agg(_sum("package", "package"), _sum("ledger", "ledger"), _sum("unmapped", "unmapped"))
        .selectExpr("*", f"CAST(package - ledger AS {MONEY_SQL}) AS difference")
    )


def reconcile_totals(movements: DataFrame, enriched: DataFrame, differences: DataFrame) -> DataFrame:
    """Per period: package, ledger, unmapped and difference totals; sap + differences = package + unmapped."""
    zero = f"CAST(0 AS {MONEY_SQL})"
    cols = ["package", "sap", "unmapped", "differences"]

    def side(df: DataFrame, values: dict[str, str]) -> DataFrame:
        return df.selectExpr("trunc(pe, 'MM') AS period",
                             *[f"CAST({values.get(c, zero)} AS {MONEY_SQL}) AS {c}" for c in cols])

    stacked = (
        side(movements, {"package": "coalesce(p_amount, 0)"})
        .unionByName(side(enriched, {
            "sap": "coalesce(p_amount, 0)",
            "unmapped": "CASE WHEN ac IS NULL THEN coalesce(p_amount, 0) ELSE 0 END",
        }))
        .unionByName(side(differences, {"differences": "coalesce(p_amount, 0)"}))
    )
    return stacked.groupBy("period").agg(*[_sum(c, c) for c in cols])


def top_differences(differences: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest absolute differences per period, ranked 1..top, ties by key codes."""
    order = "abs(p_amount) DESC, ru, ac, fl, au, t1, scope"
    ranked = differences.selectExpr("*", f"row_number() OVER (PARTITION BY pe ORDER BY {order}) AS rank")
    return ranked.where(f"rank <= {top}").selectExpr(
        "pe", "CAST(rank AS INT) AS rank", *CLOSE_KEY, "p_amount"
    )


def late_postings(parsed: DataFrame, year: int) -> DataFrame:
    """Lines posted outside the year ('other_year') or entered after their posting month closed."""
    kind = (
        f"CASE WHEN year(pe) <> {year} THEN 'other_year' "
        "WHEN entry > last_day(pe) THEN 'late_entry' END"
    )
    lines = parsed.where("pe IS NOT NULL").select(
        "source_file", "document_number", "item", "company_code", "pe", "entry_date"
    )
    return (
        with_entry_date(lines)
        .selectExpr("source_file", "document_number", "item", "company_code", "pe", "entry", f"{kind} AS kind")
        .where("kind IS NOT NULL")
    )


def posting_lag(parsed: DataFrame) -> DataFrame:
    """Per company and posting month: lines, lines entered after month end, longest delay in days."""
    return (
        with_entry_date(parsed.select("company_code", "pe", "entry_date"))
        .where("pe IS NOT NULL AND entry IS NOT NULL")
        .groupBy("company_code", F.expr("trunc(pe, 'MM') AS period"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(entry > last_day(pe)) AS late_lines"),
            F.expr("CAST(max(datediff(entry, pe)) AS INT) AS max_lag_days"),
        )
    )


def ledger_duplicate_lines(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows (all columns equal, nulls equal) that appear two or more times.

    Grouping by all columns would shuffle the whole ledger. Instead, rows
    are first counted by a 64-bit hash of all columns: that shuffle moves a
    hash and a count per distinct row, after map-side combining. Only rows
    whose hash occurs twice or more can be duplicates; they are picked out
    by a broadcast semi-join when that candidate set is proven small
    (otherwise by a shuffle semi-join on the hash), and grouped exactly, so
    hash collisions never merge different rows.
    """
    cols = [*LEDGER_COLUMNS, "source_file"]
    # Spark's hash skips nulls, so rows that differ only in where their nulls
    # are can share a hash; the exact grouping below tells them apart.
    row_hash = "xxhash64(" + ", ".join(cols) + ")"
    hashed = ledger.selectExpr("*", f"{row_hash} AS _row_hash")
    repeated = (
        hashed.groupBy("_row_hash").agg(F.expr("count(*) AS _n")).where("_n >= 2").select("_row_hash")
    )
    # Written once to the shared folder, so the size check and the broadcast
    # read the small hash set instead of hashing the ledger again.
    staged = new_run_folder(ledger.sparkSession, "repeated-rows")
    repeated.write.parquet(staged)
    repeated = ledger.sparkSession.read.parquet(staged)
    candidates = hashed.join(checked_broadcast(repeated), "_row_hash", "left_semi")
    return (
        candidates.groupBy(*cols)
        .agg(F.expr("count(*) AS copies"))
        .where("copies >= 2")
        .select("source_file", "company_code", "document_number", "item", "amount_local", "copies")
    )


def reversed_documents(parsed: DataFrame) -> DataFrame:
    """Pairs of one company's documents that name each other in ``reversed_with``.

    ``document`` is the lower number (text order), ``reversal`` the higher;
    the amounts are the documents' summed local amounts (unreadable as 0).
    """
    links = (
        parsed.where("reversed_with IS NOT NULL")
        .selectExpr("company_code", "document_number AS doc", "reversed_with AS other")
        .distinct()
    )
    back = links.selectExpr("company_code AS b_company", "doc AS b_doc", "other AS b_other")
    pairs = links.join(
        back, F.expr("company_code = b_company AND doc = b_other AND other = b_doc AND doc < other")
    ).selectExpr("company_code", "doc AS document", "other AS reversal")
    amounts = parsed.groupBy("company_code", "document_number").agg(
        _sum("coalesce(amount_local_value, 0)", "amount")
    )
    first = amounts.selectExpr("company_code AS c1", "document_number AS d1", "amount")
    second = amounts.selectExpr("company_code AS c2", "document_number AS d2", "amount AS reversal_amount")
    return (
        pairs.join(first, F.expr("company_code = c1 AND document = d1"))
        .join(second, F.expr("company_code = c2 AND reversal = d2"))
        .selectExpr("company_code", "document", "reversal", "amount", "reversal_amount",
                    f"CAST(amount + reversal_amount AS {MONEY_SQL}) AS net")
    )


def approx_distinct_documents(parsed: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct documents per company and posting month (a HyperLogLog sketch)."""
    return (
        parsed.where("pe IS NOT NULL")
        .groupBy("company_code", F.expr("trunc(pe, 'MM') AS period"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("document_number", precision)).cast("double").alias("documents"))
    )


def approx_amount_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of absolute local amounts per GL account, with the exact count."""
    q = f"percentile_approx(abs(amount_local_value), array(0.5, 0.9, 0.99), {accuracy})"
    return (
        parsed.where("amount_local_value IS NOT NULL")
        .groupBy("gl_account")
        .agg(F.expr("count(*) AS lines"), F.expr(f"{q} AS q"))
        .selectExpr("gl_account", "lines", "CAST(q[0] AS DOUBLE) AS p50",
                    "CAST(q[1] AS DOUBLE) AS p90", "CAST(q[2] AS DOUBLE) AS p99")
    )


def scope_changes(scopes: DataFrame, labels: DataFrame, last_month: int = 12) -> DataFrame:
    """Units whose first-listed scope label differs from the previous month's."""
    first = label_of(dedup_scope_first(scopes).where("month IS NOT NULL"), labels)
    cur = first.selectExpr("unit_code", "month", "label AS new_label")
    prev = first.selectExpr("unit_code AS p_unit", "month AS p_month", "label AS old_label")
    return (
        cur.where(f"month BETWEEN 2 AND {last_month}")
        .join(prev, F.expr("unit_code = p_unit AND month = p_month + 1"))
        .where("old_label <> new_label")
        .select("unit_code", "month", "old_label", "new_label")
    )


def movement_ytd_check(scoped: DataFrame, movements: DataFrame, last_month: int = 12) -> DataFrame:
    """Per unit and month 2..last: YTD total, movements booked through the month, and the gap."""
    ytd = (
        ytd_balances(scoped, CLOSE_KEY)
        .where(f"month BETWEEN 2 AND {last_month}")
        .groupBy("ru", "month")
        .agg(_sum("ytd", "ytd"))
    )
    monthly = (
        movements.selectExpr("ru", "month(pe) AS m", "p_amount")
        .where(f"m BETWEEN 2 AND {last_month}")
        .groupBy("ru", "m")
        .agg(_sum("p_amount", "moved"))
    )
    # Each month's movement counts in every later month up to the last one.
    moved = (
        monthly.selectExpr("ru", f"explode(sequence(m, {last_month})) AS month", "moved")
        .groupBy("ru", "month")
        .agg(_sum("moved", "moved"))
    )
    zero = f"CAST(0 AS {MONEY_SQL})"
    return (
        ytd.join(moved, ["ru", "month"], "full")
        .selectExpr("ru", "month", f"coalesce(ytd, {zero}) AS ytd", f"coalesce(moved, {zero}) AS moved")
        .selectExpr("*", f"CAST(ytd - moved AS {MONEY_SQL}) AS gap")
    )


def unbalanced_documents(parsed: DataFrame) -> DataFrame:
    """Documents of a company whose lines do not sum to zero in local currency.

    Lines with an unreadable or null amount count 0 in the sum and are
    counted in ``unreadable_lines``; a document whose lines are all
    unreadable also shows here with balance 0. Grouping by document spreads
    a hot company over all partitions.
    """
    return (
        parsed.groupBy("company_code", "document_number")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(amount_local_value IS NULL) AS unreadable_lines"),
            _sum("coalesce(amount_local_value, 0)", "balance"),
        )
        .where("balance <> 0 OR unreadable_lines > 0")
    )


def intercompany_mismatches(clean: DataFrame) -> DataFrame:
    """Per month and pair of group units, their positions with each other and what fails to eliminate.

    Packages report assets and liabilities alike as positive; cleaning
    turned the signs of the latter, so a receivable of unit A on
    partner B and the payable of B on partner A (likewise revenue and
    expense) sum to zero. The net of both sides is what the intercompany
    elimination would leave. Third-party residuals (S9999) are not
    intercompany. One row per unordered pair present on either side, with
    ``unit_a`` the lower code; a unit reporting on itself is a pair of one.
    """
    lines = clean.where(f"t1 <> '{THIRD_PARTY}' AND t1 IS NOT NULL AND ru IS NOT NULL").selectExpr(
        "month", "least(ru, t1) AS unit_a", "greatest(ru, t1) AS unit_b",
        "CASE WHEN ru <= t1 THEN coalesce(p_amount, 0) ELSE 0 END AS a_side",
        "CASE WHEN ru > t1 THEN coalesce(p_amount, 0) ELSE 0 END AS b_side",
    )
    return (
        lines.groupBy("month", "unit_a", "unit_b")
        .agg(_sum("a_side", "a_on_b"), _sum("b_side", "b_on_a"))
        .selectExpr("month", "unit_a", "unit_b", "a_on_b", "b_on_a",
                    f"CAST(a_on_b + b_on_a AS {MONEY_SQL}) AS unmatched")
    )


def one_sided_reversals(lines: DataFrame) -> DataFrame:
    """Ledger lines that name a document of their company which doesn't name theirs back.

    ``found`` tells whether the company has the named document. A line that
    names its own document is listed as not found. The documents and their
    links are distinct lists, so the lines themselves are never multiplied.
    """
    keys = ["company_code", "document_number"]
    named = F.col("reversed_with")
    back = lines.where(named.isNotNull() & (named != F.col("document_number"))).select(
        "company_code", F.col("document_number").alias("reversed_with"), named.alias("document_number")
    )
    documents = lines.select(*keys).distinct().select(
        "company_code", F.col("document_number").alias("reversed_with"), F.lit(True).alias("exists")
    )
    return (
        lines.where(named.isNotNull())
        .join(back.distinct(), [*keys, "reversed_with"], "left_anti")
        .join(documents, ["company_code", "reversed_with"], "left")
        .select(
            "source_file", *keys, "item", "reversed_with", "amount_local",
            (F.coalesce("exists", F.lit(False)) & (named != F.col("document_number"))).alias("found"),
        )
    )


def scope_method_changes(scopes: dict[int, DataFrame]) -> DataFrame:
    """Units whose method or ownership figures differ from the month before, across years.

    ``scopes`` holds each year's scanned scope lines. Only a unit's first
    line of a month counts; months on either side of a gap are not compared.
    """
    figures = ["method", "conso_pct", "ownership_pct", "financial_pct"]
    first = [
        dedup_scope_first(lines).where("month IS NOT NULL").selectExpr("unit_code", f"make_date({year}, month, 1) AS pe", *figures)
        for year, lines in scopes.items()
    ]
    listed = reduce(DataFrame.unionByName, first)
    before = listed.selectExpr("unit_code", "CAST(add_months(pe, 1) AS DATE) AS pe", *(f"{c} AS old_{c}" for c in figures))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in figures))
    both = [x for c in figures for x in (F.col(f"old_{c}"), F.col(c).alias(f"new_{c}"))]
    return listed.join(before, ["unit_code", "pe"]).where(~same).select("unit_code", "pe", *both)
