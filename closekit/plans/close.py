"""The close: package movements, ledger enrichment and reconciliation.

* ``clean_package``: keep consolidation totals, normalise signs and flows,
  replace blank-partner totals by third-party residual rows.
* ``monthly_movements``: YTD packages of all months → monthly movements per
  close key, in one plan with one shuffle for the residual and one for the
  movements, whatever the number of months.
* ``enrich_ledger``: clean GL lines, map accounts, add the company's and the
  partner's scope attributes of the posting month; broadcast joins only.
* ``ledger_differences`` and ``reconcile``: the balancing rows that lead
  from the ledger to the package figures, stacked under the ledger lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL, round_cents_sql
from closekit.functions.dates import period_start_sql
from closekit.operators.dimensions import (
    fits_broadcast,
    join_account_map,
    join_package_scope,
    join_partner_method,
    join_unit_attributes,
    unit_attributes,
)
from closekit.operators.ledger import (
    conform_ledger,
    filter_month_cutoff,
    quarantine,
    with_parsed_values,
    with_partner,
)
from closekit.operators.movements import ytd_to_monthly
from closekit.operators.packages import (
    drop_zero_amounts,
    normalize_signs,
    project_package,
    recode_result_flow,
    select_package_totals,
    zero_opening_period,
)
from closekit.operators.residual import third_party_residual
from closekit.schemas import (
    CLOSE_KEY,
    ENRICHED_COLUMNS,
    LEDGER_AUDIT_ID,
    MOVEMENT_COLUMNS,
    OTHER_LABEL,
    RESULT_FLOW,
)

DEFAULT_YEAR = 2020
DIFFERENCE_KEY = [*CLOSE_KEY, "pe"]


# The opening period, whose YTD is zeroed before it serves as a baseline. January of other years counts in full.
OPENING_PERIOD = date(2020, 1, 1)


def clean_package(packages: DataFrame) -> DataFrame:
    """Cleaned package rows: month, ru, ac, fl, au, t1, p_amount.

    ``packages`` is a scanned package frame. Filters, sign and flow fixes,
    then the third-party residual replaces the blank-partner totals; rows
    with a zero amount drop.
    """
    kept = (
        select_package_totals(packages)
        .transform(normalize_signs)
        .transform(recode_result_flow)
    )
    return third_party_residual(kept).transform(drop_zero_amounts).transform(project_package)


def scoped_packages(
    packages: DataFrame, scopes: DataFrame, labels: DataFrame, max_months: int = 12, small: bool | None = None
) -> DataFrame:
    """Clean package rows of months 1..max_months with the month's scope label.

    ``small`` states that scopes and labels are proven small enough to
    broadcast; when None they are counted.
    """
    clean = clean_package(packages).where(f"month BETWEEN 1 AND {max_months}")
    small = dimensions_fit(scopes, labels) if small is None else small
    return join_package_scope(clean, scopes, labels, small)


def dimensions_fit(*tables: DataFrame) -> bool:
    """True when every dimension table is small enough to broadcast.

    Lookups derived from them (first scope row per unit, labels by scope
    name) have at most as many rows, so one bounded count per table proves
    the size of every dimension a pipeline broadcasts.
    """
    return all(fits_broadcast(t) for t in tables)


def monthly_movements(
    packages: DataFrame,
    scopes: DataFrame,
    labels: DataFrame,
    year: int = DEFAULT_YEAR,
    max_months: int = 12,
    zeroed_period: date | None = None,
) -> DataFrame:
    """Monthly movements per close key and period, rounded to cents, zeros dropped.

    Y(m, k) per key k = (ru, ac, fl, au, t1, scope); rows with a null audit
    id are left out. The zeroed period (OPENING_PERIOD by default) has balance 0, so
    February's movement is its whole YTD and January books nothing.
    """
    zeroed_period = OPENING_PERIOD if zeroed_period is None else zeroed_period
    scoped = scoped_packages(packages, scopes, labels, max_months)
    stamped = zero_opening_period(scoped, year, zeroed_period)
    moves = ytd_to_monthly(stamped, CLOSE_KEY, last_month=max_months)
    rounded = moves.selectExpr(
        *CLOSE_KEY, f"{period_start_sql(year, 'month')} AS pe", f"{round_cents_sql('p_amount')} AS p_amount"
    )
    return rounded.where("p_amount <> 0").select(*MOVEMENT_COLUMNS)


def readable_ledger(ledger: DataFrame) -> DataFrame:
    """Conformed ledger lines with parsed values, before any line is dropped."""
    return with_parsed_values(conform_ledger(ledger))


def enrich_ledger(
    ledger: DataFrame,
    account_map: DataFrame,
    scopes: DataFrame,
    labels: DataFrame,
    max_months: int = 12,
) -> DataFrame:
    """Enriched ledger lines in the reconciliation layout (43 columns).

    Lines with a null posting date drop; lines with an unreadable date or
    amount go to ``ledger_quarantine`` instead. Every account-map row of the
    local account joins (repeats fan out); the posting month's first scope
    row of the company and of the partner add the unit attributes and the
    partner's method.
    """
    # A line without a posting date drops; stated on the raw column too, the
    # test reaches the Parquet scan.
    parsed = readable_ledger(ledger.where("posting_date IS NOT NULL"))
    lines = parsed.where("pe IS NOT NULL AND NOT bad")
    lines = filter_month_cutoff(lines, max_months)
    lines = join_account_map(lines, account_map)
    lines = with_partner(lines)
    small = dimensions_fit(scopes, labels)
    attrs = unit_attributes(scopes, labels, small)
    lines = join_unit_attributes(lines, attrs, unit_col="company_code", small=small)
    lines = join_partner_method(lines, attrs, partner_col="partner", small=small)
    return lines.selectExpr(*[_ENRICHED_EXPR.get(c, c) for c in ENRICHED_COLUMNS])


# How enriched columns derive from the parsed and joined ledger line.
_ENRICHED_EXPR = {
    "p_amount": "amount_local_value AS p_amount",
    "amount_doc": "amount_doc_value AS amount_doc",
    "gl_amount": "gl_amount_value AS gl_amount",
    "ru": "company_code AS ru",
    "scope": f"coalesce(scope, '{OTHER_LABEL}') AS scope",
    "au": f"'{LEDGER_AUDIT_ID}' AS au",
    "fl": f"'{RESULT_FLOW}' AS fl",
}


def ledger_quarantine(ledger: DataFrame) -> DataFrame:
    """Ledger lines with an unreadable posting date or amount, with file name and reason."""
    return quarantine(conform_ledger(ledger))


def undated_lines(ledger: DataFrame) -> DataFrame:
    """How many ledger lines the enrichment drops for want of a posting date, per file."""
    return ledger.where("posting_date IS NULL").groupBy("source_file").agg(F.count("*").alias("lines"))


def ledger_differences(movements: DataFrame, enriched: DataFrame, key=DIFFERENCE_KEY) -> DataFrame:
    """Package movement minus ledger amount per fully keyed close key; zeros stay, no rounding.

    Both sides are stacked (the ledger negated) and summed in one
    aggregation, so an absent side counts 0 without a join.
    """
    pk = movements.selectExpr(*key, f"CAST(coalesce(p_amount, 0) AS {MONEY_SQL}) AS x")
    gl = enriched.selectExpr(*key, f"CAST(-coalesce(p_amount, 0) AS {MONEY_SQL}) AS x")
    return (
        pk.unionByName(gl)
        .where(" AND ".join(f"{k} IS NOT NULL" for k in key))
        .groupBy(*key)
        .agg(F.expr(f"CAST(sum(x) AS {MONEY_SQL}) AS p_amount"))
    )


def union_batches(*frames: DataFrame, allow_missing: bool = False) -> DataFrame:
    """Stack frames by column name, keeping duplicates (months, files or branches of a job)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def union_with_source(tagged: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Stack frames by column name with a ``source`` tag each; columns a frame lacks are null."""
    frames = [df.selectExpr("*", f"'{tag}' AS source") for tag, df in tagged.items()]
    return union_batches(*frames, allow_missing=True).select(*columns, "source")


def reconcile(enriched: DataFrame, differences: DataFrame) -> DataFrame:
    """Ledger lines (source 'SAP') stacked on the difference rows (source 'Differences')."""
    return union_with_source({"SAP": enriched, "Differences": differences}, ENRICHED_COLUMNS)
