"""Ready-to-run jobs over a folder of close tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``packages``, ``scopes``, ``scope_labels``, ``account_map``, ``ledger`` and
``source_files``, each as ``<name>.parquet``) and returns the job's result as
a DataFrame. The parameters are those of the 2020 close: reporting year
2020, last month 12, January zeroed. The single-operator jobs apply one step
of the close to the tables, so that each step can be run and checked alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closekit.functions.amounts import MONEY_SQL, round_cents_sql
from closekit.functions.codes import clean_partner_code_sql, default_partner_sql
from closekit.functions.dates import period_start_sql
from closekit.operators import dimensions as dims
from closekit.operators import ledger as led
from closekit.operators import movements as mv
from closekit.operators import packages as pkg
from closekit.operators.residual import third_party_residual as _residual
from closekit.plans import checks, close, controls, explain, reports, statements
from closekit.plans.incremental import read_movements, run_months
from closekit.plans.restate import restate_close as _restate_close
from closekit.plans.run import CloseInputs, run_close
from closekit.schemas import CLOSE_KEY, LEDGER_COLUMNS, SCOPE_ATTRIBUTES, output_names
from closekit.sources import outputs
from closekit.sources import tables as src
from closekit.sources.workbooks import workbooks_to_convert
from closekit.workspace import new_run_folder

YEAR = close.DEFAULT_YEAR
LAST_MONTH = 12
ZEROED_PERIOD = date(YEAR, 1, 1)
# The single-step cutoff job keeps posting months 1..6, half of the close year.
STEP_CUTOFF_MONTHS = 6


# --- inputs ---------------------------------------------------------------

def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as it is now: files that arrived since the last call are in it."""
    return src.read_table(spark, folder, name)


def scan_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines with month, empty tokens as null and exact amounts."""
    return src.scan_packages(_raw(spark, folder, "packages"))


def scan_scopes(spark: SparkSession, folder: str) -> DataFrame:
    """Scope lines with their month, in sheet order."""
    return src.scan_scopes(_raw(spark, folder, "scopes"))


def scan_account_map(spark: SparkSession, folder: str) -> DataFrame:
    """The account map as (gl_account, ac)."""
    return src.scan_account_map(_raw(spark, folder, "account_map"))


def scan_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines, every value as text, with the file name."""
    return src.scan_ledger(_raw(spark, folder, "ledger"))


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder, "scope_labels")


def _parsed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return close.readable_ledger(scan_ledger(spark, folder))


def month_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Each package and scope file name with the month it carries."""
    return src.source_months(_raw(spark, folder, "packages"), _raw(spark, folder, "scopes"))


def check_month_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files per kind and month 1..12; ok when exactly one."""
    return checks.month_file_counts(month_from_filename(spark, folder), LAST_MONTH)


# --- package steps --------------------------------------------------------

def filter_total_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines that are consolidation totals: no analysis dimension set."""
    return pkg.filter_total_rows(scan_packages(spark, folder))


def filter_account_class(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines on asset, liability or result accounts."""
    return pkg.filter_account_class(scan_packages(spark, folder))


def filter_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines on reported flows (F..., except the FA and FB families)."""
    return pkg.filter_flows(scan_packages(spark, folder))


def drop_reported_third_party(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines without those reported on the third party S9999; blank totals stay."""
    return pkg.drop_reported_third_party(scan_packages(spark, folder))


def filter_account_flow_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines without the excluded account and flow combinations."""
    return pkg.filter_account_flow_rules(scan_packages(spark, folder))


def filter_unit_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines of group units (codes starting with 3)."""
    return pkg.filter_unit_prefix(scan_packages(spark, folder))


def drop_zero_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines whose amount is not exactly zero."""
    return pkg.drop_zero_amounts(scan_packages(spark, folder))


def normalize_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines with liability and result amounts negated."""
    return pkg.normalize_signs(scan_packages(spark, folder))


def recode_result_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines with result accounts moved to flow F10."""
    return pkg.recode_result_flow(scan_packages(spark, folder))


def project_package(spark: SparkSession, folder: str) -> DataFrame:
    """Package lines in the close layout (month, unit, account, flow, audit id, partner, amount)."""
    return pkg.project_package(scan_packages(spark, folder))


def third_party_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Named partner rows plus derived third-party rows, on unfiltered package lines."""
    return _residual(scan_packages(spark, folder))


def _package_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned package lines that can pass the close's filters, pruned already in the scan."""
    return src.scan_packages(pkg.pushable_total_filter(_raw(spark, folder, "packages")))


def clean_package(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned package rows of every month (totals, signs, flows, third-party residuals)."""
    return close.clean_package(_package_totals(spark, folder))


def join_package_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned package rows with the month's scope label."""
    return dims.join_package_scope(
        clean_package(spark, folder), scan_scopes(spark, folder), _labels(spark, folder)
    )


def map_scope_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each scope line's scope name and reporting label (OTHER when unknown)."""
    return dims.map_scope_label(_raw(spark, folder, "scopes"), _labels(spark, folder))


def zero_opening_period(spark: SparkSession, folder: str) -> DataFrame:
    """Scoped package rows with their period; the opening period's amounts zeroed."""
    return pkg.zero_opening_period(join_package_scope(spark, folder), YEAR, ZEROED_PERIOD)


def ytd_to_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded movements of every key, January not zeroed."""
    return mv.ytd_to_monthly(join_package_scope(spark, folder), CLOSE_KEY, LAST_MONTH)


def vanished_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Close keys present in one month and gone the next, with the balance the movement reverses."""
    return mv.vanished_keys(join_package_scope(spark, folder), CLOSE_KEY, LAST_MONTH)


def period_start(spark: SparkSession, folder: str) -> DataFrame:
    """Each package month with its first day in the reporting year."""
    months = scan_packages(spark, folder).select("month").where("month IS NOT NULL").distinct()
    return months.selectExpr("month", f"{period_start_sql(YEAR, 'month')} AS pe")


def round_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Package amounts rounded to cents, ties to the even cent."""
    return _raw(spark, folder, "packages").selectExpr(
        "source_file", f"CAST(p_amount AS {MONEY_SQL}) AS p_amount",
        f"{round_cents_sql('p_amount')} AS rounded",
    )


# --- the close ------------------------------------------------------------

def _check_month_files(spark: SparkSession, folder: str, months: int = LAST_MONTH) -> None:
    """Fail unless each month has one package and one scope file."""
    checks.assert_month_files(month_from_filename(spark, folder), months)


def _movements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly movements of the 2020 close, months 1..12, after checking the month files."""
    _check_month_files(spark, folder)
    return close.monthly_movements(
        _package_totals(spark, folder), scan_scopes(spark, folder), _labels(spark, folder),
        YEAR, LAST_MONTH, ZEROED_PERIOD,
    )


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched ledger lines of posting months 1..12 in the reconciliation layout."""
    return close.enrich_ledger(
        scan_ledger(spark, folder), scan_account_map(spark, folder), scan_scopes(spark, folder),
        _labels(spark, folder), LAST_MONTH,
    )


def _closed(spark: SparkSession, folder: str, mode: int, output: str, schema: StructType) -> DataFrame:
    """Run a part of the 2020 close into a fresh folder and return one of the CSV outputs it wrote."""
    run = _run_folder(spark, "close")
    run_close(spark, CloseInputs.from_folder(spark, folder), run, mode, LAST_MONTH, YEAR, ZEROED_PERIOD)
    return outputs.read_csv_output(spark, f"{run}/{output_names(YEAR)[output]}", schema)


def monthly_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly movements of the 2020 close, written as the year's CSV output and returned from there."""
    return _closed(spark, folder, 1, "movements", outputs.MOVEMENTS_SCHEMA)


def enrich_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched ledger lines of posting months 1..12, written as the year's CSV output and returned from there.

    Beside it lie the quarantine of unreadable lines and the number of undated ones.
    """
    return _closed(spark, folder, 2, "ledger", outputs.LEDGER_SCHEMA)


def ledger_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Package movement minus ledger amount per close key and posting day."""
    return close.ledger_differences(_movements(spark, folder), _enriched(spark, folder))


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched ledger lines stacked on the differences to the package movements, written as CSV and returned."""
    return _closed(spark, folder, 0, "reconciliation", outputs.RECONCILIATION_SCHEMA)


def reconcile_month_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Differences with ledger lines dated anywhere in the month."""
    return close.ledger_differences(
        _movements(spark, folder), reports.month_grain(_enriched(spark, folder))
    )


# --- ledger steps ---------------------------------------------------------

_LINE_ID = ["source_file", "document_number", "item"]


def conform_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines with the 32 close columns; absent optional columns as empty text."""
    return led.conform_ledger(scan_ledger(spark, folder)).select(*LEDGER_COLUMNS)


def parse_posting_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger line's posting date read in any of the export forms."""
    return _parsed_ledger_raw(spark, folder).select(*_LINE_ID, "posting_date", "pe")


def _parsed_ledger_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed values next to the ledger's own columns (optional columns not yet filled)."""
    return led.with_parsed_values(scan_ledger(spark, folder))


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger line's three amounts read as exact decimals."""
    return _parsed_ledger_raw(spark, folder).selectExpr(
        *_LINE_ID, "amount_local_value AS amount_local", "amount_doc_value AS amount_doc",
        "gl_amount_value AS gl_amount",
    )


def clean_partner_code(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger partner codes with float rendering ('.0') removed."""
    return scan_ledger(spark, folder).selectExpr(
        *_LINE_ID, "trading_partner", f"{clean_partner_code_sql('trading_partner')} AS partner"
    )


def default_partner(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger partners with 'nan' and missing partners set to the third party S9999."""
    partner = clean_partner_code_sql("trading_partner")
    return scan_ledger(spark, folder).selectExpr(
        *_LINE_ID, "trading_partner", f"{default_partner_sql(partner)} AS t1"
    )


def join_account_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger line with every consolidation account mapped to its local account."""
    lines = scan_ledger(spark, folder).select(*_LINE_ID, "gl_account")
    return dims.join_account_map(lines, scan_account_map(spark, folder))


def filter_month_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Lines posted in months 1..6 of any year."""
    lines = _parsed_ledger_raw(spark, folder).select(*_LINE_ID, "pe")
    return led.filter_month_cutoff(lines, STEP_CUTOFF_MONTHS)


def dedup_scope_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first scope line per unit and month, in sheet order."""
    return dims.dedup_scope_first(scan_scopes(spark, folder))


def join_unit_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines with the posting company's scope attributes of the posting month."""
    lines = _parsed_ledger_raw(spark, folder).where("pe IS NOT NULL").select(
        *_LINE_ID, "company_code", "month"
    )
    attrs = dims.unit_attributes(scan_scopes(spark, folder))
    return dims.join_unit_attributes(lines, attrs).select(
        *_LINE_ID, "company_code", "month", *SCOPE_ATTRIBUTES
    )


def join_partner_method(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines with the partner's consolidation method of the posting month."""
    lines = _parsed_ledger_raw(spark, folder).where("pe IS NOT NULL").selectExpr(
        *_LINE_ID, f"{clean_partner_code_sql('trading_partner')} AS partner", "month"
    )
    attrs = dims.unit_attributes(scan_scopes(spark, folder))
    return dims.join_partner_method(lines, attrs).select(*_LINE_ID, "partner", "month", "t1_method")


def project_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Readable ledger lines in the close layout with the fixed audit id and flow."""
    lines = _parsed_ledger_raw(spark, folder).where("pe IS NOT NULL AND amount_local_value IS NOT NULL")
    return led.project_ledger(lines)


def ledger_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger value that stops the parse of a posting date or amount, as written to a quarantine table."""
    table = f"{_run_folder(spark, 'quarantine')}/bad_values"
    led.bad_values(scan_ledger(spark, folder)).write.parquet(table)
    return spark.read.parquet(table)


# --- reports --------------------------------------------------------------

def movements_by_scope_class(spark: SparkSession, folder: str) -> DataFrame:
    """Movement totals per period, scope label and account class."""
    return reports.movements_by_scope_class(_movements(spark, folder))


def quarterly_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movements summed per close key and quarter."""
    return reports.quarterly_movements(_movements(spark, folder))


def partner_balances(spark: SparkSession, folder: str) -> DataFrame:
    """YTD intercompany and third-party balances per month, unit, account and partner."""
    return reports.partner_balances(clean_package(spark, folder))


def ledger_by_partner_method(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines and totals per posting month, unit and partner consolidation method."""
    return reports.ledger_by_partner_method(_enriched(spark, folder))


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit and month: package movement, mapped and unmapped ledger, difference."""
    return reports.reconciliation_summary(_movements(spark, folder), _enriched(spark, folder))


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: package, ledger, unmapped and difference totals, which must tie."""
    moves, enriched = _movements(spark, folder), _enriched(spark, folder)
    return reports.reconcile_totals(moves, enriched, close.ledger_differences(moves, enriched))


def top_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest month-grain differences of each month, for review."""
    return reports.top_differences(reconcile_month_grain(spark, folder))


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Lines posted outside the year or entered after their posting month closed."""
    return reports.late_postings(_parsed_ledger_raw(spark, folder), YEAR)


def posting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and posting month: late-entered lines and the longest entry delay."""
    return reports.posting_lag(_parsed_ledger_raw(spark, folder))


def ledger_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows that appear more than once, with their number of copies."""
    return reports.ledger_duplicate_lines(scan_ledger(spark, folder))


def reversed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents that reverse each other, with their amounts and net."""
    return reports.reversed_documents(_parsed_ledger_raw(spark, folder))


def approx_distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct documents per company and posting month."""
    return reports.approx_distinct_documents(_parsed_ledger_raw(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute amounts per GL account."""
    return reports.approx_amount_quantiles(_parsed_ledger_raw(spark, folder))


def scope_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose scope label changes from one month to the next."""
    return reports.scope_changes(scan_scopes(spark, folder), _labels(spark, folder), LAST_MONTH)


def movement_ytd_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit and month: YTD total against the movements booked so far, and the gap."""
    scoped = join_package_scope(spark, folder).where(f"month BETWEEN 1 AND {LAST_MONTH}")
    return reports.movement_ytd_check(scoped, _movements(spark, folder), LAST_MONTH)


# --- controls -------------------------------------------------------------

def control_totals_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: package rows read, cleaned and scoped, and the cleaned total."""
    scanned = scan_packages(spark, folder)
    clean = close.clean_package(scanned)
    scoped = dims.join_package_scope(clean, scan_scopes(spark, folder), _labels(spark, folder))
    return controls.control_totals_packages(scanned, clean, scoped)


def control_totals_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting month: readable lines, companies, orders, amount and mapped rows."""
    return controls.control_totals_ledger(_parsed_ledger_raw(spark, folder), scan_account_map(spark, folder))


def unmapped_ledger_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Local GL accounts without a consolidation account, with their lines and amounts."""
    return controls.unmapped_ledger_accounts(_parsed_ledger_raw(spark, folder), scan_account_map(spark, folder))


def duplicate_account_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Local accounts mapped more than once, with the ledger lines they multiply."""
    return controls.duplicate_account_mappings(_raw(spark, folder, "account_map"), scan_ledger(spark, folder))


def dropped_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the close drops or leaves unreconciled, counted by reason."""
    return controls.dropped_rows_audit(
        _parsed_ledger_raw(spark, folder), _enriched(spark, folder), clean_package(spark, folder), YEAR
    )


def missing_scope_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units reporting or posting in a month without a scope line that month."""
    return controls.missing_scope_units(
        clean_package(spark, folder), _parsed_ledger_raw(spark, folder), scan_scopes(spark, folder)
    )


# --- runs that write ------------------------------------------------------

def _run_folder(spark: SparkSession, name: str) -> str:
    return new_run_folder(spark, name)


def write_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly movements as the year's CSV output and read the folder back."""
    target = f"{_run_folder(spark, 'outputs')}/{output_names(YEAR)['movements']}"
    outputs.write_csv_output(_movements(spark, folder), target)
    return outputs.read_csv_output(spark, target, outputs.MOVEMENTS_SCHEMA)


def close_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole close (mode 0, months 1..12) and list the written outputs with row counts."""
    inputs = CloseInputs(
        _raw(spark, folder, "packages"), _raw(spark, folder, "scopes"), _labels(spark, folder),
        _raw(spark, folder, "account_map"), _raw(spark, folder, "ledger"),
    )
    return run_close(spark, inputs, _run_folder(spark, "close"), mode=0, max_months=LAST_MONTH, year=YEAR)


def movements_month_by_month(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Close the year one month at a time with kept YTD state; all months' movements.

    ``run`` is the folder of the state and the movements. A call with the
    folder of a stopped run goes on after its last finished month.
    """
    _check_month_files(spark, folder)
    run = run or _run_folder(spark, "monthly")
    return run_months(
        spark, _package_totals(spark, folder), scan_scopes(spark, folder), _labels(spark, folder),
        f"{run}/state", f"{run}/movements", LAST_MONTH, YEAR, ZEROED_PERIOD,
    )


def movements_2021(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly movements of 2021, January in full, written as the year's CSV output and returned.

    The packages are taken as the package files of 2021.
    """
    year = YEAR + 1
    scopes = _raw(spark, folder, "scopes_2021")
    checks.assert_month_files(src.source_months(_raw(spark, folder, "packages"), scopes), LAST_MONTH)
    moves = close.monthly_movements(
        _package_totals(spark, folder), src.scan_scopes(scopes), _labels(spark, folder), year, LAST_MONTH
    )
    target = f"{_run_folder(spark, 'outputs')}/{output_names(year)['movements']}"
    outputs.write_csv_output(moves, target)
    return outputs.read_csv_output(spark, target, outputs.MOVEMENTS_SCHEMA)


def one_sided_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger lines, late ones included, whose reversal document doesn't name them back or doesn't exist."""
    late = src.scan_ledger(_raw(spark, folder, "ledger_late"))
    return reports.one_sided_reversals(scan_ledger(spark, folder).unionByName(late))


def scope_method_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose method or ownership figures change from one month to the next, over both years."""
    next_year = src.scan_scopes(_raw(spark, folder, "scopes_2021"))
    return reports.scope_method_changes({YEAR: scan_scopes(spark, folder), YEAR + 1: next_year})


def restate_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close the year, then reopen it for the late ledger lines: every reconciliation difference that they change."""
    inputs, late, run = CloseInputs.from_folder(spark, folder), _raw(spark, folder, "ledger_late"), _run_folder(spark, "restated")
    run_close(spark, inputs, run, 0, LAST_MONTH, YEAR, ZEROED_PERIOD)
    return _restate_close(spark, inputs, late, run, LAST_MONTH, YEAR, ZEROED_PERIOD)


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger workbooks listed in ``source_files`` that still need converting to CSV."""
    return workbooks_to_convert(_raw(spark, folder, "source_files"))


def unbalanced_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger documents whose lines do not net to zero, or have unreadable amounts."""
    return reports.unbalanced_documents(_parsed_ledger_raw(spark, folder))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Package movements and ledger lines in the close layout, stacked with duplicates kept.

    The input of the differences: the ledger side enters negated.
    """
    moves = _movements(spark, folder).selectExpr("'package' AS side", *close.DIFFERENCE_KEY, "p_amount")
    ledger = _enriched(spark, folder).selectExpr(
        "'ledger' AS side", *close.DIFFERENCE_KEY, f"CAST(-p_amount AS {MONEY_SQL}) AS p_amount"
    )
    return close.union_batches(moves, ledger)


def union_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched ledger lines tagged 'SAP' stacked on the differences tagged 'Differences'."""
    enriched = _enriched(spark, folder)
    diffs = close.ledger_differences(_movements(spark, folder), enriched)
    return close.union_with_source({"SAP": enriched, "Differences": diffs}, close.ENRICHED_COLUMNS)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Package and ledger control totals side by side per period."""
    return controls.control_totals(
        control_totals_packages(spark, folder), control_totals_ledger(spark, folder), YEAR
    )


def intercompany_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and pair of group units, intercompany positions that do not eliminate."""
    return reports.intercompany_mismatches(clean_package(spark, folder))


def package_ledger_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of 2020, units that send a package but post no ledger lines, or the other way round."""
    return controls.package_ledger_coverage(clean_package(spark, folder), _parsed_ledger_raw(spark, folder), YEAR)


# --- statements and explanations -------------------------------------------

def consolidated_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and account: the units' packages by consolidated share, less what they hold against each other."""
    return statements.consolidated_statement(clean_package(spark, folder), scan_scopes(spark, folder))


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Opening balance, debits, credits and closing balance per company, local account and month of 2020."""
    return statements.trial_balance(_parsed_ledger_raw(spark, folder), YEAR)


def partner_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Open balance-sheet items per company, account and partner at year end, by age."""
    return statements.partner_ageing(_parsed_ledger_raw(spark, folder), scan_account_map(spark, folder), f"{YEAR}-12-31")


def explain_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation differences per unit, account and month, split by what they cancel out between."""
    return explain.explain_differences(ledger_differences(spark, folder))


def unit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's scope attributes over both years, with validity dates."""
    next_year = src.scan_scopes(_raw(spark, folder, "scopes_2021"))
    return explain.unit_history({YEAR: scan_scopes(spark, folder), YEAR + 1: next_year})


def suggest_account_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidation accounts that suit the local accounts without one."""
    return explain.suggest_account_mappings(scan_ledger(spark, folder), scan_account_map(spark, folder))
