"""Operators on invented edge cases: empty tokens, file months, fan-out and null keys."""

from __future__ import annotations

import pytest

import builders as b
from closekit.operators import dimensions as dims
from closekit.operators import packages as pkg
from closekit.plans import checks, close
from closekit.schemas import PACKAGE_DIMENSIONS
from closekit.sources import tables as src

BASE = dict(month=2, d_ru="3001", d_ac="A1000000", d_fl="F20", d_au="0LIA01", p_amount=1)


def test_each_dimension_alone_makes_a_detail_row(spark):
    rows = [dict(BASE, **{d: "X"}) for d in PACKAGE_DIMENSIONS]
    rows += [dict(BASE, d_le="NA"), dict(BASE, d_mu=""), dict(BASE, d_nu=" ")]
    kept = pkg.filter_total_rows(src.scan_packages(b.packages(spark, rows))).collect()
    # 'NA' and '' are empty; a value of spaces is a value.
    assert len(kept) == 2


def test_prefix_filters_drop_null_codes(spark):
    rows = [BASE, dict(BASE, d_ru=None), dict(BASE, d_ac=None), dict(BASE, d_fl=None), dict(BASE, d_ru=" 3001"),
            dict(BASE, d_ac="a1000000"), dict(BASE, d_t1="S9999"), dict(BASE, d_t1=None)]
    kept = pkg.select_package_totals(src.scan_packages(b.packages(spark, rows))).collect()
    assert len(kept) == 2


def test_two_files_for_a_month_and_a_missing_month_stop_the_close(spark):
    second_file = {k: v for k, v in BASE.items() if k != "month"} | {"source_file": "pkg 2M.csv"}
    packages = b.packages(spark, [dict(BASE, month=m) for m in (1, 2)] + [second_file])
    scopes = b.scopes(spark, [dict(month=m, unit_code="3001") for m in (1, 2)])
    counts = {(r.kind, r.month): r.files for r in
              checks.month_file_counts(src.source_months(packages, scopes), 3).collect()}
    assert counts[("package", 2)] == 2 and counts[("package", 3)] == 0 and counts[("scope", 1)] == 1
    with pytest.raises(ValueError, match="package month 2: 2 files"):
        checks.assert_month_files(src.source_months(packages, scopes), 3)


def test_joins_fan_out_or_take_the_first_row_and_null_keys_never_match(spark):
    ledger = src.scan_ledger(b.ledger(spark, [
        {"company_code": "3001", "gl_account": "700000", "posting_date": "2020/02/10", "amount_local": "1",
         "trading_partner": "3002.0"},
        {"company_code": "3001", "gl_account": None, "posting_date": "2020/02/10", "amount_local": "2"},
    ]))
    account_map = src.scan_account_map(b.account_map(spark, [("700000", "R1"), ("700000", "R2"), (None, "R3")]))
    scopes = src.scan_scopes(b.scopes(spark, [
        dict(month=2, unit_code="3001", method="FULL", scope="GROUP-N"),
        dict(month=2, unit_code="3001", method="EQUITY", scope="GROUP-S"),
        dict(month=2, unit_code="3002", method=None, scope="GROUP-N"),
    ]))
    labels = b.labels(spark, [("GROUP-N", "N"), ("GROUP-S", "S")])
    enriched = close.enrich_ledger(ledger, account_map, scopes, labels).collect()
    # The mapped account fans out to two lines; the null account matches nothing.
    assert sorted((r.p_amount, r.ac) for r in enriched) == [(1, "R1"), (1, "R2"), (2, None)]
    # Company attributes come from the first listing; the partner's null method is External.
    assert {(r.method, r.scope, r.t1, r.t1_method) for r in enriched} == {
        ("FULL", "N", "3002", "External"), ("FULL", "N", "S9999", "External")}
    clean = spark.createDataFrame([(2, "3001", "A1", "F20", "0LIA01", "S9999", 5)],
                                  "month int, ru string, ac string, fl string, au string, t1 string, p_amount int")
    scoped = dims.join_package_scope(clean, scopes, labels).collect()
    # A unit listed twice doubles the package row.
    assert sorted(r.scope for r in scoped) == ["N", "S"]


def test_package_ledger_coverage_lists_one_sided_units(spark):
    from closekit.operators.ledger import with_parsed_values
    from closekit.plans import controls

    clean = spark.createDataFrame(
        [(3, "3001", "A1", "F20", "0LIA01", "S9999", 5), (3, "3002", "A1", "F20", "0LIA01", "S9999", 1)],
        "month int, ru string, ac string, fl string, au string, t1 string, p_amount int")
    ledger = with_parsed_values(src.scan_ledger(b.ledger(spark, [
        {"company_code": "3001", "posting_date": "2020/03/02", "amount_local": "1"},
        {"company_code": "3003", "posting_date": "2020/03/09", "amount_local": "1"},
        {"company_code": "3003", "posting_date": "2020/03/10", "amount_local": "1"},
        {"company_code": "3002", "posting_date": "2021/03/01", "amount_local": "1"},
    ])))
    got = sorted(tuple(r) for r in controls.package_ledger_coverage(clean, ledger, 2020).collect())
    assert got == [(3, "3002", 1, 0), (3, "3003", 0, 2)]
