"""Inputs that arrive or change between runs, and hand-worked positions between units."""

from __future__ import annotations

from decimal import Decimal

import pytest

from closekit import jobs
from closekit.functions.amounts import parse_amount
from closekit.functions.dates import parse_posting_date
from closekit.plans.incremental import close_month, finished_months, run_months
from closekit.plans.reports import intercompany_mismatches
from closekit.sources import tables as src


def test_a_second_package_file_of_a_month_stops_the_next_call(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("scopes", "scope_labels"):
        src.read_table(spark, small_dir, name).write.parquet(str(folder / f"{name}.parquet"))
    packages = src.read_table(spark, small_dir, "packages")
    packages.write.parquet(str(folder / "packages.parquet"))
    for name in ("account_map", "ledger"):
        packages.limit(0).write.parquet(str(folder / f"{name}.parquet"))
    assert jobs.monthly_movements(spark, str(folder)).count() > 0
    late = packages.where("source_file = 'pkg 03M.csv'").selectExpr("'pkg again 03M.csv' AS source_file", "* EXCEPT (source_file)")
    late.write.mode("append").parquet(str(folder / "packages.parquet"))
    with pytest.raises(ValueError, match="package month 3: 2 files"):
        jobs.monthly_movements(spark, str(folder))


def test_a_corrected_month_reopens_the_later_ones(spark, small_dir, tmp_path):
    packages, scopes = jobs.scan_packages(spark, small_dir), jobs.scan_scopes(spark, small_dir)
    labels = src.read_table(spark, small_dir, "scope_labels")
    state, output = str(tmp_path / "state"), str(tmp_path / "out")
    run_months(spark, packages, scopes, labels, state, output, last_month=3)
    corrected = packages.selectExpr("* EXCEPT (p_amount)", "IF(month = 2, p_amount * 2, p_amount) AS p_amount")
    close_month(spark, corrected, scopes, labels, 2, state, output)
    assert finished_months(spark, state) == [1, 2]
    got = run_months(spark, corrected, scopes, labels, state, output, last_month=3)
    fresh = run_months(spark, corrected, scopes, labels, f"{state}2", f"{output}2", last_month=3)
    assert sorted(got.collect()) == sorted(fresh.collect())


def test_an_agreeing_receivable_and_payable_leave_nothing(spark):
    # cleaned rows: the payable of 100 has its sign turned
    rows = [(1, "3000001", "A1", "3000002", Decimal(100)), (1, "3000002", "P1", "3000001", Decimal(-100))]
    clean = spark.createDataFrame(rows, "month int, ru string, ac string, t1 string, p_amount decimal(38,6)")
    (row,) = intercompany_mismatches(clean).collect()
    assert (row.a_on_b, row.b_on_a, row.unmatched) == (100, -100, 0)


def test_a_line_break_after_a_value_makes_it_unreadable(spark):
    values = spark.createDataFrame([("2020/01/05\n", "12\n"), ("2020/01/05", "12")], "day string, amount string")
    got = values.select(parse_posting_date("day").isNull(), parse_amount("amount").isNull()).collect()
    assert [r[0] for r in got] == [True, False]
    assert [r[1] for r in got] == [True, False]
