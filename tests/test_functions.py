"""Column functions on invented odd values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from closekit.functions import amounts, codes, dates


def _eval(spark, sql: str, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.selectExpr(sql).collect()]


def test_posting_dates(spark):
    values = ["2020/03/05", "5/3/2020", "2020-3-5", "2020-03-05 00:00:00", "31/02/2020", "2020/13/01",
              None, "", " 2020/03/05", "05.03.2020", "2021/1/5", "20/03/05"]
    got = _eval(spark, dates.parse_posting_date_sql("v"), values)
    assert got == [date(2020, 3, 5), date(2020, 3, 5), date(2020, 3, 5), date(2020, 3, 5), None, None,
                   None, None, None, None, date(2021, 1, 5), None]
    bad = _eval(spark, dates.is_bad_posting_date_sql("v"), values)
    assert bad == [False, False, False, False, True, True, False, True, True, True, False, True]


def test_amounts(spark):
    values = ["-1,000.50", "1.234,56", " 12 ", "+3.", ".5", "n/a", "#VALUE!", None, "1.2.3", "100-", "0.125"]
    got = _eval(spark, amounts.parse_amount_sql("v"), values)
    assert got == [Decimal("-1000.50"), Decimal("1.23456"), Decimal("12"), Decimal("3"), Decimal("0.5"),
                   None, None, None, None, None, Decimal("0.125")]
    bad = _eval(spark, amounts.is_bad_amount_sql("v"), values)
    assert bad == [False, False, False, False, False, True, True, False, True, True, False]


def test_round_half_even_on_exact_decimals(spark):
    values = ["12.345", "12.355", "-0.125", "7.3451", None]
    got = _eval(spark, amounts.round_cents_sql("CAST(v AS DECIMAL(38, 6))"), values)
    assert got == [Decimal("12.34"), Decimal("12.36"), Decimal("-0.12"), Decimal("7.35"), None]


def test_partner_codes(spark):
    values = ["3000123.0", "30.01", "3000123", None, "nan", "banana", "NaN", "30.0.0"]
    clean = _eval(spark, codes.clean_partner_code_sql("v"), values)
    assert clean == ["3000123", "301", "3000123", None, "nan", "banana", "NaN", "30"]
    t1 = _eval(spark, codes.default_partner_sql(codes.clean_partner_code_sql("v")), values)
    assert t1 == ["3000123", "301", "3000123", "S9999", "S9999", "baS9999a", "NaN", "30"]


def test_month_from_file_name(spark):
    values = ["pkg 03M.csv", "pkg 010M.csv", "pkg 10M.csv", "scope 7M.xlsx", "pkg 13M.csv", "pkg00M.csv",
              "pkg 0M.csv", "a 3M b 4M.csv", "pkg 3x.csv", "nomonth.csv", None]
    got = _eval(spark, codes.month_from_filename_sql("v"), values)
    assert got == [3, 10, 10, 7, None, None, None, 4, None, None, None]


def test_empty_tokens(spark):
    values = ["", "NA", " ", "na", None, "X"]
    assert _eval(spark, codes.empty_to_null_sql("v"), values) == [None, None, " ", "na", None, "X"]
