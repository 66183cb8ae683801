"""A hand-worked three-month close: movements, differences and the reconciliation.

Unit 3001 stays in GROUP-N; unit 3002 moves from GROUP-S to GROUP-N in
March. January is zeroed, a key vanishes in March, a partner line has no
total, one ledger line is unmapped, one is dated mid-month and one lies past
the cutoff. All codes and amounts are invented.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

import builders as b
from closekit.plans import close
from closekit.sources import tables as src

MOVEMENTS = {
    ("2020-02-01", "3001", "A1000000", "F20", "S9999", "N"): Decimal("80"),
    ("2020-02-01", "3001", "R7000000", "F10", "3002", "N"): Decimal("70"),
    ("2020-02-01", "3001", "R7000000", "F10", "S9999", "N"): Decimal("180"),
    ("2020-02-01", "3002", "P1000000", "F20", "S9999", "S"): Decimal("40"),
    ("2020-03-01", "3001", "A1000000", "F20", "S9999", "N"): Decimal("-80"),
    ("2020-03-01", "3001", "A2000000", "F20", "3002", "N"): Decimal("10"),
    ("2020-03-01", "3001", "A2000000", "F20", "S9999", "N"): Decimal("-10"),
    ("2020-03-01", "3001", "R7000000", "F10", "S9999", "N"): Decimal("150"),
    ("2020-03-01", "3002", "P1000000", "F20", "S9999", "N"): Decimal("60"),
    ("2020-03-01", "3002", "P1000000", "F20", "S9999", "S"): Decimal("-40"),
}

DIFFERENCES = {
    ("2020-02-01", "3001", "A1000000", "F20", "S9999", "N"): Decimal("80"),
    ("2020-02-01", "3001", "R7000000", "F10", "3002", "N"): Decimal("0"),
    ("2020-02-01", "3001", "R7000000", "F10", "S9999", "N"): Decimal("180"),
    ("2020-02-01", "3002", "P1000000", "F20", "S9999", "S"): Decimal("40"),
    ("2020-02-15", "3001", "R7000000", "F10", "S9999", "N"): Decimal("-1000.50"),
    ("2020-03-01", "3001", "A1000000", "F20", "S9999", "N"): Decimal("-80"),
    ("2020-03-01", "3001", "A2000000", "F20", "3002", "N"): Decimal("10"),
    ("2020-03-01", "3001", "A2000000", "F20", "S9999", "N"): Decimal("-10"),
    ("2020-03-01", "3001", "R7000000", "F10", "S9999", "N"): Decimal("50"),
    ("2020-03-01", "3002", "P1000000", "F20", "S9999", "N"): Decimal("60"),
    ("2020-03-01", "3002", "P1000000", "F20", "S9999", "S"): Decimal("-40"),
}


@pytest.fixture(scope="module")
def inputs(spark):
    pk = [
        dict(month=1, d_ru="3001", d_ac="R7000000", d_fl="F99", d_au="0LIA01", p_amount=-100),
        dict(month=1, d_ru="3001", d_ac="R7000000", d_fl="F99", d_au="0LIA01", d_t1="3002", p_amount=-30),
        dict(month=2, d_ru="3001", d_ac="R7000000", d_fl="F99", d_au="0LIA01", p_amount=-250),
        dict(month=2, d_ru="3001", d_ac="R7000000", d_fl="F99", d_au="0LIA01", d_t1="3002", p_amount=-70),
        dict(month=2, d_ru="3001", d_ac="A1000000", d_fl="F20", d_au="0LIA01", p_amount=80),
        dict(month=2, d_ru="3002", d_ac="P1000000", d_fl="F20", d_au="0LIA01", p_amount=-40),
        dict(month=2, d_ru="3001", d_ac="A1000000", d_fl="F20", d_au="0LIA01", d_le="X", p_amount=1),
        dict(month=2, d_ru="3001", d_ac="X9000000", d_fl="F20", d_au="0LIA01", p_amount=1),
        dict(month=2, d_ru="3001", d_ac="A1000000", d_fl="FA1", d_au="0LIA01", p_amount=1),
        dict(month=2, d_ru="3001", d_ac="R7000000", d_fl="F99", d_au="0LIA01", d_t1="S9999", p_amount=1),
        dict(month=2, d_ru="3001", d_ac="P8800000", d_fl="F10", d_au="0LIA01", p_amount=1),
        dict(month=2, d_ru="3001", d_ac="A1000000", d_fl="F99", d_au="0LIA01", p_amount=1),
        dict(month=2, d_ru="3001", d_ac="R7000000", d_fl="F10", d_au="0LIA01", p_amount=1),
        dict(month=2, d_ru="4001", d_ac="A1000000", d_fl="F20", d_au="0LIA01", p_amount=1),
        dict(month=3, d_ru="3001", d_ac="R7000000", d_fl="F99", d_au="0LIA01", p_amount=-400),
        dict(month=3, d_ru="3001", d_ac="R7000000", d_fl="F99", d_au="0LIA01", d_t1="3002", p_amount=-70),
        dict(month=3, d_ru="3002", d_ac="P1000000", d_fl="F20", d_au="0LIA01", p_amount=-60),
        dict(month=3, d_ru="3001", d_ac="A2000000", d_fl="F20", d_au="0LIA01", d_t1="3002", p_amount=10),
    ]
    sc = []
    for m in (1, 2, 3):
        sc.append(dict(month=m, unit_code="3001", method="FULL", scope="GROUP-N"))
        sc.append(dict(month=m, unit_code="3002", method="FULL", scope="GROUP-S" if m < 3 else "GROUP-N"))
    gl = [
        {"company_code": "3001", "gl_account": "700000", "trading_partner": "3002.0",
         "posting_date": "2020/02/01", "amount_local": "70.00"},
        {"company_code": "3001", "gl_account": "700000", "posting_date": "2020/02/15", "amount_local": "1,000.50"},
        {"company_code": "3001", "gl_account": "999999", "posting_date": "2020/03/01", "amount_local": "5.00"},
        {"company_code": "3001", "gl_account": "700000", "posting_date": "2020/03/01", "amount_local": "100.00"},
        {"company_code": "3001", "gl_account": "700000", "posting_date": "2020/04/02", "amount_local": "9.00"},
    ]
    return dict(
        packages=src.scan_packages(b.packages(spark, pk)),
        scopes=src.scan_scopes(b.scopes(spark, sc)),
        labels=b.labels(spark, [("GROUP-N", "N"), ("GROUP-S", "S")]),
        account_map=src.scan_account_map(b.account_map(spark, [("700000", "R7000000")])),
        ledger=src.scan_ledger(b.ledger(spark, gl)),
    )


def _keyed(rows):
    return {(str(r["pe"]), r["ru"], r["ac"], r["fl"], r["t1"], r["scope"]): r["p_amount"] for r in rows}


def test_monthly_movements(inputs):
    moves = close.monthly_movements(inputs["packages"], inputs["scopes"], inputs["labels"], 2020, 3,
                                    date(2020, 1, 1)).collect()
    assert _keyed(moves) == MOVEMENTS
    assert len(moves) == 10
    assert sum(r["p_amount"] for r in moves) == Decimal("460")


def test_differences_and_reconciliation(inputs):
    moves = close.monthly_movements(inputs["packages"], inputs["scopes"], inputs["labels"], 2020, 3)
    enriched = close.enrich_ledger(inputs["ledger"], inputs["account_map"], inputs["scopes"], inputs["labels"], 3)
    diffs = close.ledger_differences(moves, enriched)
    assert _keyed(diffs.collect()) == DIFFERENCES
    recon = close.reconcile(enriched, diffs).collect()
    sap = [r for r in recon if r["source"] == "SAP"]
    assert len(sap) == 4 and len(recon) == 15
    assert sum(r["p_amount"] for r in recon) == Decimal("465")
    assert {r["t1"] for r in sap} == {"3002", "S9999"}
    assert all(r["au"] == "0LIA01" for r in recon)
    assert all(r["fl"] == "F10" for r in sap)


def test_unzeroed_january_is_a_movement(inputs):
    moves = close.monthly_movements(inputs["packages"], inputs["scopes"], inputs["labels"], 2020, 3,
                                    zeroed_period=date(1999, 1, 1)).collect()
    january = {k: v for k, v in _keyed(moves).items() if k[0] == "2020-01-01"}
    assert january == {
        ("2020-01-01", "3001", "R7000000", "F10", "S9999", "N"): Decimal("70"),
        ("2020-01-01", "3001", "R7000000", "F10", "3002", "N"): Decimal("30"),
    }
