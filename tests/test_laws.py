"""Laws the close must satisfy, checked on the tables and on random inputs.

The random inputs are small invented package lines; each law is compared
with a plain-Python computation of the same definition.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import builders as b
from closekit import jobs
from closekit.operators.movements import ytd_to_monthly
from closekit.operators.residual import third_party_residual
from closekit.plans import close
from closekit.sources import tables as src

ZERO = Decimal(0)


def test_residual_law_on_the_tables(spark, small_dir):
    packages = jobs.scan_packages(spark, small_dir)
    keys = ["month", "d_ca", "d_dp", "d_pe", "d_ru", "d_ac", "d_fl", "d_au"]
    blank = defaultdict(lambda: ZERO)
    for r in packages.where(" AND ".join(f"{k} IS NOT NULL" for k in keys) + " AND d_t1 IS NULL").collect():
        blank[tuple(r[k] for k in keys)] += r["p_amount"] or ZERO
    out = defaultdict(lambda: ZERO)
    for r in third_party_residual(packages).where(" AND ".join(f"{k} IS NOT NULL" for k in keys)).collect():
        out[tuple(r[k] for k in keys)] += r["p_amount"] or ZERO
    # Per group: named lines + residual = blank-partner total (0 when the group has no total).
    assert set(blank) <= set(out)
    assert all(v == blank.get(k, ZERO) for k, v in out.items())


def test_movements_add_up_to_ytd(spark, small_dir):
    scoped = jobs.join_package_scope(spark, small_dir)
    key = ["ru", "ac", "fl", "au", "t1", "scope"]
    ytd = defaultdict(lambda: ZERO)
    for r in scoped.where("au IS NOT NULL").collect():
        ytd[(r["month"], *[r[k] for k in key])] += r["p_amount"] or ZERO
    moved = defaultdict(lambda: ZERO)
    for r in ytd_to_monthly(scoped, key, 12).collect():
        for m in range(r["month"], 13):
            moved[(m, *[r[k] for k in key])] += r["p_amount"]
    for k, v in ytd.items():
        assert moved[k] == v


def test_ledger_plus_differences_is_the_package(spark, small_dir):
    moves, enriched = jobs.monthly_movements(spark, small_dir), jobs.enrich_ledger(spark, small_dir)
    key = close.DIFFERENCE_KEY
    total = defaultdict(lambda: ZERO)
    for r in enriched.where("ac IS NOT NULL").collect():
        total[tuple(r[k] for k in key)] += r["p_amount"] or ZERO
    for r in close.ledger_differences(moves, enriched).collect():
        total[tuple(r[k] for k in key)] += r["p_amount"]
    package = defaultdict(lambda: ZERO)
    for r in moves.collect():
        package[tuple(r[k] for k in key)] += r["p_amount"]
    assert {k: v for k, v in total.items() if v != 0} == {k: v for k, v in package.items() if v != 0}
    for r in jobs.reconcile_totals(spark, small_dir).collect():
        assert r["sap"] + r["differences"] == r["package"] + r["unmapped"]


def test_enrichment_keeps_lines_when_the_map_is_unique(spark, small_dir):
    unique_map = jobs.scan_account_map(spark, small_dir).dropDuplicates(["gl_account"])
    enriched = close.enrich_ledger(jobs.scan_ledger(spark, small_dir), unique_map, jobs.scan_scopes(spark, small_dir),
                                   src.read_table(spark, small_dir, "scope_labels"))
    within = jobs._parsed_ledger_raw(spark, small_dir).where("pe IS NOT NULL AND NOT bad AND month(pe) <= 12")
    assert enriched.count() == within.count()
    # With the map as given, each line comes out once per mapping of its account.
    fan = jobs.scan_account_map(spark, small_dir).groupBy("gl_account").count()
    expected = within.join(fan, "gl_account", "left").selectExpr("sum(coalesce(count, 1))").first()[0]
    assert jobs.enrich_ledger(spark, small_dir).count() == expected


def _multisets(d: dict) -> dict:
    return {k: sorted((x is None, x or ZERO) for x in v) for k, v in d.items()}


amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2))
lines = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["3001", "3002"]), st.sampled_from(["A1", "P1"]),
              st.sampled_from([None, "3001", "3002"]), amounts),
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines)
def test_residual_and_movements_match_brute_force(spark, rows):
    pk = b.packages(spark, [dict(month=m, d_ru=ru, d_ac=ac, d_fl="F20", d_au="0LIA01", d_t1=t1, p_amount=x)
                            for m, ru, ac, t1, x in rows])
    scanned = src.scan_packages(pk)
    # Residual: named rows pass, one S9999 row per group = blank − named.
    want = defaultdict(list)
    groups = defaultdict(lambda: ZERO)
    for m, ru, ac, t1, x in rows:
        if t1 is not None:
            want[(m, ru, ac, t1)].append(Decimal(x) if x is not None else None)
        groups[(m, ru, ac)] += (x or ZERO) * (1 if t1 is None else -1)
    for (m, ru, ac), v in groups.items():
        want[(m, ru, ac, "S9999")].append(v)
    got = defaultdict(list)
    for r in third_party_residual(scanned).collect():
        got[(r["month"], r["d_ru"], r["d_ac"], r["d_t1"])].append(r["p_amount"])
    assert _multisets(got) == _multisets(want)
    # Movements: Y(m) − Y(m−1) per key, absent sides 0, for months 1..4.
    proj = scanned.selectExpr("month", "d_ru AS ru", "d_ac AS ac", "d_t1 AS t1", "p_amount")
    ytd = defaultdict(lambda: ZERO)
    present = set()
    for m, ru, ac, t1, x in rows:
        if t1 is not None:
            ytd[(m, ru, ac, t1)] += x or ZERO
            present.add((m, ru, ac, t1))
    expect = {}
    for m, ru, ac, t1 in present | {(m + 1, ru, ac, t1) for m, ru, ac, t1 in present if m < 4}:
        expect[(m, ru, ac, t1)] = ytd.get((m, ru, ac, t1), ZERO) - ytd.get((m - 1, ru, ac, t1), ZERO)
    moved = {(r["month"], r["ru"], r["ac"], r["t1"]): r["p_amount"]
             for r in ytd_to_monthly(proj, ["ru", "ac", "t1"], last_month=4).collect()}
    assert moved == expect
