"""Physical plan shape: what runs where, independent of data size."""

from __future__ import annotations

from datetime import date

import pytest

from closekit import jobs
from closekit.plans import close, reports
from closekit.sources import tables as src


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _ancestors(plan: str, marker: str) -> list[list[str]]:
    """For every plan line containing ``marker``, the operator lines above it in the tree."""
    lines = plan.splitlines()
    depth = [len(ln) - len(ln.lstrip(" :+-")) for ln in lines]
    result = []
    for i, ln in enumerate(lines):
        if marker in ln:
            chain, d = [], depth[i]
            for j in range(i - 1, -1, -1):
                if depth[j] < d:
                    chain.append(lines[j].strip(" :+-"))
                    d = depth[j]
            result.append(chain)
    return result


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    def read(name):
        return src.read_table(spark, small_dir, name)

    return dict(
        packages=src.scan_packages(read("packages")), scopes=src.scan_scopes(read("scopes")),
        labels=read("scope_labels"), account_map=src.scan_account_map(read("account_map")),
        ledger=src.scan_ledger(read("ledger")),
    )


def test_no_python_in_the_close(inputs):
    moves = close.monthly_movements(inputs["packages"], inputs["scopes"], inputs["labels"])
    enriched = close.enrich_ledger(inputs["ledger"], inputs["account_map"], inputs["scopes"], inputs["labels"])
    for df in (moves, enriched, close.reconcile(enriched, close.ledger_differences(moves, enriched))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_enrichment_never_shuffles_the_ledger(inputs):
    enriched = close.enrich_ledger(inputs["ledger"], inputs["account_map"], inputs["scopes"], inputs["labels"])
    plan = _plan(enriched)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    chains = _ancestors(plan, "ledger.parquet")
    assert chains, "ledger scan not found"
    for chain in chains:
        assert not any(op.startswith("Exchange") for op in chain)
        assert sum(op.startswith("BroadcastHashJoin") for op in chain) == 3


def test_plan_size_does_not_grow_with_months(inputs):
    def size(months: int) -> int:
        df = close.monthly_movements(inputs["packages"], inputs["scopes"], inputs["labels"], 2020, months,
                                     date(2020, 1, 1))
        return len(df._jdf.queryExecution().optimizedPlan().toString().splitlines())

    assert size(3) == size(12)


def test_top_differences_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.top_differences(jobs.reconcile_month_grain(spark, small_dir)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
