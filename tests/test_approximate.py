"""Approximate monitoring queries against their exact counterparts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from closekit import jobs
from closekit.operators.ledger import with_parsed_values


def _parsed(spark, folder):
    return with_parsed_values(jobs.scan_ledger(spark, folder))


def test_distinct_documents_within_five_percent(spark, mid_dir):
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_documents(spark, mid_dir).collect()}
    exact = (
        _parsed(spark, mid_dir).where("pe IS NOT NULL")
        .groupBy("company_code", F.expr("trunc(pe, 'MM') AS period"))
        .agg(F.expr("count(DISTINCT document_number) AS n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for company, period, n in exact:
        assert abs(approx[(company, period)] - n) <= 0.05 * n


def test_amount_quantiles_rank_error(spark, mid_dir):
    approx = {r["gl_account"]: r for r in jobs.approx_amount_quantiles(spark, mid_dir).collect()}
    values: dict[str, list[float]] = {}
    rows = _parsed(spark, mid_dir).where("amount_local_value IS NOT NULL").selectExpr(
        "gl_account", "CAST(abs(amount_local_value) AS DOUBLE) AS v")
    for acct, v in rows.collect():
        values.setdefault(acct, []).append(v)
    assert set(values) == set(approx)
    for acct, vs in values.items():
        vs.sort()
        n = len(vs)
        assert approx[acct]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == approx[acct][col]]
            assert ranks, f"{acct} {col} is not a value of the multiset"
            # Within 0.01·n of q·n, or the exact percentile's rank where no rank is that close.
            assert any(abs(r - q * n) <= 0.01 * n or r == math.ceil(q * n) for r in ranks)
