"""Third-party residual: derive third-party balances from intercompany detail.

A package reports per (unit, account, flow, audit id) a blank-partner total
and lines per named intercompany partner. The third-party balance is the
total minus the named lines. One shuffle: a partial + final aggregation on
the group key; the named rows pass through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL
from closekit.schemas import RESIDUAL_GROUP, THIRD_PARTY


def third_party_residual(
    df: DataFrame,
    group=RESIDUAL_GROUP,
    partner: str = "d_t1",
    amount: str = "p_amount",
    third_party: str = THIRD_PARTY,
) -> DataFrame:
    """Named-partner rows unchanged plus one third-party row per fully keyed group.

    residual = Σ null-partner amounts − Σ named amounts (null amounts count 0);
    a group with named rows only gets minus their sum. Null-partner rows never
    come out. Output columns: month, the group keys, the partner, the amount.
    """
    keys = ["month", *group]
    named = df.where(f"{partner} IS NOT NULL").selectExpr(
        *keys, partner, f"CAST({amount} AS {MONEY_SQL}) AS {amount}"
    )
    signed = f"coalesce(CASE WHEN {partner} IS NULL THEN {amount} ELSE -{amount} END, 0)"
    residual = (
        df.where(" AND ".join(f"{k} IS NOT NULL" for k in keys))
        .groupBy(*keys)
        .agg(F.expr(f"CAST(sum({signed}) AS {MONEY_SQL}) AS {amount}"))
        .selectExpr(*keys, f"'{third_party}' AS {partner}", amount)
    )
    return named.unionByName(residual)
