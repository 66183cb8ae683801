"""Year-to-date balances to monthly movements.

``Y(m, k)`` is the YTD balance of key ``k`` in month ``m``. The movement of
month m is ``Y(m, k) − Y(m−1, k)``, an absent side counting 0, so a key that
vanishes books a reversal of its last balance.

Rather than joining each month to the previous one, every YTD row is sent to
two months: to its own month as the current balance and to the next month as
the previous balance. One aggregation on (month, key) then sees both sides:
one shuffle with map-side partial aggregation, no join, and a plan whose size
does not depend on the number of months. Keys hash over all partitions; a hot
unit is spread by its other key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL


def _complete(key: list[str]) -> str:
    return " AND ".join(f"{k} IS NOT NULL" for k in ["month", *key])


def ytd_balances(df: DataFrame, key: list[str], amount: str = "p_amount") -> DataFrame:
    """Y(m, k) as ``ytd`` per (month, key); rows with a null key part left out, null amounts 0."""
    return (
        df.where(_complete(key))
        .groupBy("month", *key)
        .agg(F.expr(f"CAST(sum(coalesce({amount}, 0)) AS {MONEY_SQL}) AS ytd"))
    )


def month_pairs(
    df: DataFrame, key: list[str], last_month: int, amount: str = "p_amount", first_month: int = 1
) -> DataFrame:
    """Per (month, key): ``cur`` = Y(m, k) and ``prev`` = Y(m−1, k), null where the key is absent.

    Months first_month..last_month where the key is present in m or m−1.
    Rows with a null key part are left out; null amounts count 0. One shuffle.
    """
    x = f"CAST(coalesce({amount}, 0) AS {MONEY_SQL})"
    none = f"CAST(NULL AS {MONEY_SQL})"
    sides = (
        f"inline(array(named_struct('m', month, 'cur', {x}, 'prev', {none}),"
        f" named_struct('m', month + 1, 'cur', {none}, 'prev', {x})))"
    )
    return (
        df.where(_complete(key))
        .selectExpr(*key, sides)
        .where(f"m BETWEEN {first_month} AND {last_month}")
        .groupBy(F.col("m").alias("month"), *key)
        .agg(F.expr("sum(cur) AS cur"), F.expr("sum(prev) AS prev"))
    )


def ytd_to_monthly(df: DataFrame, key: list[str], last_month: int = 12, amount: str = "p_amount") -> DataFrame:
    """Movement(m, k) = Y(m, k) − Y(m−1, k), months 1..last_month, absent sides counting 0.

    One row per key and month where the key appears in m or m−1; zero
    movements stay, nothing is rounded. The movements of months 1..m add up
    to Y(m, k).
    """
    pairs = month_pairs(df, key, last_month, amount)
    return pairs.selectExpr(
        "month", *key, f"CAST(coalesce(cur, 0) - coalesce(prev, 0) AS {MONEY_SQL}) AS {amount}"
    )


def vanished_keys(df: DataFrame, key: list[str], last_month: int = 12, amount: str = "p_amount") -> DataFrame:
    """Keys present in month m−1 and absent in m (m = 2..last_month), with Y(m−1, k)."""
    pairs = month_pairs(df, key, last_month, amount, first_month=2)
    return pairs.where("cur IS NULL AND prev IS NOT NULL").selectExpr(
        *key, "month", f"CAST(prev AS {MONEY_SQL}) AS previous_ytd"
    )
