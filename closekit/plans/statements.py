"""Statements of account: the consolidated group, trial balances and the age of open items.

Each is built from sums that combine on the map side before they shuffle, so a
company with a third of all lines costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL, round_cents_sql
from closekit.functions.codes import clean_partner_code_sql, default_partner_sql
from closekit.operators.dimensions import checked_broadcast, dedup_scope_first

#: Consolidation methods whose units are added line by line.
ADDED_METHODS = ("FULL", "PROPORTIONAL")
#: Upper age in days of each column but the last.
AGES = {"days_0_30": 30, "days_31_60": 60, "days_61_90": 90}
OLDEST = "days_over_90"


def unit_shares(scopes: DataFrame) -> DataFrame:
    """Per month and unit, the share with which its figures enter the group's: month, unit_code, share.

    Units under the equity method, and shares that are no finite number, count 0.
    """
    methods = ", ".join(f"'{m}'" for m in ADDED_METHODS)
    finite = "conso_pct IS NOT NULL AND NOT isnan(conso_pct) AND abs(conso_pct) < double('infinity')"
    return dedup_scope_first(scopes).selectExpr(
        "month", "unit_code",
        f"CAST(CASE WHEN method IN ({methods}) AND {finite} THEN round(conso_pct, 6) ELSE 0 END AS DECIMAL(9, 6)) AS share",
    )


def consolidated_statement(clean: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per month and account: the units' amounts by share, what they hold against each other, and the rest.

    A position is eliminated by the smaller share of its two units; a partner
    outside the group's scope eliminates nothing.
    """
    shares = unit_shares(scopes)
    of = {side: checked_broadcast(shares.selectExpr("month AS _month", f"unit_code AS _{side}", f"share AS {side}_share")) for side in ("ru", "t1")}
    rows = clean.selectExpr("month", "ru", "t1", "ac", "CAST(coalesce(p_amount, 0) AS DECIMAL(26, 6)) AS amount")
    for side, share in of.items():
        rows = rows.join(share, F.expr(f"month = _month AND {side} = _{side}"), "left").drop("_month", f"_{side}")
    rows = rows.selectExpr(
        "month", "ac", "amount * coalesce(ru_share, 0BD) AS added",
        "amount * least(coalesce(ru_share, 0BD), coalesce(t1_share, 0BD)) AS held",
    )
    sums = rows.groupBy("month", "ac").agg(F.sum("added").alias("added"), F.sum("held").alias("held"))
    rounded = sums.selectExpr("month", "ac", f"{round_cents_sql('added')} AS aggregated", f"{round_cents_sql('held')} AS eliminated")
    return rounded.selectExpr("*", f"CAST(aggregated - eliminated AS {MONEY_SQL}) AS consolidated")


def trial_balance(lines: DataFrame, year: int) -> DataFrame:
    """Opening balance, debits, credits and closing balance per company, local account and month of `year`.

    `lines` are parsed ledger lines. An account has a row for every month from its
    first posting on. A month's sums are added to its own row and to the opening
    balance of each later one, so no account's months have to be put in order.
    """
    amount = "amount_local_value"
    dated = lines.where(f"pe < make_date({year + 1}, 1, 1) AND {amount} IS NOT NULL").selectExpr(
        "company_code", "gl_account", f"IF(pe < make_date({year}, 1, 1), 0, month(pe)) AS posted",
        f"greatest({amount}, 0) AS debit", f"least({amount}, 0) AS credit",
    )
    monthly = dated.groupBy("company_code", "gl_account", "posted").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    spread = monthly.selectExpr("*", "explode(sequence(greatest(posted, 1), 12)) AS month")
    money = lambda what, when: f"CAST(coalesce(sum({what}) FILTER (WHERE {when}), 0) AS {MONEY_SQL})"
    return (
        spread.groupBy("company_code", "gl_account", "month")
        .agg(
            F.expr(f"{money('debit + credit', 'posted < month')} AS opening"),
            F.expr(f"{money('debit', 'posted = month')} AS debit"),
            F.expr(f"{money('credit', 'posted = month')} AS credit"),
        )
        .selectExpr(
            "company_code", "gl_account", f"make_date({year}, month, 1) AS period", "opening", "debit", "credit",
            f"CAST(opening + debit + credit AS {MONEY_SQL}) AS closing",
        )
    )


def partner_ageing(lines: DataFrame, account_map: DataFrame, day: str) -> DataFrame:
    """Open items per company, balance-sheet account and partner on `day` (yyyy-mm-dd), by age.

    `lines` are parsed ledger lines. Payments clear the oldest items first, so
    what is open are the newest items that make up the balance. Sums per age and
    sign therefore suffice, and no group's lines have to be put in order.
    """
    balance_sheet = account_map.where("ac LIKE 'A%' OR ac LIKE 'P%'").select(F.col("gl_account").alias("_gl")).distinct()
    partner = default_partner_sql(clean_partner_code_sql("trading_partner"))
    items = lines.where(f"pe <= DATE'{day}' AND amount_local_value IS NOT NULL").join(
        checked_broadcast(balance_sheet), F.expr("gl_account = _gl"), "left_semi"
    ).selectExpr("company_code", "gl_account", f"{partner} AS t1", f"datediff(DATE'{day}', pe) AS age", "amount_local_value AS amount")
    bounds = [-1, *AGES.values()]
    sums = [
        F.expr(f"coalesce(sum(amount) FILTER (WHERE amount {sign} 0 AND age > {young} AND age <= {old}), 0) AS {side}_{name}")
        for side, sign in (("debit", ">"), ("credit", "<"))
        for young, (name, old) in zip(bounds, AGES.items())
    ]
    open_items = items.groupBy("company_code", "gl_account", "t1").agg(F.expr(f"CAST(sum(amount) AS {MONEY_SQL}) AS balance"), *sums)
    left, columns = "balance", []
    for name in AGES:
        part = f"IF(balance > 0, least({left}, debit_{name}), greatest({left}, credit_{name}))"
        open_items = open_items.selectExpr("*", f"CAST({part} AS {MONEY_SQL}) AS {name}")
        columns.append(name)
        left = f"(balance - {' - '.join(columns)})"
    return open_items.where("balance <> 0").selectExpr(
        "company_code", "gl_account", "t1", "balance", *columns, f"CAST({left} AS {MONEY_SQL}) AS {OLDEST}"
    )
