"""Why the close looks as it does: causes of differences, a unit's history, and accounts that lack a mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL
from closekit.operators.dimensions import dedup_scope_first
from closekit.schemas import SCOPE_ATTRIBUTES

#: Suggestions per account.
SUGGESTIONS = 3


def explain_differences(differences: DataFrame) -> DataFrame:
    """Per unit, account and month, how much of the differences cancels out, and between what.

    `differences` has a row per close key and posting day. Amounts are summed in
    three steps: over the days, then over the partners, then over all other codes.
    What a step takes from the absolute sums has cancelled there.
    """
    unit, codes = ["ru", "ac", "period"], ["fl", "au", "scope"]
    by_partner = (
        differences.withColumn("period", F.trunc("pe", "month"))
        .groupBy(*unit, *codes, "t1")
        .agg(F.sum("p_amount").alias("amount"), F.sum(F.abs("p_amount")).alias("gross"))
    )
    by_code = by_partner.groupBy(*unit, *codes).agg(
        F.sum("amount").alias("amount"), F.sum("gross").alias("gross"), F.sum(F.abs("amount")).alias("partners")
    )
    whole = by_code.groupBy(*unit).agg(
        F.sum("amount").alias("gap"), F.sum("gross").alias("gross"), F.sum("partners").alias("partners"), F.sum(F.abs("amount")).alias("codes")
    )
    money = lambda what, name: f"CAST({what} AS {MONEY_SQL}) AS {name}"
    return whole.selectExpr(
        *unit, money("gross", "gross"), money("gross - partners", "by_day"), money("partners - codes", "by_partner"),
        money("codes - abs(gap)", "by_coding"), money("gap", "gap"),
    )


def unit_history(scopes_by_year: dict[int, DataFrame]) -> DataFrame:
    """Each unit's attributes with the dates from and to which they held.

    `scopes_by_year` has the scanned scope lines of consecutive years. A month
    that doesn't list a unit leaves its attributes as they were; months_unlisted
    counts such months. The latest row of a unit has no end.
    """
    years = sorted(scopes_by_year)
    listed = None
    for year in years:
        rows = dedup_scope_first(scopes_by_year[year]).where("month IS NOT NULL").selectExpr(
            "unit_code", f"{(year - years[0]) * 12} + month - 1 AS month",
            f"struct({', '.join(SCOPE_ATTRIBUTES)}) AS attributes",
        )
        listed = rows if listed is None else listed.unionByName(rows)
    # a unit has at most one row per month
    unit = Window.partitionBy("unit_code").orderBy("month")
    same = F.col("attributes").eqNullSafe(F.lag("attributes").over(unit)) & (F.row_number().over(unit) > 1)
    runs = listed.withColumn("new", (~same).cast("int")).withColumn("run", F.sum("new").over(unit))
    runs = runs.groupBy("unit_code", "run").agg(
        F.min("month").alias("month"), F.count("*").alias("listed"), F.first("attributes").alias("attributes")
    )
    runs = runs.withColumn("next", F.lead("month").over(unit))
    first = f"make_date({years[0]}, 1, 1)"
    return runs.selectExpr(
        "unit_code", f"CAST(add_months({first}, month) AS DATE) AS valid_from",
        f"date_sub(add_months({first}, next), 1) AS valid_to", "attributes.*",
        f"CAST(coalesce(next, {12 * len(years)}) - month - listed AS BIGINT) AS months_unlisted",
    )


def suggest_account_mappings(ledger: DataFrame, account_map: DataFrame) -> DataFrame:
    """Up to SUGGESTIONS consolidation accounts for each unmapped local account: gl_account, place, ac, score.

    Two accounts are alike if they are posted together with the same others: the
    score is the cosine of their counts of common documents. Documents with the same accounts are
    counted first, so pairs are made once per combination and not per document.
    """
    documents = ledger.groupBy("company_code", "document_number").agg(F.array_sort(F.collect_set("gl_account")).alias("accounts"))
    combinations = documents.where(F.size("accounts") > 1).groupBy("accounts").agg(F.count("*").alias("documents"))
    pairs = combinations.select("accounts", "documents", F.explode("accounts").alias("a")).select("a", F.explode("accounts").alias("b"), "documents")
    exact = lambda column: F.sum(column).cast("decimal(38, 0)")
    together = pairs.where("a <> b").groupBy("a", "b").agg(F.sum("documents").cast("decimal(19, 0)").alias("w"))
    lengths = together.groupBy("a").agg(exact(F.col("w") * F.col("w")).alias("length"))

    mapped = account_map.where("ac IS NOT NULL").select(F.col("gl_account").alias("m"), "ac").distinct()
    unmapped = lengths.join(mapped, F.col("a") == F.col("m"), "left_anti").select(F.col("a").alias("u"), F.col("length").alias("u_length"))
    known = lengths.join(mapped.select("m").distinct(), F.col("a") == F.col("m")).select("m", F.col("length").alias("m_length"))
    asked = together.join(unmapped, F.col("a") == F.col("u")).select("u", "u_length", "b", F.col("w").alias("u_w"))
    offered = together.join(known, F.col("a") == F.col("m")).select("m", "m_length", "b", F.col("w").alias("m_w"))
    likeness = asked.join(offered, "b").groupBy("u", "m", "u_length", "m_length").agg(exact(F.col("u_w") * F.col("m_w")).alias("common"))
    score = F.col("common").cast("double") / (F.sqrt(F.col("u_length").cast("double")) * F.sqrt(F.col("m_length").cast("double")))
    best = likeness.withColumn("score", F.round(score, 6)).join(mapped, "m").groupBy("u", "ac").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("score"), "ac"))
    ranked = best.where("score > 0").withColumn("place", place).where(F.col("place") <= SUGGESTIONS)
    return ranked.select(F.col("u").alias("gl_account"), "place", "ac", "score")
