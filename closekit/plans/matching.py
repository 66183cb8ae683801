"""Matching the intercompany lines of two units' books one to one."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL
from closekit.functions.codes import clean_partner_code_sql

#: Lines can only match if these are equal. A null equals nothing.
MATCH_KEY = ["company_code", "partner", "document_currency", "amount"]
#: Days that may lie between two matching lines.
MOST_DAYS = 5
#: Amounts are compared after rounding away from zero to a multiple of this.
ROUNDED_TO = 10

Line = tuple[str, int]
Pair = tuple[Line | None, Line | None]


def intercompany_claims(lines: DataFrame) -> DataFrame:
    """Parsed ledger lines on a partner of the group: the match key, document_number and pe."""
    rounded = f"sign(amount_doc_value) * ceil(abs(amount_doc_value) / {ROUNDED_TO}) * {ROUNDED_TO}"
    return lines.where("pe IS NOT NULL AND amount_doc_value <> 0").selectExpr(
        "company_code", f"{clean_partner_code_sql('trading_partner')} AS partner", "document_currency",
        f"CAST({rounded} AS {MONEY_SQL}) AS amount", "document_number", "pe",
    ).where("partner LIKE '3%'")


def matched(claims: list[Line], counters: list[Line], most_days: int = MOST_DAYS) -> Iterator[Pair]:
    """Pair lines (document, day) that are at most `most_days` apart, the closest first.

    Among pairs equally far apart, the order is by document, counter document and
    then the days. Each line is used once; those left over come with None.
    """
    free = sorted(claims)
    by_day: dict[int, list[str]] = defaultdict(list)
    for document, day in counters:
        by_day[day].append(document)
    for waiting in by_day.values():
        heapify(waiting)
    for apart in range(most_days + 1):
        left: list[Line] = []
        for _, group in groupby(free, key=lambda line: line[0]):
            same = list(group)
            # the best counter-line of each claim; another claim may have taken it by the time it is looked at
            best = [offer for n, line in enumerate(same) for offer in _offers(by_day, line, apart, n)]
            heapify(best)
            taken: set[int] = set()
            while best:
                counter, _, day, n = heappop(best)
                if n in taken:
                    continue
                waiting = by_day[day]
                if waiting and waiting[0] == counter:
                    heappop(waiting)
                    taken.add(n)
                    yield same[n], (counter, day)
                elif waiting:
                    heappush(best, (waiting[0], same[n][1], day, n))
            left += [line for n, line in enumerate(same) if n not in taken]
        free = left
    yield from ((line, None) for line in free)
    yield from ((None, (document, day)) for day, waiting in by_day.items() for document in waiting)


def _offers(by_day: dict[int, list[str]], line: Line, apart: int, n: int) -> Iterator[tuple[str, int, int, int]]:
    for day in {line[1] - apart, line[1] + apart}:
        if by_day.get(day):
            yield by_day[day][0], line[1], day, n


def match_lines(claims: DataFrame, counters: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """Each accepted pair of lines, and each line left over with the other side's columns null.

    `claims` has the match key, document_number and pe, `counters` the match key,
    counter_document and counter_pe. A task holds together only lines with one
    match key between which no more than `most_days` pass without a line.
    """
    sides = claims.selectExpr(*MATCH_KEY, "0 AS side", "document_number AS document", "pe AS day").unionByName(
        counters.selectExpr(*MATCH_KEY, "1 AS side", "counter_document AS document", "counter_pe AS day")
    )
    complete = F.expr(" AND ".join(f"{c} IS NOT NULL" for c in [*MATCH_KEY, "document", "day"]))
    lines = sides.where(complete).withColumn("amount", F.col("amount").cast("string")).withColumn("day", F.unix_date("day"))
    in_order = Window.partitionBy(*MATCH_KEY).orderBy("day")
    apart = F.coalesce((F.col("day") - F.lag("day").over(in_order) > most_days).cast("int"), F.lit(0))
    lines = lines.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(in_order))
    group = [*MATCH_KEY, "stretch"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in [*group, "side", "document", "day"]), strict=True))
        found: list[tuple] = []
        for key, members in groupby(rows, key=lambda row: row[:5]):
            books: tuple[list[Line], list[Line]] = ([], [])
            for *_, side, document, day in members:
                books[side].append((document, day))
            found += [(*key[:4], *(claim or (None, None)), *(counter or (None, None))) for claim, counter in matched(*books, most_days)]
            if len(found) > 10_000:
                yield _frame(found)
                found = []
        yield _frame(found)

    ordered = lines.select(*group, "side", "document", "day").repartition(*MATCH_KEY).sortWithinPartitions(*group)
    schema = "company_code string, partner string, document_currency string, amount string, document_number string, pe int, counter_document string, counter_pe int"
    pairs = ordered.mapInPandas(run, schema)
    pairs = pairs.selectExpr(
        *MATCH_KEY[:3], f"CAST(amount AS {MONEY_SQL}) AS amount", "document_number", "date_from_unix_date(pe) AS pe",
        "counter_document", "date_from_unix_date(counter_pe) AS counter_pe",
    )
    alone = sides.where(~complete).selectExpr(
        *MATCH_KEY, "IF(side = 0, document, NULL) AS document_number", "IF(side = 0, day, NULL) AS pe",
        "IF(side = 1, document, NULL) AS counter_document", "IF(side = 1, day, NULL) AS counter_pe",
    )
    return pairs.unionByName(alone)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    columns = [*MATCH_KEY, "document_number", "pe", "counter_document", "counter_pe"]
    return pd.DataFrame(rows, columns=columns).astype({"pe": "Int32", "counter_pe": "Int32"})
