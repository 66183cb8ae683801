"""Matching lines one to one against trying every pair, and replacing files in a stored ledger."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import ledger
from closekit.plans.matching import match_lines, matched
from closekit.sources.resent import create_store, replace_files, stored_lines

some_lines = st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 14)), max_size=12)


def matched_by_trial(claims, counters):
    pairs = sorted(
        (abs(day - other_day), document, other, day, other_day, n, m)
        for n, (document, day) in enumerate(claims)
        for m, (other, other_day) in enumerate(counters)
        if abs(day - other_day) <= 5
    )
    used, free, found = set(), set(), []
    for *_, n, m in pairs:
        if n not in used and m not in free:
            used.add(n)
            free.add(m)
            found.append((claims[n], counters[m]))
    found += [(line, None) for n, line in enumerate(claims) if n not in used]
    return found + [(None, line) for m, line in enumerate(counters) if m not in free]


@settings(max_examples=1_500, deadline=None)
@given(some_lines, some_lines)
def test_matches_like_a_walk_through_all_pairs(claims, counters):
    assert Counter(matched(claims, counters)) == Counter(matched_by_trial(claims, counters))


def test_lines_match_only_within_their_key_and_days(spark):
    day = lambda n: date(2020, 1, 1) + timedelta(n)
    key = "company_code string, partner string, document_currency string, amount decimal(38, 6), "
    claims = [("1", "3", "EUR", Decimal(10), "a", day(0)), ("1", "3", "EUR", Decimal(10), "b", day(30)), ("1", "3", None, Decimal(10), "c", day(0)), ("2", "3", "EUR", Decimal(10), "d", day(0))]
    counters = [("1", "3", "EUR", Decimal(10), "x", day(5)), ("1", "3", "EUR", Decimal(10), "y", day(36)), ("1", "3", None, Decimal(10), "z", day(0))]
    found = match_lines(
        spark.createDataFrame(claims, key + "document_number string, pe date"),
        spark.createDataFrame(counters, key + "counter_document string, counter_pe date"),
    ).select("document_number", "pe", "counter_document", "counter_pe")
    expected = {
        ("a", day(0), "x", day(5)), ("b", day(30), None, None), (None, None, "y", day(36)),
        ("c", day(0), None, None), (None, None, "z", day(0)), ("d", day(0), None, None),
    }
    assert {tuple(row) for row in found.collect()} == expected


def test_a_resent_file_replaces_its_lines_and_no_others(spark, tmp_path):
    line = lambda file, number, text=None: {"source_file": file, "document_number": number, "item": "1", "text": text}
    stored = ledger(spark, [line("a", "1"), line("a", "1"), line("a", "2", "x"), line("b", "3"), line("c", "4")])
    store = str(tmp_path / "store")
    create_store(stored, store)
    delivery = ledger(spark, [line("a", "1"), line("a", "2", "y"), line("new", "5")])
    files = spark.createDataFrame([("a",), ("c",), ("new",)], "source_file string")

    changes = replace_files(spark, store, delivery, files).select("source_file", "document_number", "text", "copies_before", "copies_after")
    assert {tuple(row) for row in changes.collect()} == {
        ("a", "1", None, 2, 1), ("a", "2", "x", 1, 0), ("a", "2", "y", 0, 1), ("c", "4", None, 1, 0), ("new", "5", None, 0, 1),
    }
    now = sorted((row.source_file, row.document_number) for row in stored_lines(spark, store).collect())
    assert now == [("a", "1"), ("a", "2"), ("b", "3"), ("new", "5")]
    assert replace_files(spark, store, delivery, files).collect() == []
    assert stored_lines(spark, store).count() == 4
