"""Date and amount parsing against a plain-Python reading of the same rules, on generated text."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from closekit.functions import amounts, dates


def python_posting_date(text: str | None) -> date | None:
    if text is None:
        return None
    head = text.split(" ", 1)[0]
    for pattern, order in ((r"(\d{4})/(\d{1,2})/(\d{1,2})", (1, 2, 3)), (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 2, 1)),
                           (r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3))):
        m = re.fullmatch(pattern, head, flags=re.ASCII)
        if m:
            try:
                return date(*(int(m.group(i)) for i in order))
            except ValueError:
                return None
    return None


def python_amount(text: str | None) -> Decimal | None:
    if text is None:
        return None
    t = text.replace(",", "").strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t, flags=re.ASCII):
        return None
    try:
        return Decimal(t).quantize(Decimal("0.000001"))
    except InvalidOperation:
        return None


parts = st.integers(0, 40).map(str) | st.integers(1990, 2030).map(str) | st.sampled_from(["02", "00", "1", "x"])
date_texts = st.one_of(
    st.none(),
    st.builds(lambda a, b, c, sep, tail: f"{a}{sep}{b}{sep}{c}{tail}", parts, parts, parts,
              st.sampled_from(["/", "-", "."]), st.sampled_from(["", " 00:00:00", "x", " "])),
    st.text(alphabet="0123456789/- :", max_size=12),
)
amount_texts = st.one_of(
    st.none(),
    st.decimals(min_value=-10**9, max_value=10**9, places=2).map(lambda d: f"{d:,}"),
    st.text(alphabet="0123456789,.-+ an/", max_size=10),
)


def _spark_values(spark, sql: str, values: list) -> list:
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.selectExpr("i", sql).orderBy("i").collect()]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(date_texts, min_size=1, max_size=60))
def test_posting_dates_match_python(spark, values):
    assert _spark_values(spark, dates.parse_posting_date_sql("v"), values) == [python_posting_date(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(amount_texts, min_size=1, max_size=60))
def test_amounts_match_python(spark, values):
    got = _spark_values(spark, amounts.parse_amount_sql("v"), values)
    assert got == [python_amount(v) for v in values]
    bad = _spark_values(spark, amounts.is_bad_amount_sql("v"), values)
    assert bad == [v is not None and python_amount(v) is None for v in values]
