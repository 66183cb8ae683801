"""Posting dates and periods.

Ledger exports write posting dates as yyyy/M/d, d/M/yyyy or ISO yyyy-M-d,
sometimes followed by a time. The year is the only four-digit part, so the
forms cannot be confused and the form is chosen per value, not per file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \\z is the end of the text; $ would also allow a line break after it.
YMD_SLASH = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\\z"
YMD = r"^[0-9]{4}(/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{1,2}\\z"
DMY_SLASH = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\z"


def _year_first_sql(text: str, pattern: str) -> str:
    """WHEN branch: the calendar date of a text that names the year first; null for impossible days."""
    return f"WHEN {text} RLIKE '{pattern}' THEN try_cast(replace({text}, '/', '-') AS DATE)"


def parse_posting_date_sql(c: str) -> str:
    """Cut at the first space (dropping any time), then read yyyy/M/d, d/M/yyyy or yyyy-M-d.

    One match tells the form and plain text functions reorder the parts, as every ledger line pays for this.
    """
    head = f"substring_index({c}, ' ', 1)"
    day_first = ", ".join(f"split_part({head}, '/', {part})" for part in (3, 2, 1))
    return (
        f"CASE {_year_first_sql(head, YMD)} "
        f"WHEN {head} RLIKE '{DMY_SLASH}' THEN try_cast(concat_ws('-', {day_first}) AS DATE) END"
    )


def parse_slash_date_sql(c: str) -> str:
    """A date written yyyy/M/d (entry and document dates), else null."""
    return f"CASE {_year_first_sql(c, YMD_SLASH)} END"


def is_bad_posting_date_sql(c: str) -> str:
    """A non-null posting date that cannot be read; such lines go to quarantine."""
    return f"({c} IS NOT NULL AND {parse_posting_date_sql(c)} IS NULL)"


def period_start_sql(year: int | str, month: str) -> str:
    """First day of (year, month)."""
    return f"make_date({year}, {month}, 1)"


def parse_posting_date(c: str) -> Column:
    return F.expr(parse_posting_date_sql(c))


def is_bad_posting_date(c: str) -> Column:
    return F.expr(is_bad_posting_date_sql(c))
