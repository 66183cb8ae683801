"""Reference SQL of the close's queries, one ``<query>.sql`` file per query.

Each file states what its query returns in plain SQL over the close's
tables (registered as views under their table names). A file may read the
result of another query as if it were a table of that query's name;
``reference_sql`` inlines those as common table expressions. The SQL runs on
DuckDB and serves as an independent check of the DataFrame pipelines.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have a reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


@cache
def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _depends(name: str) -> list[str]:
    body = re.sub(r"--[^\n]*", "", _text(name))
    words = set(re.findall(r"\b[a-z_]+\b", body))
    return [n for n in names() if n != name and n in words]


def reference_sql(name: str) -> str:
    """The query's SQL with the queries it reads inlined as CTEs, dependencies first."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _depends(n):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    body = _text(name).strip().rstrip(";")
    ctes = [f"{n} AS (\n{_text(n).strip().rstrip(';')}\n)" for n in order if n != name]
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\n" + _strip_leading_with(body)


def _strip_leading_with(body: str) -> str:
    """Merge a query's own WITH list into the outer one."""
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).lstrip()
    if text.upper().startswith("WITH "):
        return ", " + text[5:]
    return text
