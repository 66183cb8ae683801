"""Joins of facts to the close's small dimensions: scopes, labels, account map.

A dimension is broadcast only after a bounded count proves it small
(``checked_broadcast``); beyond the bound the join is left to Spark's
shuffle join with adaptive execution. A broadcast join never shuffles the
fact side, so a hot company or unit costs nothing here.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.schemas import EXTERNAL_METHOD, OTHER_LABEL, SCOPE_ATTRIBUTES, SCOPE_COLUMNS

# Row bound under which a dimension is broadcast to every task.
BROADCAST_ROW_LIMIT = 500_000


_CHECKED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check is bounded
    however large the table turns out to be. The answer is kept for the
    DataFrame object, whose plan and file listing do not change.
    """
    known = _CHECKED.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def checked_broadcast(df: DataFrame, small: bool | None = None, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven small, else leave it to a shuffle join.

    ``small`` passes an earlier proof (for example the row count of the
    table ``df`` derives from without fan-out); when None, ``df`` is counted.
    """
    if small is None:
        small = fits_broadcast(df, max_rows)
    return F.broadcast(df) if small else df


def dedup_scope_first(scopes: DataFrame) -> DataFrame:
    """One scope row per (month, unit_code): the first in sheet order (lowest row_no).

    An aggregation rather than a window: partial aggregation keeps only the
    first row seen per key on the map side.
    """
    rest = [c for c in SCOPE_COLUMNS if c not in ("unit_code", "row_no")]
    first = "min_by(named_struct(" + ", ".join(f"'{c}', {c}" for c in rest) + "), row_no) AS r"
    return (
        scopes.groupBy("month", "unit_code")
        .agg(F.expr("min(row_no) AS row_no"), F.expr(first))
        .selectExpr("month", *[c if c in ("row_no", "unit_code") else f"r.{c} AS {c}" for c in SCOPE_COLUMNS])
    )


def label_of(
    df: DataFrame, labels: DataFrame, scope_col: str = "scope", out: str = "label", small: bool | None = None
) -> DataFrame:
    """Add the reporting label of a scope name (exact match); 'OTHER' when unknown or null.

    Scope names are unique in ``labels``, so the join never multiplies rows.
    """
    dim = checked_broadcast(labels.selectExpr("scope_name AS _label_key", "label AS _label_value"), small)
    joined = df.join(dim, F.expr(f"{scope_col} = _label_key"), "left")
    return joined.withColumn(out, F.expr(f"coalesce(_label_value, '{OTHER_LABEL}')")).drop(
        "_label_key", "_label_value"
    )


def map_scope_label(scopes: DataFrame, labels: DataFrame) -> DataFrame:
    """row_no, the scope as given and its reporting label."""
    return label_of(scopes.select("row_no", "scope"), labels).select("row_no", "scope", "label")


def join_package_scope(
    clean: DataFrame, scopes: DataFrame, labels: DataFrame, small: bool | None = None
) -> DataFrame:
    """Add the month's scope label by reporting unit.

    Every scope row of the month listing the unit joins (a unit listed twice
    doubles the row); a unit not listed gets a null scope name, labelled
    'OTHER'. Null units never match. ``small`` states that scopes and labels
    are proven small; when None they are counted.
    """
    if small is None:
        small = fits_broadcast(scopes) and fits_broadcast(labels)
    dim = label_of(
        scopes.selectExpr("month AS _month", "unit_code AS _unit", "scope AS _scope"),
        labels, scope_col="_scope", out="_label", small=small,
    ).select("_month", "_unit", "_label")
    dim = checked_broadcast(dim, small)
    return (
        clean.join(dim, F.expr("month = _month AND ru = _unit"), "left")
        .withColumn("scope", F.expr(f"coalesce(_label, '{OTHER_LABEL}')"))
        .drop("_month", "_unit", "_label")
    )


def unit_attributes(scopes: DataFrame, labels: DataFrame | None = None, small: bool | None = None) -> DataFrame:
    """First scope row per (month, unit) with its attributes.

    With ``labels`` the scope name is replaced by its reporting label.
    """
    first = dedup_scope_first(scopes).select("month", "unit_code", *SCOPE_ATTRIBUTES)
    if labels is None:
        return first
    return label_of(first, labels, out="_label", small=small).withColumn("scope", F.col("_label")).drop("_label")


def join_unit_attributes(
    lines: DataFrame, attributes: DataFrame, month_col: str = "month", unit_col: str = "company_code",
    small: bool | None = None,
) -> DataFrame:
    """Add the unit's scope attributes for the month; nulls when the unit is not listed."""
    dim = checked_broadcast(
        attributes.selectExpr("month AS _month", "unit_code AS _unit", *SCOPE_ATTRIBUTES), small
    )
    cond = F.expr(f"{month_col} = _month AND {unit_col} = _unit")
    return lines.join(dim, cond, "left").drop("_month", "_unit")


def join_partner_method(
    lines: DataFrame, attributes: DataFrame, month_col: str = "month", partner_col: str = "partner",
    small: bool | None = None,
) -> DataFrame:
    """Add ``t1_method``: the partner's consolidation method that month, else 'External'."""
    dim = checked_broadcast(
        attributes.selectExpr("month AS _pmonth", "unit_code AS _punit", "method AS _pmethod"), small
    )
    cond = F.expr(f"{month_col} = _pmonth AND {partner_col} = _punit")
    return (
        lines.join(dim, cond, "left")
        .withColumn("t1_method", F.expr(f"coalesce(_pmethod, '{EXTERNAL_METHOD}')"))
        .drop("_pmonth", "_punit", "_pmethod")
    )


def join_account_map(
    lines: DataFrame, account_map: DataFrame, account_col: str = "gl_account", small: bool | None = None
) -> DataFrame:
    """Add ``ac`` from the account map; a local account mapped twice doubles the line."""
    dim = checked_broadcast(account_map.selectExpr("gl_account AS _gl", "ac"), small)
    return lines.join(dim, F.expr(f"{account_col} = _gl"), "left").drop("_gl")
