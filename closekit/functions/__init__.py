"""Column expressions of the close: code cleaning, dates and amounts.

Each function comes in two forms: ``*_sql(column_name)`` returns Spark SQL
text, which operators compose into ``where``/``selectExpr`` clauses, and the
plain form returns the same expression as a ``Column``. All of them are
built-in Spark SQL, so they stay inside whole-stage code generation; none
needs a Python UDF.
"""

from closekit.functions.amounts import (
    is_bad_amount,
    is_bad_amount_sql,
    parse_amount,
    parse_amount_sql,
    round_cents,
    round_cents_sql,
)
from closekit.functions.codes import (
    clean_partner_code,
    clean_partner_code_sql,
    default_partner,
    default_partner_sql,
    empty_to_null_sql,
    month_from_filename,
    month_from_filename_sql,
)
from closekit.functions.dates import (
    is_bad_posting_date,
    is_bad_posting_date_sql,
    parse_posting_date,
    parse_posting_date_sql,
    parse_slash_date_sql,
    period_start_sql,
)

__all__ = [
    "clean_partner_code", "clean_partner_code_sql", "default_partner", "default_partner_sql",
    "empty_to_null_sql", "month_from_filename", "month_from_filename_sql",
    "is_bad_posting_date", "is_bad_posting_date_sql", "parse_posting_date",
    "parse_posting_date_sql", "parse_slash_date_sql", "period_start_sql",
    "is_bad_amount", "is_bad_amount_sql", "parse_amount", "parse_amount_sql", "round_cents",
    "round_cents_sql",
]
