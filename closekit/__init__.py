"""closekit: a financial close on Spark.

Turns year-to-date consolidation packages into monthly movements, cleans
and enriches general-ledger lines with month-by-month master data, and
reconciles the two, as DataFrame operators that run at cluster scale.
"""

__version__ = "0.1.0"
