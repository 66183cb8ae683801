"""Column names, types and fixed codes of the financial close.

Codes are always text (leading zeros kept) and money is an exact decimal, so
sums and zero tests never suffer from binary floating point residues.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 6)

# Analysis dimensions of a package line; a consolidation total has none of them set.
PACKAGE_DIMENSIONS = [
    "d_clientes", "d_produtos", "d_t2", "d_le", "d_nu", "d_dest", "d_area", "d_mu", "d_pmu",
]

PACKAGE_TEXT_COLUMNS = [
    "source_file", "d_ca", "d_dp", "d_pe", "d_ru", "d_oru", "d_ac", "d_fl", "d_au", "d_t1",
    *PACKAGE_DIMENSIONS,
]

# Layout of a scanned package: month first, then the file's columns.
PACKAGE_COLUMNS = ["month", *PACKAGE_TEXT_COLUMNS, "p_amount"]

# Keys of a package total group: one third-party residual row is derived per group.
RESIDUAL_GROUP = ["d_ca", "d_dp", "d_pe", "d_ru", "d_ac", "d_fl", "d_au"]

# Close key of a movement (without the period).
CLOSE_KEY = ["ru", "ac", "fl", "au", "t1", "scope"]

SCOPE_COLUMNS = [
    "source_file", "row_no", "unit_code", "unit_description", "method",
    "conso_pct", "ownership_pct", "financial_pct", "scope", "currency",
]
SCOPE_ATTRIBUTES = [
    "unit_description", "method", "conso_pct", "ownership_pct", "financial_pct", "scope", "currency",
]

# The 32 ledger columns of the close layout, in export order.
LEDGER_COLUMNS = [
    "amount_local", "text", "trading_partner", "gl_account", "profit_center", "amount_doc",
    "order_no", "year_month", "company_code", "wbs_element", "purchasing_document", "material",
    "gl_amount", "assignment", "flow_type", "document_date", "document_number", "document_type",
    "user_name", "account", "aggregate_cost_center", "asset", "customer", "vendor",
    "document_currency", "document_header_text", "entry_date", "local_currency", "posting_date",
    "reference", "reversed_with", "item",
]

# Ledger columns some exports lack; they read as empty text.
OPTIONAL_LEDGER_COLUMNS = [
    "item", "aggregate_cost_center", "account", "profit_center", "asset", "flow_type", "vendor",
    "customer",
]

LEDGER_AMOUNTS = ["amount_local", "amount_doc", "gl_amount"]

# Header of each ledger column in the ERP export, as the export files name them.
LEDGER_HEADERS = {
    "amount_local": "Amount in local currency",
    "text": "Text",
    "trading_partner": "Trading partner",
    "gl_account": "G/L Account",
    "profit_center": "Profit Center",
    "amount_doc": "Amount in doc. curr.",
    "order_no": "Order",
    "year_month": "Year/month",
    "company_code": "Company Code",
    "wbs_element": "WBS element",
    "purchasing_document": "Purchasing Document",
    "material": "Material",
    "gl_amount": "General ledger amount",
    "assignment": "Assignment",
    "flow_type": "Flow Type",
    "document_date": "Document Date",
    "document_number": "Document Number",
    "document_type": "Document type",
    "user_name": "User Name",
    "account": "Account",
    "aggregate_cost_center": "Aggregate Cost Center",
    "asset": "Asset",
    "customer": "Customer",
    "vendor": "Vendor",
    "document_currency": "Document currency",
    "document_header_text": "Document Header Text",
    "entry_date": "Entry Date",
    "local_currency": "Local Currency",
    "posting_date": "Posting Date",
    "reference": "Reference",
    "reversed_with": "Reversed with",
    "item": "Item",
}

# Header of each scope workbook column, as the monthly scope workbooks name them.
SCOPE_HEADERS = {
    "unit_code": "Reporting unit (code)",
    "unit_description": "Reporting unit (description)",
    "method": "Revised method (Closing)",
    "conso_pct": "Revised Conso. (Closing)",
    "ownership_pct": "Revised Own. Int. (Closing)",
    "financial_pct": "Revised Fin. Int. (Closing)",
    "scope": "Scope",
    "currency": "D_CU",
}

# The enriched ledger in the reconciliation layout (43 columns).
ENRICHED_COLUMNS = [
    "p_amount", "text", "t1", "gl_account", "profit_center", "amount_doc", "order_no",
    "year_month", "ru", "wbs_element", "purchasing_document", "material", "gl_amount",
    "assignment", "flow_type", "document_date", "document_number", "document_type", "user_name",
    "account", "aggregate_cost_center", "asset", "customer", "vendor", "document_currency",
    "document_header_text", "entry_date", "local_currency", "pe", "reference", "reversed_with",
    "item", "au", "ac", "unit_description", "method", "conso_pct", "ownership_pct",
    "financial_pct", "scope", "currency", "t1_method", "fl",
]

MOVEMENT_COLUMNS = [*CLOSE_KEY, "pe", "p_amount"]

# Fixed codes of the close.
THIRD_PARTY = "S9999"          # partner code of third parties
LEDGER_AUDIT_ID = "0LIA01"     # audit id stamped on ledger lines
RESULT_FLOW = "F10"            # single flow of result accounts and ledger lines
RESULT_SOURCE_FLOW = "F99"     # the only flow reported on result accounts
EXCLUDED_ACCOUNT = "P8800000"  # account excluded together with flow F10
ACCOUNT_CLASSES = ("A", "P", "R")  # asset, liability, result
NEGATED_CLASSES = ("P", "R")       # classes whose sign is flipped
EXCLUDED_FLOW_FAMILIES = ("FA", "FB")
GROUP_UNIT_PREFIX = "3"
OTHER_LABEL = "OTHER"
EXTERNAL_METHOD = "External"
EMPTY_TOKENS = ("", "NA")      # package text read as missing

# Output names of the close run, per reporting year.
def output_names(year: int) -> dict[str, str]:
    return {
        "movements": f"monthly_pl&bs_pk_{year}",
        "ledger": f"sap_pl_{year}",
        "reconciliation": f"monthly_pl&bs_pk&sap_{year}",
    }


def ledger_text_schema(with_source: bool = True) -> T.StructType:
    cols = LEDGER_COLUMNS + (["source_file"] if with_source else [])
    return T.StructType([T.StructField(c, T.StringType()) for c in cols])
