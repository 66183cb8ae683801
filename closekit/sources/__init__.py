"""Readers and writers of the close's inputs and outputs.

Each reader turns a source into the canonical DataFrame layout of
``closekit.schemas``: the typed tables (``scan_*``), raw CSV exports and
workbooks, and the CSV outputs of a close run.
"""

from closekit.sources.tables import (
    read_table,
    scan_account_map,
    scan_ledger,
    scan_packages,
    scan_scopes,
    source_months,
)

__all__ = [
    "read_table", "scan_account_map", "scan_ledger", "scan_packages", "scan_scopes",
    "source_months",
]
