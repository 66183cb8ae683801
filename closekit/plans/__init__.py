"""Pipelines of the close, composed from ``closekit.operators``.

``close`` holds the three main pipelines (package movements, ledger
enrichment, reconciliation); ``reports`` and ``controls`` derive review and
audit tables from them; ``incremental`` runs the close month by month.
"""
