-- One row per output of the full close run with its row count.
SELECT 'monthly_pl&bs_pk_2020' AS output, (SELECT COUNT(*) FROM monthly_movements) AS rows
UNION ALL SELECT 'sap_pl_2020', (SELECT COUNT(*) FROM enrich_ledger)
UNION ALL SELECT 'monthly_pl&bs_pk&sap_2020', (SELECT COUNT(*) FROM reconcile)
