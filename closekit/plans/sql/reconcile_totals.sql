-- Per period: package, ledger, unmapped and difference totals of the reconciliation.
WITH s AS (
  SELECT CAST(date_trunc('month', pe) AS DATE) AS period, COALESCE(p_amount, 0) AS package,
         0 AS sap, 0 AS unmapped, 0 AS differences FROM monthly_movements
  UNION ALL
  SELECT CAST(date_trunc('month', pe) AS DATE), 0, COALESCE(p_amount, 0),
         CASE WHEN ac IS NULL THEN COALESCE(p_amount, 0) ELSE 0 END, 0 FROM enrich_ledger
  UNION ALL
  SELECT CAST(date_trunc('month', pe) AS DATE), 0, 0, 0, COALESCE(p_amount, 0) FROM ledger_differences
)
SELECT period, CAST(SUM(package) AS DECIMAL(38, 6)) AS package, CAST(SUM(sap) AS DECIMAL(38, 6)) AS sap,
       CAST(SUM(unmapped) AS DECIMAL(38, 6)) AS unmapped, CAST(SUM(differences) AS DECIMAL(38, 6)) AS differences
FROM s GROUP BY period
