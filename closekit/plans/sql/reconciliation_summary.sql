-- Per unit and month: package movement, mapped and unmapped ledger totals, difference.
WITH pk AS (
  SELECT ru, CAST(date_trunc('month', pe) AS DATE) AS period, SUM(p_amount) AS package
  FROM monthly_movements GROUP BY 1, 2
),
gl AS (
  SELECT ru, CAST(date_trunc('month', pe) AS DATE) AS period,
         SUM(CASE WHEN ac IS NOT NULL THEN COALESCE(p_amount, 0) ELSE 0 END) AS ledger,
         SUM(CASE WHEN ac IS NULL THEN COALESCE(p_amount, 0) ELSE 0 END) AS unmapped
  FROM enrich_ledger GROUP BY 1, 2
)
SELECT COALESCE(pk.ru, gl.ru) AS ru, COALESCE(pk.period, gl.period) AS period,
       CAST(COALESCE(pk.package, 0) AS DECIMAL(38, 6)) AS package,
       CAST(COALESCE(gl.ledger, 0) AS DECIMAL(38, 6)) AS ledger,
       CAST(COALESCE(gl.unmapped, 0) AS DECIMAL(38, 6)) AS unmapped,
       CAST(COALESCE(pk.package, 0) - COALESCE(gl.ledger, 0) AS DECIMAL(38, 6)) AS difference
FROM pk FULL OUTER JOIN gl ON pk.ru = gl.ru AND pk.period = gl.period
