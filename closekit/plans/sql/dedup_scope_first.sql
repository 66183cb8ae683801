-- The first scope row (lowest row_no) per month and unit.
SELECT month, source_file, row_no, unit_code, unit_description, method,
       conso_pct, ownership_pct, financial_pct, scope, currency
FROM (
  SELECT *, row_number() OVER (PARTITION BY month, unit_code ORDER BY row_no) AS rn
  FROM scan_scopes
) AS s
WHERE rn = 1
