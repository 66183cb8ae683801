-- Units reporting or posting in a month with no scope row that month.
WITH sides AS (
  SELECT month, ru AS unit, 'package' AS side, COUNT(*) AS rows FROM clean_package GROUP BY month, ru
  UNION ALL
  SELECT posting_month, company_code, 'ledger', COUNT(*) FROM parsed_ledger WHERE pe IS NOT NULL
  GROUP BY posting_month, company_code
)
SELECT s.month, s.unit, s.side, s.rows FROM sides AS s
WHERE NOT EXISTS (SELECT 1 FROM scan_scopes AS sc WHERE sc.month = s.month AND sc.unit_code = s.unit)
