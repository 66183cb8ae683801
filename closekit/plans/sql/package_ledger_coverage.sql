-- Per month of 2020, units present on only one side: package rows or ledger lines.
WITH p AS (
  SELECT month, ru AS unit, COUNT(*) AS package_rows
  FROM clean_package WHERE month IS NOT NULL AND ru IS NOT NULL GROUP BY month, ru
),
l AS (
  SELECT posting_month AS month, company_code AS unit, COUNT(*) AS ledger_lines
  FROM parsed_ledger WHERE year(pe) = 2020 GROUP BY posting_month, company_code
)
SELECT COALESCE(p.month, l.month) AS month, COALESCE(p.unit, l.unit) AS unit,
       COALESCE(p.package_rows, 0) AS package_rows, COALESCE(l.ledger_lines, 0) AS ledger_lines
FROM p FULL OUTER JOIN l ON p.month = l.month AND p.unit = l.unit
WHERE p.package_rows IS NULL OR l.ledger_lines IS NULL
