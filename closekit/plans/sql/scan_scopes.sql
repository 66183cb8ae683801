-- Scope workbook lines with the month of their file name.
SELECT
  CASE WHEN m BETWEEN 1 AND 12 THEN m END AS month,
  source_file, row_no, unit_code, unit_description, method,
  conso_pct, ownership_pct, financial_pct, scope, currency
FROM (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, ' ([0-9]+)M[^ ]*$', 1), '') AS INTEGER) AS m
  FROM scopes
) AS s
