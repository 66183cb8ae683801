-- Documents whose local amounts do not sum to zero, or that have lines without a readable amount.
SELECT company_code, document_number, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE local_value IS NULL) AS unreadable_lines,
       CAST(SUM(COALESCE(local_value, 0)) AS DECIMAL(38, 6)) AS balance
FROM parsed_ledger
GROUP BY company_code, document_number
HAVING SUM(COALESCE(local_value, 0)) <> 0 OR COUNT(*) FILTER (WHERE local_value IS NULL) > 0
