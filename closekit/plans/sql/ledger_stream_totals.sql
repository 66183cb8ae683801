-- Lines and local amount per company and posting month of readable lines.
SELECT company_code AS ru, posting_month AS month, COUNT(*) AS lines,
       CAST(SUM(local_value) AS DECIMAL(38, 6)) AS amount
FROM parsed_ledger
WHERE pe IS NOT NULL AND local_value IS NOT NULL
GROUP BY company_code, posting_month
