-- Per posting month of readable lines: lines, companies, orders, amount and rows after the account map.
WITH fan AS (SELECT sap_local, COUNT(*) AS mappings FROM account_map GROUP BY sap_local)
SELECT CAST(date_trunc('month', l.pe) AS DATE) AS period, COUNT(*) AS lines,
       COUNT(DISTINCT l.company_code) AS companies, COUNT(DISTINCT l.order_no) AS orders,
       CAST(SUM(l.local_value) AS DECIMAL(38, 6)) AS amount, SUM(COALESCE(f.mappings, 1)) AS rows_mapped
FROM parsed_ledger AS l LEFT JOIN fan AS f ON f.sap_local = l.gl_account
WHERE l.pe IS NOT NULL AND l.local_value IS NOT NULL
GROUP BY CAST(date_trunc('month', l.pe) AS DATE)
