-- Enriched ledger lines and amounts per posting month, unit and partner method.
SELECT CAST(date_trunc('month', pe) AS DATE) AS period, ru, t1_method, COUNT(*) AS lines,
       CAST(SUM(p_amount) AS DECIMAL(38, 6)) AS amount
FROM enrich_ledger GROUP BY CAST(date_trunc('month', pe) AS DATE), ru, t1_method
