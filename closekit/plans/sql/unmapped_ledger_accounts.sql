-- Local accounts of readable lines with no mapping to a non-null consolidation account.
SELECT gl_account, COUNT(*) AS lines, COUNT(DISTINCT company_code) AS companies,
       CAST(SUM(local_value) AS DECIMAL(38, 6)) AS amount
FROM parsed_ledger AS l
WHERE pe IS NOT NULL AND local_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM account_map AS am WHERE am.sap_local = l.gl_account AND am.sap_cons IS NOT NULL)
GROUP BY gl_account
