-- Readable ledger lines with the posting company's first scope row of the posting month.
SELECT l.source_file, l.document_number, l.item, l.company_code, l.posting_month AS month,
       u.unit_description, u.method, u.conso_pct, u.ownership_pct, u.financial_pct, u.scope, u.currency
FROM parsed_ledger AS l
LEFT JOIN dedup_scope_first AS u ON u.month = l.posting_month AND u.unit_code = l.company_code
WHERE l.pe IS NOT NULL
