-- Readable ledger lines with their partner's method of the posting month, else External.
SELECT l.source_file, l.document_number, l.item, replace(l.trading_partner, '.0', '') AS partner,
       l.posting_month AS month, COALESCE(u.method, 'External') AS t1_method
FROM parsed_ledger AS l
LEFT JOIN dedup_scope_first AS u
  ON u.month = l.posting_month AND u.unit_code = replace(l.trading_partner, '.0', '')
WHERE l.pe IS NOT NULL
