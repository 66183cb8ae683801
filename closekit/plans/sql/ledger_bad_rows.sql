-- One row per ledger value that stops the parse of a posting date or an amount.
SELECT source_file, document_number, item, 'posting_date' AS "column", posting_date AS value
FROM parsed_ledger WHERE bad_date
UNION ALL
SELECT source_file, document_number, item, 'amount_local', amount_local FROM parsed_ledger WHERE bad_local
UNION ALL
SELECT source_file, document_number, item, 'amount_doc', amount_doc FROM parsed_ledger WHERE bad_doc
UNION ALL
SELECT source_file, document_number, item, 'gl_amount', gl_amount FROM parsed_ledger WHERE bad_gl
