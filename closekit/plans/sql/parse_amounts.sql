-- Each ledger line's three amounts as exact decimals (null when unreadable).
SELECT source_file, document_number, item, local_value AS amount_local, doc_value AS amount_doc,
       gl_value AS gl_amount
FROM parsed_ledger
