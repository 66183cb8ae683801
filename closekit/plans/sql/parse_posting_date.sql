-- Each ledger line's posting date text and the date it writes.
SELECT source_file, document_number, item, posting_date, pe FROM parsed_ledger
