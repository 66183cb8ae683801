-- Ledger lines posted in months 1..6 of any year.
SELECT source_file, document_number, item, pe FROM parsed_ledger WHERE month(pe) BETWEEN 1 AND 6
