-- Readable ledger lines in the close layout with the fixed audit id and flow.
SELECT source_file, document_number, item, company_code AS ru, trading_partner AS t1, pe,
       local_value AS p_amount, gl_account, order_no, '0LIA01' AS au, 'F10' AS fl
FROM parsed_ledger
WHERE pe IS NOT NULL AND local_value IS NOT NULL
