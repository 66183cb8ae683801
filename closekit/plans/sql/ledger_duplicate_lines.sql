-- Ledger rows, equal in all columns, that appear more than once.
SELECT source_file, company_code, document_number, item, amount_local, COUNT(*) AS copies
FROM ledger
GROUP BY amount_local, text, trading_partner, gl_account, profit_center, amount_doc, order_no, year_month, company_code, wbs_element, purchasing_document, material, gl_amount, assignment, flow_type, document_date, document_number, document_type, user_name, account, aggregate_cost_center, asset, customer, vendor, document_currency, document_header_text, entry_date, local_currency, posting_date, reference, reversed_with, item, source_file
HAVING COUNT(*) >= 2
