-- The 32 ledger columns, optional ones with null read as empty text.
SELECT amount_local, text, trading_partner, gl_account, COALESCE(profit_center, '') AS profit_center,
       amount_doc, order_no, year_month, company_code, wbs_element, purchasing_document, material,
       gl_amount, assignment, COALESCE(flow_type, '') AS flow_type, document_date, document_number,
       document_type, user_name, COALESCE(account, '') AS account,
       COALESCE(aggregate_cost_center, '') AS aggregate_cost_center, COALESCE(asset, '') AS asset,
       COALESCE(customer, '') AS customer, COALESCE(vendor, '') AS vendor, document_currency,
       document_header_text, entry_date, local_currency, posting_date, reference, reversed_with,
       COALESCE(item, '') AS item
FROM ledger
