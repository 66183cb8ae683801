-- Readable ledger lines of posting months 1..12 with account, unit attributes and partner method.
SELECT
  l.local_value AS p_amount, l.text,
  COALESCE(replace(replace(l.trading_partner, '.0', ''), 'nan', 'S9999'), 'S9999') AS t1,
  l.gl_account, COALESCE(l.profit_center, '') AS profit_center, l.doc_value AS amount_doc,
  l.order_no, l.year_month, l.company_code AS ru, l.wbs_element, l.purchasing_document, l.material,
  l.gl_value AS gl_amount, l.assignment, COALESCE(l.flow_type, '') AS flow_type, l.document_date,
  l.document_number, l.document_type, l.user_name, COALESCE(l.account, '') AS account,
  COALESCE(l.aggregate_cost_center, '') AS aggregate_cost_center, COALESCE(l.asset, '') AS asset,
  COALESCE(l.customer, '') AS customer, COALESCE(l.vendor, '') AS vendor, l.document_currency,
  l.document_header_text, l.entry_date, l.local_currency, l.pe, l.reference, l.reversed_with,
  COALESCE(l.item, '') AS item, '0LIA01' AS au, am.sap_cons AS ac,
  u.unit_description, u.method, u.conso_pct, u.ownership_pct, u.financial_pct,
  COALESCE(lab.label, 'OTHER') AS scope, u.currency,
  COALESCE(pm.method, 'External') AS t1_method, 'F10' AS fl
FROM parsed_ledger AS l
LEFT JOIN account_map AS am ON am.sap_local = l.gl_account
LEFT JOIN dedup_scope_first AS u ON u.month = l.posting_month AND u.unit_code = l.company_code
LEFT JOIN scope_labels AS lab ON lab.scope_name = u.scope
LEFT JOIN dedup_scope_first AS pm
  ON pm.month = l.posting_month AND pm.unit_code = replace(l.trading_partner, '.0', '')
WHERE l.pe IS NOT NULL AND NOT l.bad AND l.posting_month BETWEEN 1 AND 12
