-- Each ledger line with every consolidation account mapped to its local account.
SELECT l.source_file, l.document_number, l.item, l.gl_account, am.sap_cons AS ac
FROM ledger AS l LEFT JOIN account_map AS am ON am.sap_local = l.gl_account
