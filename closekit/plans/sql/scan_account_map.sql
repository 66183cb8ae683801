-- The account map as a two-column lookup.
SELECT sap_local AS gl_account, sap_cons AS ac FROM account_map
