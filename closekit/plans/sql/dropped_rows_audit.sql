-- Rows the close drops or leaves unreconciled, by reason.
SELECT 'ledger_null_date' AS reason, COUNT(*) FILTER (WHERE posting_date IS NULL) AS rows FROM parsed_ledger
UNION ALL SELECT 'ledger_unreadable', COUNT(*) FILTER (WHERE bad) FROM parsed_ledger
UNION ALL SELECT 'ledger_other_year', COUNT(*) FILTER (WHERE pe IS NOT NULL AND year(pe) <> 2020) FROM parsed_ledger
UNION ALL SELECT 'ledger_unmapped', COUNT(*) FILTER (WHERE ac IS NULL) FROM enrich_ledger
UNION ALL SELECT 'package_null_audit', COUNT(*) FILTER (WHERE au IS NULL) FROM clean_package
