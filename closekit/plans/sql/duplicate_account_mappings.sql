-- Local accounts mapped more than once, with distinct targets and their ledger lines.
SELECT d.sap_local, d.mappings, d.targets,
       (SELECT COUNT(*) FROM ledger AS l WHERE l.gl_account = d.sap_local) AS ledger_lines
FROM (
  SELECT sap_local, COUNT(*) AS mappings, COUNT(DISTINCT sap_cons) AS targets
  FROM account_map GROUP BY sap_local HAVING COUNT(*) >= 2
) AS d
