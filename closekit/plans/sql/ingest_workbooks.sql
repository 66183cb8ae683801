-- Ledger workbooks with no converted CSV of the same name yet.
SELECT w.file_name, substring(w.file_name, 1, length(w.file_name) - 4) || 'csv' AS csv_name
FROM source_files AS w
WHERE w.folder = 'ledger_in' AND lower(w.file_name) LIKE '%.xlsx'
  AND NOT EXISTS (
    SELECT 1 FROM source_files AS c
    WHERE c.folder = 'ledger_csv' AND c.file_name = substring(w.file_name, 1, length(w.file_name) - 4) || 'csv')
