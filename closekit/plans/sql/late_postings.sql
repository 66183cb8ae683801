-- Lines posted outside 2020, or entered after the last day of their posting month.
WITH l AS (
  SELECT source_file, document_number, item, company_code, pe,
         CASE WHEN regexp_full_match(entry_date, '([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})') THEN TRY_CAST(
           regexp_extract(entry_date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 1) || '-' ||
           lpad(regexp_extract(entry_date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 2), 2, '0') || '-' ||
           lpad(regexp_extract(entry_date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 3), 2, '0') AS DATE) END AS entry
  FROM parsed_ledger WHERE pe IS NOT NULL
)
SELECT * FROM (
  SELECT *, CASE WHEN year(pe) <> 2020 THEN 'other_year'
                 WHEN entry > last_day(pe) THEN 'late_entry' END AS kind
  FROM l
) AS k
WHERE kind IS NOT NULL
