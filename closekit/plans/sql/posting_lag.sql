-- Per company and posting month: lines, lines entered after month end, longest delay in days.
WITH l AS (
  SELECT company_code, pe,
         CASE WHEN regexp_full_match(entry_date, '([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})') THEN TRY_CAST(
           regexp_extract(entry_date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 1) || '-' ||
           lpad(regexp_extract(entry_date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 2), 2, '0') || '-' ||
           lpad(regexp_extract(entry_date, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 3), 2, '0') AS DATE) END AS entry
  FROM parsed_ledger WHERE pe IS NOT NULL
)
SELECT company_code, CAST(date_trunc('month', pe) AS DATE) AS period, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE entry > last_day(pe)) AS late_lines,
       CAST(MAX(datediff('day', pe, entry)) AS INTEGER) AS max_lag_days
FROM l WHERE entry IS NOT NULL
GROUP BY company_code, CAST(date_trunc('month', pe) AS DATE)
