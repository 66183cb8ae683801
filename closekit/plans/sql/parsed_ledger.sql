-- Ledger lines with parsed posting date and amounts and a flag for unreadable values.
WITH t AS (
  SELECT *,
    split_part(posting_date, ' ', 1) AS head,
    trim(replace(amount_local, ',', '')) AS n_local,
    trim(replace(amount_doc, ',', '')) AS n_doc,
    trim(replace(gl_amount, ',', '')) AS n_gl
  FROM ledger
),
p AS (
  SELECT *,
    COALESCE(
      CASE WHEN regexp_full_match(head, '([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})') THEN TRY_CAST(
        regexp_extract(head, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 1) || '-' ||
        lpad(regexp_extract(head, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 2), 2, '0') || '-' ||
        lpad(regexp_extract(head, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 3), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(head, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})') THEN TRY_CAST(
        regexp_extract(head, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' ||
        lpad(regexp_extract(head, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' ||
        lpad(regexp_extract(head, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE) END,
      CASE WHEN regexp_full_match(head, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') THEN TRY_CAST(
        regexp_extract(head, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' ||
        lpad(regexp_extract(head, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' ||
        lpad(regexp_extract(head, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END
    ) AS pe,
    CASE WHEN regexp_full_match(n_local, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(n_local AS DECIMAL(38, 6)) END AS local_value,
    CASE WHEN regexp_full_match(n_doc, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(n_doc AS DECIMAL(38, 6)) END AS doc_value,
    CASE WHEN regexp_full_match(n_gl, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(n_gl AS DECIMAL(38, 6)) END AS gl_value,
    amount_local IS NOT NULL AND NOT COALESCE(regexp_full_match(n_local, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false) AS bad_local,
    amount_doc IS NOT NULL AND NOT COALESCE(regexp_full_match(n_doc, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false) AS bad_doc,
    gl_amount IS NOT NULL AND NOT COALESCE(regexp_full_match(n_gl, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'), false) AS bad_gl
  FROM t
)
SELECT *,
  posting_date IS NOT NULL AND pe IS NULL AS bad_date,
  (posting_date IS NOT NULL AND pe IS NULL) OR bad_local OR bad_doc OR bad_gl AS bad,
  CAST(month(pe) AS INTEGER) AS posting_month
FROM p
