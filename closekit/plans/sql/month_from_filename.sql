-- Distinct package and scope file names with the month their name carries.
SELECT source_file, kind,
       CASE WHEN m BETWEEN 1 AND 12 THEN m END AS month
FROM (
  SELECT DISTINCT source_file, 'package' AS kind,
         TRY_CAST(NULLIF(regexp_extract(source_file, ' ([0-9]+)M[^ ]*$', 1), '') AS INTEGER) AS m
  FROM packages
  UNION ALL
  SELECT DISTINCT source_file, 'scope',
         TRY_CAST(NULLIF(regexp_extract(source_file, ' ([0-9]+)M[^ ]*$', 1), '') AS INTEGER)
  FROM scopes
) AS f
