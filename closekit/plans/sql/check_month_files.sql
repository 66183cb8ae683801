-- Distinct files per kind and month 1..12; ok when exactly one.
WITH grid AS (
  SELECT k.kind, CAST(m.month AS INTEGER) AS month
  FROM (VALUES ('package'), ('scope')) AS k(kind), range(1, 13) AS m(month)
),
counted AS (
  SELECT kind, month, COUNT(DISTINCT source_file) AS files
  FROM month_from_filename WHERE month IS NOT NULL GROUP BY kind, month
)
SELECT g.kind, g.month, COALESCE(c.files, 0) AS files, COALESCE(c.files, 0) = 1 AS ok
FROM grid AS g LEFT JOIN counted AS c ON c.kind = g.kind AND c.month = g.month
