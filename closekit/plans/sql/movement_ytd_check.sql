-- Per unit and month 2..12: YTD total, movements booked through the month, and the gap.
WITH ytd AS (
  SELECT ru, month, SUM(COALESCE(p_amount, 0)) AS ytd
  FROM join_package_scope
  WHERE month BETWEEN 2 AND 12 AND ru IS NOT NULL AND ac IS NOT NULL AND fl IS NOT NULL
    AND au IS NOT NULL AND t1 IS NOT NULL AND scope IS NOT NULL
  GROUP BY ru, month
),
moves AS (
  SELECT ru, CAST(month(pe) AS INTEGER) AS m, p_amount FROM monthly_movements WHERE month(pe) BETWEEN 2 AND 12
),
cells AS (
  SELECT ru, month FROM ytd
  UNION
  SELECT DISTINCT mv.ru, CAST(g.month AS INTEGER)
  FROM moves AS mv JOIN range(2, 13) AS g(month) ON g.month >= mv.m
)
SELECT c.ru, c.month,
       CAST(COALESCE(y.ytd, 0) AS DECIMAL(38, 6)) AS ytd,
       CAST(COALESCE((SELECT SUM(p_amount) FROM moves AS mv WHERE mv.ru = c.ru AND mv.m <= c.month), 0) AS DECIMAL(38, 6)) AS moved,
       CAST(COALESCE(y.ytd, 0) - COALESCE((SELECT SUM(p_amount) FROM moves AS mv WHERE mv.ru = c.ru AND mv.m <= c.month), 0) AS DECIMAL(38, 6)) AS gap
FROM cells AS c LEFT JOIN ytd AS y ON y.ru = c.ru AND y.month = c.month
