-- Monthly movements: this month's YTD minus last month's, per close key, January zeroed.
WITH y AS (
  SELECT month, ru, ac, fl, au, t1, scope,
         CASE WHEN month = 1 THEN 0 ELSE SUM(COALESCE(p_amount, 0)) END AS ytd
  FROM join_package_scope
  WHERE month BETWEEN 1 AND 12 AND au IS NOT NULL
  GROUP BY month, ru, ac, fl, au, t1, scope
),
mv AS (
  SELECT
    COALESCE(cur.month, prev.month + 1) AS month,
    COALESCE(cur.ru, prev.ru) AS ru, COALESCE(cur.ac, prev.ac) AS ac,
    COALESCE(cur.fl, prev.fl) AS fl, COALESCE(cur.au, prev.au) AS au,
    COALESCE(cur.t1, prev.t1) AS t1, COALESCE(cur.scope, prev.scope) AS scope,
    round_even(COALESCE(cur.ytd, 0) - COALESCE(prev.ytd, 0), 2) AS movement
  FROM y AS cur
  FULL OUTER JOIN y AS prev
    ON cur.month = prev.month + 1 AND cur.ru = prev.ru AND cur.ac = prev.ac AND cur.fl = prev.fl
   AND cur.au = prev.au AND cur.t1 = prev.t1 AND cur.scope = prev.scope
)
SELECT ru, ac, fl, au, t1, scope, make_date(2020, month, 1) AS pe,
       CAST(movement AS DECIMAL(38, 6)) AS p_amount
FROM mv
WHERE month BETWEEN 1 AND 12 AND movement <> 0
