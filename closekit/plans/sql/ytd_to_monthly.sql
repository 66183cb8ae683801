-- Unrounded monthly movements per key, January not zeroed, reversals for vanished keys.
WITH y AS (
  SELECT month, ru, ac, fl, au, t1, scope, SUM(COALESCE(p_amount, 0)) AS ytd
  FROM join_package_scope
  WHERE month IS NOT NULL AND ru IS NOT NULL AND ac IS NOT NULL AND fl IS NOT NULL
    AND au IS NOT NULL AND t1 IS NOT NULL AND scope IS NOT NULL
  GROUP BY month, ru, ac, fl, au, t1, scope
)
SELECT COALESCE(cur.month, prev.month + 1) AS month,
       COALESCE(cur.ru, prev.ru) AS ru, COALESCE(cur.ac, prev.ac) AS ac, COALESCE(cur.fl, prev.fl) AS fl,
       COALESCE(cur.au, prev.au) AS au, COALESCE(cur.t1, prev.t1) AS t1, COALESCE(cur.scope, prev.scope) AS scope,
       CAST(COALESCE(cur.ytd, 0) - COALESCE(prev.ytd, 0) AS DECIMAL(38, 6)) AS p_amount
FROM y AS cur
FULL OUTER JOIN y AS prev
  ON cur.month = prev.month + 1 AND cur.ru = prev.ru AND cur.ac = prev.ac AND cur.fl = prev.fl
 AND cur.au = prev.au AND cur.t1 = prev.t1 AND cur.scope = prev.scope
WHERE COALESCE(cur.month, prev.month + 1) BETWEEN 1 AND 12
