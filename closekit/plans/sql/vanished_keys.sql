-- Keys present in month m-1 and absent in month m, with their previous YTD.
WITH y AS (
  SELECT month, ru, ac, fl, au, t1, scope, SUM(COALESCE(p_amount, 0)) AS ytd
  FROM join_package_scope
  WHERE month IS NOT NULL AND ru IS NOT NULL AND ac IS NOT NULL AND fl IS NOT NULL
    AND au IS NOT NULL AND t1 IS NOT NULL AND scope IS NOT NULL
  GROUP BY month, ru, ac, fl, au, t1, scope
)
SELECT p.ru, p.ac, p.fl, p.au, p.t1, p.scope, p.month + 1 AS month, CAST(p.ytd AS DECIMAL(38, 6)) AS previous_ytd
FROM y AS p
WHERE p.month + 1 BETWEEN 2 AND 12
  AND NOT EXISTS (
    SELECT 1 FROM y AS c
    WHERE c.month = p.month + 1 AND c.ru = p.ru AND c.ac = p.ac AND c.fl = p.fl
      AND c.au = p.au AND c.t1 = p.t1 AND c.scope = p.scope)
