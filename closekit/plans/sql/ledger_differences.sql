-- Package movement minus ledger amount per fully keyed close key and period.
WITH k AS (
  SELECT ru, ac, fl, au, t1, scope, pe FROM monthly_movements
  UNION
  SELECT ru, ac, fl, au, t1, scope, pe FROM enrich_ledger
),
pk AS (
  SELECT ru, ac, fl, au, t1, scope, pe, SUM(p_amount) AS amount
  FROM monthly_movements GROUP BY ru, ac, fl, au, t1, scope, pe
),
gl AS (
  SELECT ru, ac, fl, au, t1, scope, pe, SUM(COALESCE(p_amount, 0)) AS amount
  FROM enrich_ledger GROUP BY ru, ac, fl, au, t1, scope, pe
)
SELECT k.ru, k.ac, k.fl, k.au, k.t1, k.scope, k.pe,
       CAST(COALESCE(pk.amount, 0) - COALESCE(gl.amount, 0) AS DECIMAL(38, 6)) AS p_amount
FROM k
LEFT JOIN pk ON pk.ru = k.ru AND pk.ac = k.ac AND pk.fl = k.fl AND pk.au = k.au
            AND pk.t1 = k.t1 AND pk.scope = k.scope AND pk.pe = k.pe
LEFT JOIN gl ON gl.ru = k.ru AND gl.ac = k.ac AND gl.fl = k.fl AND gl.au = k.au
            AND gl.t1 = k.t1 AND gl.scope = k.scope AND gl.pe = k.pe
WHERE k.ru IS NOT NULL AND k.ac IS NOT NULL AND k.fl IS NOT NULL AND k.au IS NOT NULL
  AND k.t1 IS NOT NULL AND k.scope IS NOT NULL AND k.pe IS NOT NULL
