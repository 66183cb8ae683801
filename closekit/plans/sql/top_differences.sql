-- The ten largest absolute month-grain differences per period.
SELECT pe, CAST(rank AS INTEGER) AS rank, ru, ac, fl, au, t1, scope, p_amount
FROM (
  SELECT *, row_number() OVER (PARTITION BY pe ORDER BY abs(p_amount) DESC, ru, ac, fl, au, t1, scope) AS rank
  FROM reconcile_month_grain
) AS r
WHERE rank <= 10
