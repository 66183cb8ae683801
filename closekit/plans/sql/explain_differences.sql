-- Absolute sums of ever coarser groups; what each step loses has cancelled out there.
WITH d AS (SELECT *, CAST(date_trunc('month', pe) AS DATE) AS period FROM ledger_differences),
gross AS (SELECT ru, ac, period, SUM(ABS(p_amount)) AS x, SUM(p_amount) AS gap FROM d GROUP BY ru, ac, period),
days AS (
  SELECT ru, ac, period, SUM(ABS(s)) AS x
  FROM (SELECT ru, ac, period, SUM(p_amount) AS s FROM d GROUP BY ru, ac, period, fl, au, t1, scope) GROUP BY ru, ac, period
),
partners AS (
  SELECT ru, ac, period, SUM(ABS(s)) AS x
  FROM (SELECT ru, ac, period, SUM(p_amount) AS s FROM d GROUP BY ru, ac, period, fl, au, scope) GROUP BY ru, ac, period
)
SELECT ru, ac, period, gross.x AS gross, gross.x - days.x AS by_day, days.x - partners.x AS by_partner,
  partners.x - ABS(gap) AS by_coding, gap
FROM gross JOIN days USING (ru, ac, period) JOIN partners USING (ru, ac, period)
