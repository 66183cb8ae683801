-- Movements summed per close key and quarter.
SELECT ru, ac, fl, au, t1, scope, CAST(quarter(pe) AS INTEGER) AS quarter,
       CAST(SUM(p_amount) AS DECIMAL(38, 6)) AS p_amount
FROM monthly_movements GROUP BY ru, ac, fl, au, t1, scope, quarter(pe)
