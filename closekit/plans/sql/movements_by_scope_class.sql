-- Movement totals and row counts per period, scope label and account class.
SELECT pe, scope, substring(ac, 1, 1) AS class, CAST(SUM(p_amount) AS DECIMAL(38, 6)) AS movement,
       COUNT(*) AS keys
FROM monthly_movements GROUP BY pe, scope, substring(ac, 1, 1)
