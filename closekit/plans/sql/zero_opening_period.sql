-- Scoped package rows with their period; amounts of 2020-01-01 zeroed.
SELECT month, ru, ac, fl, au, t1,
       CAST(CASE WHEN make_date(2020, month, 1) = DATE '2020-01-01' THEN 0 ELSE p_amount END AS DECIMAL(38, 6)) AS p_amount,
       scope, make_date(2020, month, 1) AS pe
FROM join_package_scope
