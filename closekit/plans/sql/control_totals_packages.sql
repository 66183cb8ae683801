-- Per month: package rows read, rows and amount after cleaning, rows after the scope join.
WITH r AS (SELECT month, COUNT(*) AS rows_read FROM scan_packages GROUP BY month),
c AS (SELECT month, COUNT(*) AS rows_clean, SUM(COALESCE(p_amount, 0)) AS amount_clean FROM clean_package GROUP BY month),
s AS (SELECT month, COUNT(*) AS rows_scoped FROM join_package_scope GROUP BY month)
SELECT r.month, r.rows_read, COALESCE(c.rows_clean, 0) AS rows_clean,
       CAST(COALESCE(c.amount_clean, 0) AS DECIMAL(38, 6)) AS amount_clean, COALESCE(s.rows_scoped, 0) AS rows_scoped
FROM r
LEFT JOIN c ON c.month IS NOT DISTINCT FROM r.month
LEFT JOIN s ON s.month IS NOT DISTINCT FROM r.month
