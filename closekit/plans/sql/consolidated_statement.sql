-- Package amounts by the units' consolidated share, and positions between units by the smaller of both shares.
WITH first_rows AS (
  SELECT * FROM scan_scopes QUALIFY row_number() OVER (PARTITION BY month, unit_code ORDER BY row_no) = 1
),
shares AS (
  SELECT month, unit_code,
    CASE WHEN method IN ('FULL', 'PROPORTIONAL') AND isfinite(conso_pct)
         THEN CAST(round(CAST(conso_pct AS DECIMAL(18, 12)), 6) AS DECIMAL(9, 6)) ELSE 0 END AS share
  FROM first_rows
),
amounts AS (
  SELECT c.month, c.ac, CAST(COALESCE(c.p_amount, 0) AS DECIMAL(26, 6)) AS amount,
    COALESCE(u.share, 0) AS own, LEAST(COALESCE(u.share, 0), COALESCE(t.share, 0)) AS common
  FROM clean_package AS c
  LEFT JOIN shares AS u ON u.month = c.month AND u.unit_code = c.ru
  LEFT JOIN shares AS t ON t.month = c.month AND t.unit_code = c.t1
),
sums AS (
  SELECT month, ac,
    CAST(round_even(SUM(amount * own), 2) AS DECIMAL(38, 6)) AS aggregated,
    CAST(round_even(SUM(amount * common), 2) AS DECIMAL(38, 6)) AS eliminated
  FROM amounts GROUP BY month, ac
)
SELECT month, ac, aggregated, eliminated, aggregated - eliminated AS consolidated FROM sums
