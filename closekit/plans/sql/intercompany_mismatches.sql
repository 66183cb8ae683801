-- Per month and pair of units, each side's position on the other and their net.
WITH lines AS (
  SELECT month, ru, t1,
         COALESCE(p_amount, 0) AS position
  FROM clean_package
  WHERE t1 <> 'S9999' AND t1 IS NOT NULL AND ru IS NOT NULL
)
SELECT month, least(ru, t1) AS unit_a, greatest(ru, t1) AS unit_b,
       CAST(SUM(CASE WHEN ru <= t1 THEN position ELSE 0 END) AS DECIMAL(38, 6)) AS a_on_b,
       CAST(SUM(CASE WHEN ru > t1 THEN position ELSE 0 END) AS DECIMAL(38, 6)) AS b_on_a,
       CAST(SUM(position) AS DECIMAL(38, 6)) AS unmatched
FROM lines
GROUP BY month, least(ru, t1), greatest(ru, t1)
