-- Cleaned package rows: totals only, signs and flows fixed, third-party residuals derived.
WITH kept AS (
  SELECT
    month, d_ca, d_dp, d_pe, d_ru, d_ac,
    CASE WHEN starts_with(d_ac, 'R') THEN 'F10' ELSE d_fl END AS fl,
    d_au, d_t1,
    CASE WHEN starts_with(d_ac, 'P') OR starts_with(d_ac, 'R') THEN -p_amount ELSE p_amount END AS amount
  FROM scan_packages
  WHERE d_clientes IS NULL AND d_produtos IS NULL AND d_t2 IS NULL AND d_le IS NULL
    AND d_nu IS NULL AND d_dest IS NULL AND d_area IS NULL AND d_mu IS NULL AND d_pmu IS NULL
    AND (starts_with(d_ac, 'A') OR starts_with(d_ac, 'P') OR starts_with(d_ac, 'R'))
    AND starts_with(d_fl, 'F') AND NOT starts_with(d_fl, 'FA') AND NOT starts_with(d_fl, 'FB')
    AND d_t1 IS DISTINCT FROM 'S9999'
    AND starts_with(d_ru, '3')
    AND NOT ((d_ac = 'P8800000' AND d_fl = 'F10')
             OR (NOT starts_with(d_ac, 'R') AND d_fl = 'F99')
             OR (starts_with(d_ac, 'R') AND d_fl <> 'F99'))
),
rows AS (
  SELECT month, d_ru AS ru, d_ac AS ac, fl, d_au AS au, d_t1 AS t1, amount AS p_amount
  FROM kept WHERE d_t1 IS NOT NULL
  UNION ALL
  SELECT month, d_ru, d_ac, fl, d_au, 'S9999',
         SUM(CASE WHEN d_t1 IS NULL THEN COALESCE(amount, 0) ELSE -COALESCE(amount, 0) END)
  FROM kept
  WHERE month IS NOT NULL AND d_ca IS NOT NULL AND d_dp IS NOT NULL AND d_pe IS NOT NULL
    AND d_ru IS NOT NULL AND d_ac IS NOT NULL AND fl IS NOT NULL AND d_au IS NOT NULL
  GROUP BY month, d_ca, d_dp, d_pe, d_ru, d_ac, fl, d_au
)
SELECT month, ru, ac, fl, au, t1, CAST(p_amount AS DECIMAL(38, 6)) AS p_amount
FROM rows
WHERE p_amount IS NULL OR p_amount <> 0
