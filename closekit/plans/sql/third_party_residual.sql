-- Named partner lines plus one S9999 row per fully keyed group: blank total minus named lines.
SELECT month, d_ca, d_dp, d_pe, d_ru, d_ac, d_fl, d_au, d_t1, p_amount
FROM scan_packages WHERE d_t1 IS NOT NULL
UNION ALL
SELECT month, d_ca, d_dp, d_pe, d_ru, d_ac, d_fl, d_au, 'S9999',
       CAST(SUM(CASE WHEN d_t1 IS NULL THEN COALESCE(p_amount, 0) ELSE -COALESCE(p_amount, 0) END) AS DECIMAL(38, 6))
FROM scan_packages
WHERE month IS NOT NULL AND d_ca IS NOT NULL AND d_dp IS NOT NULL AND d_pe IS NOT NULL AND d_ru IS NOT NULL
  AND d_ac IS NOT NULL AND d_fl IS NOT NULL AND d_au IS NOT NULL
GROUP BY month, d_ca, d_dp, d_pe, d_ru, d_ac, d_fl, d_au
