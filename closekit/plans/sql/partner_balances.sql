-- YTD per month, unit, account and partner from the cleaned packages.
SELECT month, ru, ac, t1, CAST(SUM(COALESCE(p_amount, 0)) AS DECIMAL(38, 6)) AS ytd,
       CASE WHEN t1 = 'S9999' THEN 'third_party' ELSE 'intercompany' END AS kind
FROM clean_package GROUP BY month, ru, ac, t1
