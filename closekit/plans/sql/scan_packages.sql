-- Package lines with the month of their file name; '' and 'NA' read as null.
SELECT
  CASE WHEN m BETWEEN 1 AND 12 THEN m END AS month,
  source_file,
  CASE WHEN d_ca IN ('', 'NA') THEN NULL ELSE d_ca END AS d_ca,
  CASE WHEN d_dp IN ('', 'NA') THEN NULL ELSE d_dp END AS d_dp,
  CASE WHEN d_pe IN ('', 'NA') THEN NULL ELSE d_pe END AS d_pe,
  CASE WHEN d_ru IN ('', 'NA') THEN NULL ELSE d_ru END AS d_ru,
  CASE WHEN d_oru IN ('', 'NA') THEN NULL ELSE d_oru END AS d_oru,
  CASE WHEN d_ac IN ('', 'NA') THEN NULL ELSE d_ac END AS d_ac,
  CASE WHEN d_fl IN ('', 'NA') THEN NULL ELSE d_fl END AS d_fl,
  CASE WHEN d_au IN ('', 'NA') THEN NULL ELSE d_au END AS d_au,
  CASE WHEN d_t1 IN ('', 'NA') THEN NULL ELSE d_t1 END AS d_t1,
  CASE WHEN d_clientes IN ('', 'NA') THEN NULL ELSE d_clientes END AS d_clientes,
  CASE WHEN d_produtos IN ('', 'NA') THEN NULL ELSE d_produtos END AS d_produtos,
  CASE WHEN d_t2 IN ('', 'NA') THEN NULL ELSE d_t2 END AS d_t2,
  CASE WHEN d_le IN ('', 'NA') THEN NULL ELSE d_le END AS d_le,
  CASE WHEN d_nu IN ('', 'NA') THEN NULL ELSE d_nu END AS d_nu,
  CASE WHEN d_dest IN ('', 'NA') THEN NULL ELSE d_dest END AS d_dest,
  CASE WHEN d_area IN ('', 'NA') THEN NULL ELSE d_area END AS d_area,
  CASE WHEN d_mu IN ('', 'NA') THEN NULL ELSE d_mu END AS d_mu,
  CASE WHEN d_pmu IN ('', 'NA') THEN NULL ELSE d_pmu END AS d_pmu,
  CAST(p_amount AS DECIMAL(38, 6)) AS p_amount
FROM (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(source_file, ' ([0-9]+)M[^ ]*$', 1), '') AS INTEGER) AS m
  FROM packages
) AS p
