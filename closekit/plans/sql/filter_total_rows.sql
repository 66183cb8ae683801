-- Package lines with none of the nine analysis dimensions set.
SELECT * FROM scan_packages
WHERE d_clientes IS NULL AND d_produtos IS NULL AND d_t2 IS NULL AND d_le IS NULL AND d_nu IS NULL
  AND d_dest IS NULL AND d_area IS NULL AND d_mu IS NULL AND d_pmu IS NULL
