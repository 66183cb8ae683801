-- Package lines with result accounts on flow F10.
SELECT month, source_file, d_ca, d_dp, d_pe, d_ru, d_oru, d_ac,
       CASE WHEN starts_with(d_ac, 'R') THEN 'F10' ELSE d_fl END AS d_fl,
       d_au, d_t1, d_clientes, d_produtos, d_t2, d_le, d_nu, d_dest, d_area, d_mu, d_pmu, p_amount
FROM scan_packages
