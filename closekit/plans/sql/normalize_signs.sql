-- Package lines with liability and result amounts negated.
SELECT month, source_file, d_ca, d_dp, d_pe, d_ru, d_oru, d_ac, d_fl, d_au, d_t1, d_clientes, d_produtos, d_t2, d_le, d_nu, d_dest, d_area, d_mu, d_pmu,
       CASE WHEN starts_with(d_ac, 'P') OR starts_with(d_ac, 'R') THEN -p_amount ELSE p_amount END AS p_amount
FROM scan_packages
