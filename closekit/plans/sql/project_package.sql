-- Package lines in the close layout, one per line.
SELECT month, d_ru AS ru, d_ac AS ac, d_fl AS fl, d_au AS au, d_t1 AS t1, p_amount FROM scan_packages
