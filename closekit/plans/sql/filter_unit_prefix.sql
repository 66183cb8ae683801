-- Package lines of group units (codes starting with 3).
SELECT * FROM scan_packages WHERE starts_with(d_ru, '3')
