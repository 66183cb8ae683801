-- Package lines whose amount is not exactly zero (null amounts kept).
SELECT * FROM scan_packages WHERE p_amount IS NULL OR p_amount <> 0
