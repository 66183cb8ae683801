-- Package lines not reported on the third-party partner S9999.
SELECT * FROM scan_packages WHERE d_t1 IS NULL OR d_t1 <> 'S9999'
