-- Package lines on asset, liability or result accounts.
SELECT * FROM scan_packages
WHERE starts_with(d_ac, 'A') OR starts_with(d_ac, 'P') OR starts_with(d_ac, 'R')
