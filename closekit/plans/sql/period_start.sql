-- First day of each package month present, in 2020.
SELECT DISTINCT month, make_date(2020, month, 1) AS pe FROM scan_packages WHERE month IS NOT NULL
