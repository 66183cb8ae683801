-- Package lines outside the excluded account and flow combinations.
SELECT * FROM scan_packages
WHERE d_ac IS NOT NULL AND d_fl IS NOT NULL
  AND NOT ((d_ac = 'P8800000' AND d_fl = 'F10')
           OR (NOT starts_with(d_ac, 'R') AND d_fl = 'F99')
           OR (starts_with(d_ac, 'R') AND d_fl <> 'F99'))
