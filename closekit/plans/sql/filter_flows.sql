-- Package lines on flows starting with F, except the FA and FB families.
SELECT * FROM scan_packages
WHERE starts_with(d_fl, 'F') AND NOT starts_with(d_fl, 'FA') AND NOT starts_with(d_fl, 'FB')
