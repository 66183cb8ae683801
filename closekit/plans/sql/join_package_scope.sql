-- Cleaned package rows with the month's scope label of their unit (every listing joins).
SELECT c.month, c.ru, c.ac, c.fl, c.au, c.t1, c.p_amount, COALESCE(l.label, 'OTHER') AS scope
FROM clean_package AS c
LEFT JOIN scan_scopes AS s ON s.month = c.month AND s.unit_code = c.ru
LEFT JOIN scope_labels AS l ON l.scope_name = s.scope
