-- Each scope line's scope and its reporting label (OTHER when unknown or null).
SELECT s.row_no, s.scope, COALESCE(l.label, 'OTHER') AS label
FROM scopes AS s LEFT JOIN scope_labels AS l ON l.scope_name = s.scope
