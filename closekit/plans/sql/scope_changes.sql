-- Units whose first-listed scope label changes from the previous month.
WITH f AS (
  SELECT d.unit_code, d.month, COALESCE(l.label, 'OTHER') AS label
  FROM dedup_scope_first AS d LEFT JOIN scope_labels AS l ON l.scope_name = d.scope
  WHERE d.month IS NOT NULL
)
SELECT c.unit_code, c.month, p.label AS old_label, c.label AS new_label
FROM f AS c JOIN f AS p ON p.unit_code = c.unit_code AND p.month = c.month - 1
WHERE c.month BETWEEN 2 AND 12 AND p.label <> c.label
