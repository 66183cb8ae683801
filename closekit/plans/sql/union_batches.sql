-- Movements and negated enriched ledger lines in the close layout, stacked.
SELECT 'package' AS side, ru, ac, fl, au, t1, scope, pe, p_amount FROM monthly_movements
UNION ALL
SELECT 'ledger', ru, ac, fl, au, t1, scope, pe, CAST(-p_amount AS DECIMAL(38, 6)) FROM enrich_ledger
