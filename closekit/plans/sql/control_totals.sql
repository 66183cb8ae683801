-- Package and ledger control totals side by side per period.
SELECT COALESCE(make_date(2020, p.month, 1), l.period) AS period, p.rows_read, p.rows_clean, p.amount_clean,
       p.rows_scoped, l.lines AS ledger_lines, l.companies AS ledger_companies, l.orders AS ledger_orders,
       l.amount AS ledger_amount, l.rows_mapped AS ledger_rows_mapped
FROM control_totals_packages AS p
FULL OUTER JOIN control_totals_ledger AS l ON make_date(2020, p.month, 1) = l.period
