-- Balances per company, account and month, from the account's first posting on.
WITH lines AS (
  SELECT company_code, gl_account, pe, local_value AS amount
  FROM parsed_ledger WHERE pe < DATE '2021-01-01' AND local_value IS NOT NULL
),
accounts AS (
  SELECT company_code, gl_account, date_trunc('month', MIN(pe)) AS since FROM lines GROUP BY company_code, gl_account
),
months AS (SELECT CAST(make_date(2020, m, 1) AS DATE) AS period FROM range(1, 13) AS t(m)),
sums AS (
  SELECT a.company_code, a.gl_account, m.period,
    COALESCE(SUM(l.amount) FILTER (WHERE l.pe < m.period), 0) AS opening,
    COALESCE(SUM(l.amount) FILTER (WHERE l.pe >= m.period AND l.amount > 0), 0) AS debit,
    COALESCE(SUM(l.amount) FILTER (WHERE l.pe >= m.period AND l.amount < 0), 0) AS credit
  FROM accounts AS a
  JOIN months AS m ON m.period >= a.since
  JOIN lines AS l ON l.company_code = a.company_code AND l.gl_account = a.gl_account AND l.pe < m.period + INTERVAL 1 MONTH
  GROUP BY a.company_code, a.gl_account, m.period
)
SELECT company_code, gl_account, period, opening, debit, credit, opening + debit + credit AS closing FROM sums
