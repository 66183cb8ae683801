-- Items of the balance's sign, oldest first, less what the other sign clears; what is left goes by age.
WITH lines AS (
  SELECT company_code, gl_account,
    COALESCE(replace(replace(trading_partner, '.0', ''), 'nan', 'S9999'), 'S9999') AS t1,
    pe, local_value AS amount
  FROM parsed_ledger
  WHERE pe <= DATE '2020-12-31' AND local_value IS NOT NULL
    AND gl_account IN (SELECT sap_local FROM account_map WHERE starts_with(sap_cons, 'A') OR starts_with(sap_cons, 'P'))
),
balances AS (
  SELECT company_code, gl_account, t1, SUM(amount) AS balance,
    SUM(amount) FILTER (WHERE amount > 0) AS debits, SUM(amount) FILTER (WHERE amount < 0) AS credits
  FROM lines GROUP BY company_code, gl_account, t1 HAVING SUM(amount) <> 0
),
items AS (
  SELECT b.company_code, b.gl_account, b.t1, b.balance, DATE '2020-12-31' - l.pe AS age, ABS(l.amount) AS item,
    ABS(COALESCE(CASE WHEN b.balance > 0 THEN b.credits ELSE b.debits END, 0)) AS cleared,
    SUM(ABS(l.amount)) OVER (PARTITION BY b.company_code, b.gl_account, b.t1 ORDER BY l.pe, l.amount ROWS UNBOUNDED PRECEDING) AS so_far
  FROM balances AS b
  JOIN lines AS l ON l.company_code = b.company_code AND l.gl_account = b.gl_account AND l.t1 = b.t1
   AND sign(l.amount) = sign(b.balance)
),
open_items AS (
  SELECT *, CAST(sign(balance) AS INTEGER) * GREATEST(0, LEAST(item, so_far - cleared)) AS rest FROM items
)
SELECT company_code, gl_account, t1, balance,
  COALESCE(SUM(rest) FILTER (WHERE age <= 30), 0) AS days_0_30,
  COALESCE(SUM(rest) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS days_31_60,
  COALESCE(SUM(rest) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS days_61_90,
  COALESCE(SUM(rest) FILTER (WHERE age > 90), 0) AS days_over_90
FROM open_items GROUP BY company_code, gl_account, t1, balance
