-- The attributes that hold in each month since a unit's first listing, joined into runs without a change.
WITH listed AS (
  SELECT *, CAST(regexp_extract(source_file, ' 0*([0-9]+)M[^ ]*$', 1) AS INTEGER) AS m, 0 AS later FROM scopes
  UNION ALL
  SELECT *, CAST(regexp_extract(source_file, ' 0*([0-9]+)M[^ ]*$', 1) AS INTEGER), 12 FROM scopes_2021
),
first_rows AS (
  SELECT *, m + later AS n FROM listed QUALIFY row_number() OVER (PARTITION BY unit_code, m + later ORDER BY row_no) = 1
),
months AS (
  SELECT f.unit_code, t.n, MAX(f.n) AS source FROM range(1, 25) AS t(n) JOIN first_rows AS f ON f.n <= t.n GROUP BY f.unit_code, t.n
),
held AS (
  SELECT months.n, months.n <> months.source AS unlisted, f.unit_code,
    row(unit_description, method, conso_pct, ownership_pct, financial_pct, scope, currency) AS a, f.* EXCLUDE (unit_code, n)
  FROM months JOIN first_rows AS f ON f.unit_code = months.unit_code AND f.n = months.source
),
marked AS (
  SELECT *, CASE WHEN a IS NOT DISTINCT FROM lag(a) OVER u AND row_number() OVER u > 1 THEN 0 ELSE 1 END AS new
  FROM held WINDOW u AS (PARTITION BY unit_code ORDER BY n)
),
runs AS (SELECT *, SUM(new) OVER (PARTITION BY unit_code ORDER BY n) AS run FROM marked)
SELECT unit_code, CAST(DATE '2019-12-01' + to_months(CAST(MIN(n) AS INTEGER)) AS DATE) AS valid_from,
  CASE WHEN MAX(n) < 24 THEN CAST(DATE '2020-01-01' + to_months(CAST(MAX(n) AS INTEGER)) AS DATE) - 1 END AS valid_to,
  first(unit_description) AS unit_description, first(method) AS method, first(conso_pct) AS conso_pct,
  first(ownership_pct) AS ownership_pct, first(financial_pct) AS financial_pct, first(scope) AS scope,
  first(currency) AS currency, COUNT(*) FILTER (WHERE unlisted) AS months_unlisted
FROM runs GROUP BY unit_code, run
