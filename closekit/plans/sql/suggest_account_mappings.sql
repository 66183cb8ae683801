-- Cosine of the accounts' rows in the table of common documents; the best likeness counts for each consolidation account.
WITH posted AS (SELECT DISTINCT company_code, document_number, gl_account FROM ledger),
w AS (
  SELECT x.gl_account AS a, y.gl_account AS b, CAST(COUNT(*) AS DOUBLE) AS n
  FROM posted AS x JOIN posted AS y ON y.company_code = x.company_code AND y.document_number = x.document_number
   AND y.gl_account <> x.gl_account
  GROUP BY x.gl_account, y.gl_account
),
lengths AS (SELECT a, sqrt(SUM(n * n)) AS length FROM w GROUP BY a),
mapped AS (SELECT DISTINCT sap_local, sap_cons FROM account_map WHERE sap_cons IS NOT NULL),
likeness AS (
  SELECT u.a AS u, m.a AS m, SUM(u.n * m.n) AS common
  FROM w AS u JOIN w AS m ON m.b = u.b
  WHERE u.a NOT IN (SELECT sap_local FROM mapped) AND m.a IN (SELECT sap_local FROM mapped)
  GROUP BY u.a, m.a
),
scores AS (
  SELECT l.u, k.sap_cons AS ac, MAX(round(l.common / (x.length * y.length), 6)) AS score
  FROM likeness AS l JOIN lengths AS x ON x.a = l.u JOIN lengths AS y ON y.a = l.m JOIN mapped AS k ON k.sap_local = l.m
  GROUP BY l.u, k.sap_cons
)
SELECT u AS gl_account, CAST(row_number() OVER (PARTITION BY u ORDER BY score DESC, ac) AS INTEGER) AS place, ac, score
FROM scores WHERE score > 0 QUALIFY place <= 3
