-- Pairs of one company's documents naming each other as reversal, with their amounts.
WITH links AS (
  SELECT DISTINCT company_code, document_number AS doc, reversed_with AS other
  FROM ledger WHERE reversed_with IS NOT NULL
),
pairs AS (
  SELECT a.company_code, a.doc AS document, a.other AS reversal
  FROM links AS a
  JOIN links AS b ON b.company_code = a.company_code AND b.doc = a.other AND b.other = a.doc
  WHERE a.doc < a.other
),
amounts AS (
  SELECT company_code, document_number, SUM(COALESCE(local_value, 0)) AS amount
  FROM parsed_ledger GROUP BY company_code, document_number
)
SELECT p.company_code, p.document, p.reversal,
       CAST(d.amount AS DECIMAL(38, 6)) AS amount, CAST(r.amount AS DECIMAL(38, 6)) AS reversal_amount,
       CAST(d.amount + r.amount AS DECIMAL(38, 6)) AS net
FROM pairs AS p
JOIN amounts AS d ON d.company_code = p.company_code AND d.document_number = p.document
JOIN amounts AS r ON r.company_code = p.company_code AND r.document_number = p.reversal
