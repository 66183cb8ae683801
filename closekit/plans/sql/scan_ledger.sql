-- Ledger lines with every value as text.
SELECT * FROM ledger
