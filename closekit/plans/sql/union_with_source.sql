-- The ledger lines and the differences, tagged and stacked.
SELECT * FROM reconcile
