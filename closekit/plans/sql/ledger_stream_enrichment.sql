-- Over the whole stream, the same enriched lines as the batch enrichment.
SELECT * FROM enrich_ledger
