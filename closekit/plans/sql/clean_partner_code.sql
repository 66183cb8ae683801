-- Partner codes with every '.0' removed.
SELECT source_file, document_number, item, trading_partner, replace(trading_partner, '.0', '') AS partner
FROM ledger
