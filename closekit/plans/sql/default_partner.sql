-- Partner codes with 'nan' and null replaced by the third party S9999.
SELECT source_file, document_number, item, trading_partner,
       COALESCE(replace(replace(trading_partner, '.0', ''), 'nan', 'S9999'), 'S9999') AS t1
FROM ledger
