-- Package amounts rounded to cents, ties to even.
SELECT source_file, CAST(p_amount AS DECIMAL(38, 6)) AS p_amount,
       CAST(round_even(CAST(p_amount AS DECIMAL(38, 6)), 2) AS DECIMAL(38, 6)) AS rounded
FROM packages
