-- uses: read_prices
SELECT source_file, row_num, price, repaired
FROM read_prices
WHERE regexp_matches(price, '[^\s\v\x{85}\pZ]') AND price IS DISTINCT FROM repaired
