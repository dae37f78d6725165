-- Staging records with their price in the usual form, where it can be read.
-- uses: sheet_records
SELECT *,
    regexp_extract(price, '(?s)^[\s\v\x{85}\pZ]*\$*[\s\v\x{85}\pZ]*(.*?)[\s\v\x{85}\pZ]*$', 1) AS bare,
    replace(bare, ',', if(regexp_full_match(bare, '[1-9]\d{0,2}(,\d{3})+(\.\d+)?'), '', '.')) AS plain,
    if(regexp_full_match(plain, '\d{1,15}|\d{0,15}\.\d{1,2}'), try_cast(plain AS DECIMAL(19, 2)), NULL)::VARCHAR
        AS repaired
FROM sheet_records
