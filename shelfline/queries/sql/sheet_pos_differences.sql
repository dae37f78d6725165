-- uses: sheet_records
WITH held AS (
    SELECT sku_id, price,
        upper(regexp_replace(coalesce(COLUMNS(['lookup', 'style']), ''), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '',
            'g'))
    FROM tickets
    WHERE store_id = 1
),
known AS (
    SELECT sku_id, upper(regexp_replace(lookup, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS known_upc
    FROM sku_lookups
    WHERE typ = 1 AND known_upc <> ''
),
checked AS (
    SELECT source_file, row_num,
        CASE WHEN count(h.sku_id) = 0 THEN ['unknown_barcode'] ELSE [
            if(bool_or(h.style = upper(trimmed_product)), NULL, 'wrong_style'),
            if(bool_or(regexp_full_match(r.price, '[0-9]{1,15}(\.[0-9]{1,2})?')
                AND try_cast(r.price AS DECIMAL(19, 2)) = h.price),
                NULL, 'wrong_price'),
            if(trimmed_upc = '' OR bool_or(known_upc = upper(trimmed_upc)), NULL, 'wrong_upc'),
            if(trimmed_upc = '' AND count(known_upc) > 0, 'missing_upc', NULL)
        ] END AS issues
    FROM sheet_records r
    LEFT JOIN held h ON h.lookup = upper(trimmed_primary_barcode)
    LEFT JOIN known k ON k.sku_id = h.sku_id
    WHERE trimmed_primary_barcode <> ''
    GROUP BY source_file, row_num, trimmed_upc
)
FROM (SELECT source_file, row_num, unnest(issues) AS issue FROM checked) WHERE issue IS NOT NULL
