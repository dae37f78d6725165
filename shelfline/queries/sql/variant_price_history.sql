-- uses: sheet_records
WITH submitted AS (
    SELECT upper(trimmed_primary_barcode) AS barcode, saved_at, try_cast(price AS DECIMAL(19, 2)) AS amount
    FROM sheet_records
    WHERE barcode <> '' AND regexp_full_match(price, '[0-9]{1,15}(\.[0-9]{1,2})?')
    QUALIFY row_number() OVER (PARTITION BY barcode, saved_at ORDER BY source_file DESC, row_num DESC) = 1
),
changes AS (
    FROM submitted QUALIFY amount IS DISTINCT FROM lag(amount) OVER (PARTITION BY barcode ORDER BY saved_at)
)
SELECT barcode, saved_at AS valid_from, lead(saved_at) OVER (PARTITION BY barcode ORDER BY saved_at) AS valid_to,
    amount AS price
FROM changes
