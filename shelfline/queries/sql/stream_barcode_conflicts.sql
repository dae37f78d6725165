-- uses: sheet_records
WITH uses AS (
    SELECT upper(trimmed_primary_barcode) AS barcode, upper(trimmed_product) AS code, saved_at,
        row_number() OVER submissions AS place, first_value(code) OVER submissions AS first_product
    FROM sheet_records
    WHERE barcode <> '' AND code <> ''
    WINDOW submissions AS (PARTITION BY barcode ORDER BY saved_at, source_file, row_num)
)
SELECT barcode, 1 + count(DISTINCT code) AS products, first_product, arg_min(code, place) AS conflict_product,
    arg_min(saved_at, place) AS conflict_at
FROM uses
WHERE code <> first_product
GROUP BY barcode, first_product
