-- uses: feed_rows, sheet_records
WITH items AS (
    SELECT f.item, upper(if(f.item = 'Product', trimmed_product, trimmed_primary_barcode)) AS sku,
        if(f.item = 'Variant', header_code, NULL) AS parent_sku, f.name, options, f.price, upc_ean, source_file,
        saved_at, row_num
    FROM feed_rows f JOIN sheet_records USING (source_file, row_num)
)
SELECT * EXCLUDE (row_num)
FROM items
WHERE sku <> ''
QUALIFY row_number() OVER (PARTITION BY item, sku ORDER BY saved_at DESC, source_file DESC, row_num DESC) = 1
