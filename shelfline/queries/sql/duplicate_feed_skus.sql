-- uses: sheet_runs
SELECT source_file, upper(if(is_header, trimmed_product, trimmed_primary_barcode)) AS sku, count(*) AS feed_rows,
    min(row_num) AS first_row,
    CASE
        WHEN bool_or(is_header) THEN 'product_code'
        WHEN count(DISTINCT [run_start]) > 1 THEN 'several_products'
        WHEN count(DISTINCT upc) > 1 THEN 'several_upcs'
        ELSE 'repeated'
    END AS cause
FROM sheet_runs
WHERE fatal_row IS NULL AND sku <> ''
GROUP BY source_file, sku
HAVING count(*) > 1
