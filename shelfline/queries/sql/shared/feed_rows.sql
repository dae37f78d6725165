-- The feed rows of all valid files, followed by what ties them to their run.
-- uses: sheet_cells
WITH sparse AS (
    SELECT source_file, row_num, 'Product' AS item, '' AS id, trimmed_name AS name, 'physical' AS type, product AS sku,
        '' AS options, 'variant' AS inventory, '0' AS current_stock, price,
        array_to_string(keywords, ', ') AS search_keywords,
        '' AS upc_ean, 'False' AS free_shipping, '0' AS fixed_shipping_cost, shipping[2]::VARCHAR AS weight,
        shipping[3]::VARCHAR AS width, shipping[4]::VARCHAR AS height, shipping[5]::VARCHAR AS depth,
        'False' AS is_visible, 'False' AS is_featured, shipping[1]::VARCHAR AS tax_class, 'New' AS product_condition,
        'False' AS show_product_condition, '0' AS sort_order, run_start, header_code
    FROM sheet_cells
    WHERE fatal_row IS NULL AND is_header
    UNION ALL BY NAME
    SELECT source_file, row_num, 'Variant' AS item, primary_barcode AS sku, options, price_override AS price,
        upc AS upc_ean, 'False' AS free_shipping, run_start, header_code
    FROM sheet_cells
    WHERE fatal_row IS NULL AND NOT is_header AND has_barcode
)
SELECT source_file, row_num, coalesce(COLUMNS(* EXCLUDE (source_file, row_num, run_start, header_code)), ''),
    run_start, header_code
FROM sparse
