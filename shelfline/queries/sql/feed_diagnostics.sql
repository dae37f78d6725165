-- uses: sheet_cells
SELECT source_file, row_num, product,
    CASE
        WHEN is_header AND has_barcode THEN 'orphan_variant'
        WHEN is_header AND NOT known_type THEN 'unknown_item_type'
        WHEN NOT is_header AND NOT has_barcode THEN 'missing_barcode'
    END AS code,
    if(code = 'orphan_variant', 'fatal', 'warning') AS severity
FROM sheet_cells
WHERE code IS NOT NULL
