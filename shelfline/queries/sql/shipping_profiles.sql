-- uses: sheet_cells
SELECT source_file, row_num, shipping[1] AS tax_class, shipping[2] AS weight, shipping[3] AS width,
    shipping[4] AS height, shipping[5] AS depth, known_type
FROM sheet_cells
WHERE is_header
