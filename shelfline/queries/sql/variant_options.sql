-- uses: sheet_cells
SELECT source_file, row_num, options, price_override AS price FROM sheet_cells WHERE NOT is_header AND has_barcode
