-- uses: sheet_cells
SELECT source_file, row_num, color, size, width, header_item_type, options FROM sheet_cells
WHERE has_barcode AND NOT is_header
