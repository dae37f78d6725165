-- uses: sheet_cells
SELECT source_file, row_num, price, header_price, price_override FROM sheet_cells WHERE has_barcode AND NOT is_header
