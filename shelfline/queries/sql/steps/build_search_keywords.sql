-- uses: sheet_cells
SELECT source_file, row_num, search_keywords, product, name, keywords FROM sheet_cells WHERE is_header
