-- uses: sheet_cells
SELECT source_file, row_num, search_keywords, seeds FROM sheet_cells
