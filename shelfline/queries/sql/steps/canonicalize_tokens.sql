-- uses: sheet_cells
SELECT source_file, row_num, name, name_keywords FROM sheet_cells
