-- uses: sheet_cells
SELECT source_file, row_num, name, words FROM sheet_cells
