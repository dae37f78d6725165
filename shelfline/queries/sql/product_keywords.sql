-- uses: sheet_cells
SELECT source_file, row_num, coalesce(array_to_string(keywords, ', '), '') AS search_keywords FROM sheet_cells
WHERE is_header
