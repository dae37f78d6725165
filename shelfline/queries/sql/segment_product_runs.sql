-- uses: sheet_runs
SELECT source_file, row_num, is_header, run_start, run_position, header_price, header_item_type FROM sheet_runs
