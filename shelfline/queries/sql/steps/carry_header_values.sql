-- uses: sheet_runs
SELECT source_file, row_num, run_start, header_price, header_item_type FROM sheet_runs
WHERE has_barcode AND NOT is_header
