-- uses: sheet_runs
SELECT source_file, row_num, product, primary_barcode FROM sheet_runs WHERE has_barcode AND NOT is_header
