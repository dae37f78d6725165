-- uses: sheet_runs
SELECT source_file, row_num, product, name, primary_barcode, trimmed_product, trimmed_name, has_barcode FROM sheet_runs
