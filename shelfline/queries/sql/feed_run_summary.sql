-- uses: sheet_runs
SELECT source_file, row_num, product, trimmed_name AS name, price, item_type,
    count(*) FILTER (has_barcode) OVER (PARTITION BY source_file, run_start) AS variants,
    count(*) FILTER (is_header OR has_barcode) OVER (PARTITION BY source_file) AS rows_exported
FROM sheet_runs
WHERE fatal_row IS NULL
QUALIFY is_header
