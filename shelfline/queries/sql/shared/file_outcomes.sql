-- The status and counts of every staging file that has records.
-- uses: sheet_runs
SELECT source_file,
    CASE WHEN fatal_row IS NOT NULL THEN 'aborted' WHEN bool_or(is_header OR has_barcode) THEN 'written'
        ELSE 'empty' END AS status,
    count(*) AS records,
    count(*) FILTER (fatal_row IS NULL AND is_header) AS products,
    count(*) FILTER (fatal_row IS NULL AND NOT is_header AND has_barcode) AS variants,
    count(*) FILTER (fatal_row IS NULL AND NOT is_header AND NOT has_barcode) AS skipped,
    fatal_row
FROM sheet_runs
GROUP BY source_file, fatal_row
