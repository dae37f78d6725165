-- uses: sheet_runs
SELECT source_file, row_num, if(reason IS NULL, 'feed', 'quarantine') AS destination, reason
FROM (
    SELECT *,
        CASE
            WHEN trimmed_product = '' THEN 'no_product'
            WHEN orphan_run THEN 'orphan_run'
            WHEN NOT is_header AND NOT has_barcode THEN 'missing_barcode'
        END AS reason
    FROM sheet_runs
)
