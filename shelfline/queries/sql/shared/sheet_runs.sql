-- Staging records tied to their headers by one window per file.
-- uses: sheet_records
WITH marked AS (
    SELECT *, trimmed_primary_barcode <> '' AS has_barcode,
        upper(product) <> lag(upper(product), 1, '') OVER file_order AS is_header,
        row_number() OVER file_order AS place
    FROM sheet_records
    WINDOW file_order AS (PARTITION BY source_file ORDER BY row_num)
),
tied AS (
    SELECT *, max(if(is_header, row_num, NULL)) OVER (PARTITION BY source_file ORDER BY row_num) AS run_start,
        min(if(is_header AND has_barcode, row_num, NULL)) OVER (PARTITION BY source_file) AS fatal_row
    FROM marked
)
SELECT r.*, r.place - h.place AS run_position, h.price AS header_price, h.item_type AS header_item_type,
    upper(h.trimmed_product) AS header_code, h.has_barcode AS orphan_run
FROM tied r LEFT JOIN marked h ON h.source_file = r.source_file AND h.row_num = r.run_start
