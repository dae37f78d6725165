-- uses: sheet_records
WITH records AS (
    SELECT upper(trimmed_product) AS product, upper(trimmed_primary_barcode) AS barcode, source_file, row_num, saved_at,
        [price, upc, size, width, color] AS cells
    FROM sheet_records
    WHERE trimmed_product <> ''
),
last_two AS (
    SELECT product, list(source_file ORDER BY saved_at DESC, source_file DESC) AS files
    FROM (SELECT product, source_file, max(saved_at) AS saved_at FROM records GROUP BY ALL)
    GROUP BY product
    HAVING count(*) > 1
),
versions AS (
    SELECT product, barcode, source_file, files[2] AS old_file, files[1] AS new_file, arg_max(cells, row_num) AS cells
    FROM records JOIN last_two USING (product)
    WHERE barcode <> ''
    GROUP BY ALL
)
SELECT product, barcode,
    CASE WHEN o.cells IS NULL THEN 'added' WHEN n.cells IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old_file, new_file, o.cells[1] AS old_price, n.cells[1] AS new_price
FROM (FROM versions WHERE source_file = old_file) o
FULL JOIN (FROM versions WHERE source_file = new_file) n USING (product, barcode, old_file, new_file)
WHERE o.cells IS DISTINCT FROM n.cells
