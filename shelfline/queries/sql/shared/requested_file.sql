-- The staging file of the requested styles.
-- uses: catalog_rows, requested_codes
SELECT 1 + row_number() OVER (ORDER BY sort_key, line) AS row_num, * EXCLUDE (store_id, code, sort_key)
FROM catalog_rows
WHERE store_id = 1 AND code IN (FROM requested_codes)
