-- The staging file of the styles that the audit reports, less those that the sort could split.
-- uses: catalog_rows, unlisted_lines
WITH wanted AS (FROM catalog_rows WHERE store_id = 1 AND code IN (SELECT code FROM unlisted_lines))
SELECT '' AS source_file, 1 + row_number() OVER (ORDER BY sort_key, line) AS row_num,
    * EXCLUDE (store_id, code, sort_key, line)
FROM wanted
WHERE code IN (SELECT code FROM wanted GROUP BY code HAVING count(DISTINCT [upper(brand), upper(product)]) = 1)
