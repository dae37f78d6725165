-- uses: catalog_rows
SELECT * EXCLUDE (code, line, sort_key) FROM catalog_rows
