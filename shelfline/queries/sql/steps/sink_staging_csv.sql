-- uses: requested_file
SELECT 'staging.csv' AS source_file, * EXCLUDE (line) FROM requested_file
