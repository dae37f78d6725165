-- uses: extract_staging
FROM extract_staging WHERE row_priority = '1'
