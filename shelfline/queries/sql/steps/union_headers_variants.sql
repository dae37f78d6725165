-- uses: extract_staging
FROM extract_staging
