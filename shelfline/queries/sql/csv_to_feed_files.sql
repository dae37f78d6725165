-- uses: parse_staging_csv as staging_rows, feed_lines
FROM feed_lines
