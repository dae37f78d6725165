-- uses: feed_rows
SELECT * EXCLUDE (run_start, header_code) FROM feed_rows
