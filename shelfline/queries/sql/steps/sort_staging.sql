-- uses: requested_file
SELECT * EXCLUDE (line) FROM requested_file
