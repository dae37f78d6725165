-- uses: requested_file
SELECT * EXCLUDE (row_num, line) FROM requested_file
