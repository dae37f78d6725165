-- uses: worksheet_lines
SELECT * EXCLUDE (code, reportable) FROM worksheet_lines
