-- uses: worksheet_lines, listed_codes
SELECT * EXCLUDE (code, reportable) FROM worksheet_lines
WHERE reportable AND code NOT IN (SELECT code FROM listed_codes)
