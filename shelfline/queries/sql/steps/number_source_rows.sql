SELECT source_file, line_no, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS row_num
FROM staging_lines
WHERE line <> ''
QUALIFY row_num > 1
