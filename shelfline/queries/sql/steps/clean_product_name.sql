-- uses: sheet_records
SELECT source_file, row_num, name, regexp_replace(replace(name, '&', ''), '[-/:]', ' ', 'g') AS cleaned_name
FROM sheet_records
