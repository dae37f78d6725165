-- uses: parse_staging_csv as staging_rows, file_outcomes
FROM file_outcomes
UNION ALL
SELECT source_file, 'empty', 0, 0, 0, 0, NULL
FROM (SELECT source_file FROM staging_lines EXCEPT SELECT source_file FROM file_outcomes)
